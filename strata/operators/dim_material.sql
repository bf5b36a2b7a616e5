-- Material dimension of one load on an empty warehouse, computed independently in DuckDB SQL:
-- one row per material id from the latest delivery, ties to the smallest attributes (NULLs last).
SELECT material_id, material_name, material_type, unit_of_measure FROM (
  SELECT material_id, material_name, material_type, unit_of_measure,
         row_number() OVER (PARTITION BY material_id ORDER BY batch_id DESC NULLS LAST, material_name ASC NULLS LAST,
                            material_type ASC NULLS LAST, unit_of_measure ASC NULLS LAST) AS rn
  FROM (SELECT material_id, batch_id, CASE WHEN material_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE material_name END AS material_name,
               CASE WHEN material_type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE material_type END AS material_type, CASE WHEN unit_of_measure IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE unit_of_measure END AS unit_of_measure
        FROM production_log WHERE material_id >= 0))
WHERE rn = 1
