-- Production facts of one load on an empty warehouse (surrogate columns left out), computed
-- independently in DuckDB SQL: loadable rows, one per production id from its earliest delivery.
SELECT production_id, CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, produced_volume, unit_cost, quantity,
       CAST(produced_volume AS DECIMAL(38,6)) * unit_cost AS production_cost
FROM (SELECT *, row_number() OVER (PARTITION BY production_id ORDER BY batch_id ASC NULLS LAST,
        full_date ASC NULLS LAST, site_id ASC NULLS LAST, material_id ASC NULLS LAST, employee_id ASC NULLS LAST,
        shift_id ASC NULLS LAST, produced_volume ASC NULLS LAST, unit_cost ASC NULLS LAST, quantity ASC NULLS LAST) AS rn
      FROM (SELECT *, CASE WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y-%m-%d') AS DATE) END AS full_date FROM production_log)
      WHERE full_date IS NOT NULL AND production_id IS NOT NULL AND site_id >= 0 AND material_id >= 0
        AND employee_id >= 0 AND shift_id >= 0)
WHERE rn = 1
