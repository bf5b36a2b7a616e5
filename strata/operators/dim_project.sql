-- Project dimension of one load on an empty warehouse, computed independently in DuckDB SQL:
-- one row per project id from the latest delivery, dates parsed, ties to the smallest values.
SELECT project_id, project_name, project_manager, status, start_date, end_date FROM (
  SELECT project_id, project_name, project_manager, status, start_date, end_date,
         row_number() OVER (PARTITION BY project_id ORDER BY batch_id DESC NULLS LAST, project_name ASC NULLS LAST, project_manager ASC NULLS LAST, status ASC NULLS LAST, start_date ASC NULLS LAST, end_date ASC NULLS LAST) AS rn
  FROM (SELECT project_id, batch_id, CASE WHEN project_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE project_name END AS project_name, CASE WHEN project_manager IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE project_manager END AS project_manager, CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status, CASE WHEN regexp_full_match(trim(CASE WHEN start_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_date END, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(CASE WHEN start_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_date END, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(CASE WHEN start_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_date END, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(CASE WHEN start_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_date END, ' '), '%Y-%m-%d') AS DATE) END AS start_date, CASE WHEN regexp_full_match(trim(CASE WHEN end_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_date END, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(CASE WHEN end_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_date END, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(CASE WHEN end_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_date END, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(CASE WHEN end_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_date END, ' '), '%Y-%m-%d') AS DATE) END AS end_date
        FROM cost_ledger WHERE project_id >= 0))
WHERE rn = 1
