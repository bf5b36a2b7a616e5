-- Employee dimension of one load on an empty warehouse, computed independently in DuckDB SQL:
-- one row per employee id from the latest delivery, hire date parsed, ties to the smallest values.
SELECT employee_id, employee_name, position, department, status, hire_date FROM (
  SELECT employee_id, employee_name, position, department, status, hire_date,
         row_number() OVER (PARTITION BY employee_id ORDER BY batch_id DESC NULLS LAST, employee_name ASC NULLS LAST, position ASC NULLS LAST, department ASC NULLS LAST, status ASC NULLS LAST, hire_date ASC NULLS LAST) AS rn
  FROM (SELECT employee_id, batch_id, CASE WHEN employee_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE employee_name END AS employee_name, CASE WHEN position IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE position END AS position, CASE WHEN department IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE department END AS department, CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE status END AS status, CASE WHEN regexp_full_match(trim(CASE WHEN hire_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE hire_date END, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(CASE WHEN hire_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE hire_date END, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(CASE WHEN hire_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE hire_date END, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(CASE WHEN hire_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE hire_date END, ' '), '%Y-%m-%d') AS DATE) END AS hire_date
        FROM production_log WHERE employee_id >= 0))
WHERE rn = 1
