-- Shift dimension of one load on an empty warehouse, computed independently in DuckDB SQL:
-- times of day written HH:mm:ss, one row per shift id from the latest delivery, ties to the smallest values.
SELECT shift_id, shift_name, start_time, end_time FROM (
  SELECT shift_id, shift_name, start_time, end_time,
         row_number() OVER (PARTITION BY shift_id ORDER BY batch_id DESC NULLS LAST, shift_name ASC NULLS LAST,
                            start_time ASC NULLS LAST, end_time ASC NULLS LAST) AS rn
  FROM (SELECT shift_id, batch_id, CASE WHEN shift_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE shift_name END AS shift_name, CASE WHEN regexp_full_match(trim(CASE WHEN start_time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_time END, ' '), '[0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?') AND CAST(split_part(trim(CASE WHEN start_time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_time END, ' '), ':', 1) AS INTEGER) < 24 THEN lpad(split_part(trim(CASE WHEN start_time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_time END, ' '), ':', 1), 2, '0') || ':' || split_part(trim(CASE WHEN start_time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_time END, ' '), ':', 2) || ':' || coalesce(nullif(split_part(trim(CASE WHEN start_time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE start_time END, ' '), ':', 3), ''), '00') END AS start_time,
               CASE WHEN regexp_full_match(trim(CASE WHEN end_time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_time END, ' '), '[0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?') AND CAST(split_part(trim(CASE WHEN end_time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_time END, ' '), ':', 1) AS INTEGER) < 24 THEN lpad(split_part(trim(CASE WHEN end_time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_time END, ' '), ':', 1), 2, '0') || ':' || split_part(trim(CASE WHEN end_time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_time END, ' '), ':', 2) || ':' || coalesce(nullif(split_part(trim(CASE WHEN end_time IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE end_time END, ' '), ':', 3), ''), '00') END AS end_time
        FROM production_log WHERE shift_id >= 0))
WHERE rn = 1
