-- Late rows per source, delivery and lateness, computed independently in DuckDB SQL over the raw extracts.
SELECT 'production' AS source, batch_id, lateness_months, count(*) AS row_count,
       count(DISTINCT production_id) AS distinct_ids, CAST(sum(produced_volume) AS DOUBLE) AS measure_total
FROM (SELECT batch_id, production_id, produced_volume,
             CAST((2024 * 12 + batch_id) - (year(d) * 12 + month(d)) AS INTEGER) AS lateness_months
      FROM (SELECT *, CASE WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y-%m-%d') AS DATE) END AS d FROM production_log))
WHERE lateness_months >= 1
GROUP BY batch_id, lateness_months
UNION ALL
SELECT 'equipment' AS source, batch_id, lateness_months, count(*) AS row_count,
       count(DISTINCT equipment_usage_id) AS distinct_ids, CAST(sum(operating_hours) AS DOUBLE) AS measure_total
FROM (SELECT batch_id, equipment_usage_id, operating_hours,
             CAST((2024 * 12 + batch_id) - (year(d) * 12 + month(d)) AS INTEGER) AS lateness_months
      FROM (SELECT *, CASE WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y-%m-%d') AS DATE) END AS d FROM equipment_usage_log))
WHERE lateness_months >= 1
GROUP BY batch_id, lateness_months
UNION ALL
SELECT 'transaction' AS source, batch_id, lateness_months, count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids, CAST(sum(actual_cost) AS DOUBLE) AS measure_total
FROM (SELECT batch_id, id, actual_cost,
             CAST((2024 * 12 + batch_id) - (year(d) * 12 + month(d)) AS INTEGER) AS lateness_months
      FROM (SELECT *, CASE WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y-%m-%d') AS DATE) END AS d FROM cost_ledger))
WHERE lateness_months >= 1
GROUP BY batch_id, lateness_months
