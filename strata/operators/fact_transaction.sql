-- Cost transaction facts of one load on an empty warehouse (surrogate columns left out), computed
-- independently in DuckDB SQL: loadable rows, one per transaction id from its earliest delivery.
SELECT id AS transaction_id, CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, variance_status, budgeted_cost, actual_cost, cost,
       actual_cost - budgeted_cost AS cost_variance
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id ASC NULLS LAST, full_date ASC NULLS LAST,
        site_id ASC NULLS LAST, project_id ASC NULLS LAST, account_id ASC NULLS LAST, variance_status ASC NULLS LAST,
        budgeted_cost ASC NULLS LAST, actual_cost ASC NULLS LAST, cost ASC NULLS LAST) AS rn
      FROM (SELECT *, CASE WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y-%m-%d') AS DATE) END AS full_date, CASE WHEN variance IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE variance END AS variance_status FROM cost_ledger)
      WHERE full_date IS NOT NULL AND id IS NOT NULL AND site_id >= 0 AND project_id >= 0 AND account_id >= 0)
WHERE rn = 1
