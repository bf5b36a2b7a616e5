-- Account dimension of one load on an empty warehouse, computed independently in DuckDB SQL:
-- one row per account id from the latest delivery, ties to the smallest attributes (NULLs last).
SELECT account_id, account_name, account_type, budget_category FROM (
  SELECT account_id, account_name, account_type, budget_category,
         row_number() OVER (PARTITION BY account_id ORDER BY batch_id DESC NULLS LAST, account_name ASC NULLS LAST,
                            account_type ASC NULLS LAST, budget_category ASC NULLS LAST) AS rn
  FROM (SELECT account_id, batch_id, CASE WHEN account_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE account_name END AS account_name,
               CASE WHEN account_type IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE account_type END AS account_type, CASE WHEN budget_category IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE budget_category END AS budget_category
        FROM cost_ledger WHERE account_id >= 0))
WHERE rn = 1
