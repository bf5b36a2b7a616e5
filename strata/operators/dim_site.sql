-- Site dimension of one load on an empty warehouse, computed independently in DuckDB SQL:
-- production and finance sites keyed by prefixed ids, equipment sites by an md5 of name, region and
-- coordinate text; one row per key from the latest delivery, ties to the smallest values.
WITH rows AS (
  SELECT 'PRODUCTION:' || CAST(site_id AS VARCHAR) AS site_nk, 'PRODUCTION' AS source_system, site_id AS source_site_id,
         CASE WHEN site_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE site_name END AS site_name, CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE region END AS region, TRY_CAST(CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END AS DECIMAL(18,6)) AS latitude,
         TRY_CAST(CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END AS DECIMAL(18,6)) AS longitude, batch_id
  FROM production_log WHERE site_id >= 0
  UNION ALL
  SELECT 'TRANSACTION:' || CAST(site_id AS VARCHAR), 'TRANSACTION', site_id, CASE WHEN site_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE site_name END, CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE region END,
         TRY_CAST(CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END AS DECIMAL(18,6)), TRY_CAST(CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END AS DECIMAL(18,6)), batch_id
  FROM cost_ledger WHERE site_id >= 0
  UNION ALL
  SELECT 'EQUIPMENT:' || md5(concat_ws('|', lower(trim(CASE WHEN site_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE site_name END, ' ')), lower(trim(CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE region END, ' ')),
                                      CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END, CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END)),
         'EQUIPMENT', CAST(NULL AS BIGINT), CASE WHEN site_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE site_name END, CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE region END, TRY_CAST(CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END AS DECIMAL(18,6)),
         TRY_CAST(CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END AS DECIMAL(18,6)), batch_id
  FROM equipment_usage_log)
SELECT site_nk, source_system, source_site_id, site_name, region, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY site_nk ORDER BY batch_id DESC NULLS LAST, source_system ASC NULLS LAST,
                               source_site_id ASC NULLS LAST, site_name ASC NULLS LAST, region ASC NULLS LAST,
                               latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM rows)
WHERE rn = 1
