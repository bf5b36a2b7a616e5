-- Monthly KPI cube by region, computed independently in DuckDB SQL over the raw extracts
-- (production_log, equipment_usage_log, cost_ledger). It restates the whole load for the
-- cube: token cleaning, date parsing, one row per business id from its earliest delivery,
-- the site dimension's region (latest delivery wins) and the three subject aggregates.
WITH
prod AS (
  SELECT production_id, site_id, material_id, employee_id, shift_id, produced_volume, unit_cost, quantity, batch_id,
         CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END AS d,
         CASE WHEN site_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE site_name END AS site_name,
         CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE region END AS region,
         TRY_CAST(CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END AS DECIMAL(18,6)) AS lat,
         TRY_CAST(CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END AS DECIMAL(18,6)) AS lon
  FROM production_log),
cost AS (
  SELECT id, site_id, project_id, account_id, budgeted_cost, actual_cost, cost, batch_id,
         CASE WHEN variance IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE variance END AS variance,
         CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END AS d,
         CASE WHEN site_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE site_name END AS site_name,
         CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE region END AS region,
         TRY_CAST(CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END AS DECIMAL(18,6)) AS lat,
         TRY_CAST(CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END AS DECIMAL(18,6)) AS lon
  FROM cost_ledger),
eq_raw AS (
  SELECT equipment_usage_id, operating_hours, downtime_hours, fuel_consumption, maintenance_cost, batch_id,
         CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END AS d,
         CASE WHEN site_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE site_name END AS site_name,
         CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE region END AS region,
         CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END AS lat_txt,
         CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END AS lon_txt,
         CASE WHEN equipment_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE equipment_name END AS equipment_name,
         CASE WHEN model IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE model END AS model
  FROM equipment_usage_log),
eq AS (
  SELECT *, 'EQUIPMENT:' || md5(concat_ws('|', lower(trim(site_name, ' ')), lower(trim(region, ' ')), lat_txt, lon_txt)) AS site_nk,
         md5(concat_ws('|', lower(trim(equipment_name, ' ')), lower(trim(model, ' ')))) AS equipment_nk,
         TRY_CAST(lat_txt AS DECIMAL(18,6)) AS lat, TRY_CAST(lon_txt AS DECIMAL(18,6)) AS lon
  FROM eq_raw),
parsed_prod AS (
  SELECT *, CASE WHEN regexp_full_match(trim(d, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(d, ' '), '%Y%m%d') AS DATE)
                 WHEN regexp_full_match(trim(d, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(d, ' '), '%Y-%m-%d') AS DATE) END AS full_date
  FROM prod),
parsed_cost AS (
  SELECT *, CASE WHEN regexp_full_match(trim(d, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(d, ' '), '%Y%m%d') AS DATE)
                 WHEN regexp_full_match(trim(d, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(d, ' '), '%Y-%m-%d') AS DATE) END AS full_date
  FROM cost),
parsed_eq AS (
  SELECT *, CASE WHEN regexp_full_match(trim(d, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(d, ' '), '%Y%m%d') AS DATE)
                 WHEN regexp_full_match(trim(d, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(d, ' '), '%Y-%m-%d') AS DATE) END AS full_date
  FROM eq),
site_rows AS (
  SELECT 'PRODUCTION:' || CAST(site_id AS VARCHAR) AS site_nk, 'PRODUCTION' AS source_system, site_id AS source_site_id,
         site_name, region, lat, lon, batch_id FROM prod WHERE site_id >= 0
  UNION ALL
  SELECT 'TRANSACTION:' || CAST(site_id AS VARCHAR), 'TRANSACTION', site_id, site_name, region, lat, lon, batch_id
  FROM cost WHERE site_id >= 0
  UNION ALL
  SELECT site_nk, 'EQUIPMENT', CAST(NULL AS BIGINT), site_name, region, lat, lon, batch_id FROM eq),
site AS (
  SELECT site_nk, region FROM (
    SELECT *, row_number() OVER (PARTITION BY site_nk ORDER BY batch_id DESC NULLS LAST,
        source_system ASC NULLS LAST, source_site_id ASC NULLS LAST, site_name ASC NULLS LAST,
        region ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST) AS rn
    FROM site_rows) WHERE rn = 1),
fact_prod AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY production_id ORDER BY batch_id ASC NULLS LAST,
        full_date ASC NULLS LAST, site_id ASC NULLS LAST, material_id ASC NULLS LAST, employee_id ASC NULLS LAST,
        shift_id ASC NULLS LAST, produced_volume ASC NULLS LAST, unit_cost ASC NULLS LAST, quantity ASC NULLS LAST) AS rn
    FROM parsed_prod
    WHERE full_date IS NOT NULL AND production_id IS NOT NULL AND site_id >= 0 AND material_id >= 0
      AND employee_id >= 0 AND shift_id >= 0) WHERE rn = 1),
fact_cost AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id ASC NULLS LAST,
        full_date ASC NULLS LAST, site_id ASC NULLS LAST, project_id ASC NULLS LAST, account_id ASC NULLS LAST,
        variance ASC NULLS LAST, budgeted_cost ASC NULLS LAST, actual_cost ASC NULLS LAST, cost ASC NULLS LAST) AS rn
    FROM parsed_cost
    WHERE full_date IS NOT NULL AND id IS NOT NULL AND site_id >= 0 AND project_id >= 0 AND account_id >= 0)
  WHERE rn = 1),
fact_eq AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY equipment_usage_id ORDER BY batch_id ASC NULLS LAST,
        full_date ASC NULLS LAST, site_nk ASC NULLS LAST, equipment_nk ASC NULLS LAST,
        operating_hours ASC NULLS LAST, downtime_hours ASC NULLS LAST, fuel_consumption ASC NULLS LAST,
        maintenance_cost ASC NULLS LAST) AS rn
    FROM parsed_eq
    WHERE full_date IS NOT NULL AND equipment_usage_id IS NOT NULL AND equipment_name IS NOT NULL AND model IS NOT NULL)
  WHERE rn = 1)
SELECT 'production' AS subject_area, CAST(year(f.full_date) AS INTEGER) AS year, CAST(month(f.full_date) AS INTEGER) AS month,
       strftime(f.full_date, '%B') AS month_name, CAST(quarter(f.full_date) AS INTEGER) AS quarter, s.region,
       CAST(SUM(f.produced_volume) AS DOUBLE) AS total_produced_volume,
       CAST(SUM(CAST(f.produced_volume AS DECIMAL(38,6)) * f.unit_cost) AS DOUBLE) AS total_production_cost,
       CAST(NULL AS DOUBLE) AS total_operating_hours, CAST(NULL AS DOUBLE) AS total_downtime_hours,
       CAST(NULL AS DOUBLE) AS total_fuel_consumption, CAST(NULL AS DOUBLE) AS total_maintenance_cost,
       CAST(NULL AS DOUBLE) AS avg_utilization_rate, CAST(NULL AS DOUBLE) AS total_budgeted_cost,
       CAST(NULL AS DOUBLE) AS total_actual_cost, CAST(NULL AS DOUBLE) AS total_cost_variance
FROM fact_prod f LEFT JOIN site s ON s.site_nk = 'PRODUCTION:' || CAST(f.site_id AS VARCHAR)
GROUP BY ALL
UNION ALL
SELECT 'equipment', CAST(year(f.full_date) AS INTEGER), CAST(month(f.full_date) AS INTEGER), strftime(f.full_date, '%B'),
       CAST(quarter(f.full_date) AS INTEGER), s.region, NULL, NULL,
       CAST(SUM(f.operating_hours) AS DOUBLE), CAST(SUM(f.downtime_hours) AS DOUBLE),
       CAST(SUM(f.fuel_consumption) AS DOUBLE), CAST(SUM(f.maintenance_cost) AS DOUBLE),
       AVG(CASE WHEN f.operating_hours + f.downtime_hours = 0 THEN NULL
                ELSE CAST(f.operating_hours AS DOUBLE) / CAST(f.operating_hours + f.downtime_hours AS DOUBLE) END),
       NULL, NULL, NULL
FROM fact_eq f LEFT JOIN site s ON s.site_nk = f.site_nk
GROUP BY ALL
UNION ALL
SELECT 'financial', CAST(year(f.full_date) AS INTEGER), CAST(month(f.full_date) AS INTEGER), strftime(f.full_date, '%B'),
       CAST(quarter(f.full_date) AS INTEGER), s.region, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CAST(SUM(f.budgeted_cost) AS DOUBLE), CAST(SUM(f.actual_cost) AS DOUBLE),
       CAST(SUM(f.actual_cost - f.budgeted_cost) AS DOUBLE)
FROM fact_cost f LEFT JOIN site s ON s.site_nk = 'TRANSACTION:' || CAST(f.site_id AS VARCHAR)
GROUP BY ALL
