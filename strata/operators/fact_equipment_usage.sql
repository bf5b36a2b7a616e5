-- Equipment usage facts of one load on an empty warehouse (surrogate columns left out), computed
-- independently in DuckDB SQL: loadable rows, one per usage id from its earliest delivery.
SELECT equipment_usage_id, CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, operating_hours, downtime_hours, fuel_consumption, maintenance_cost,
       CASE WHEN operating_hours + downtime_hours = 0 THEN NULL
            ELSE CAST(operating_hours AS DOUBLE) / CAST(operating_hours + downtime_hours AS DOUBLE) END
         AS utilization_rate
FROM (SELECT *, row_number() OVER (PARTITION BY equipment_usage_id ORDER BY batch_id ASC NULLS LAST,
        full_date ASC NULLS LAST, site_nk ASC NULLS LAST, equipment_nk ASC NULLS LAST,
        operating_hours ASC NULLS LAST, downtime_hours ASC NULLS LAST, fuel_consumption ASC NULLS LAST,
        maintenance_cost ASC NULLS LAST) AS rn
      FROM (SELECT *, CASE WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{8}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END, ' '), '%Y-%m-%d') AS DATE) END AS full_date, 'EQUIPMENT:' || md5(concat_ws('|', lower(trim(CASE WHEN site_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE site_name END, ' ')), lower(trim(CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE region END, ' ')), CASE WHEN latitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE latitude END, CASE WHEN longitude IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE longitude END)) AS site_nk, md5(concat_ws('|', lower(trim(CASE WHEN equipment_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE equipment_name END, ' ')), lower(trim(CASE WHEN model IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE model END, ' ')))) AS equipment_nk
            FROM equipment_usage_log)
      WHERE full_date IS NOT NULL AND equipment_usage_id IS NOT NULL AND CASE WHEN equipment_name IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE equipment_name END IS NOT NULL
        AND CASE WHEN model IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE model END IS NOT NULL)
WHERE rn = 1
