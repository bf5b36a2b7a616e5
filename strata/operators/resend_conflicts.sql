-- Business ids delivered more than once, computed independently in DuckDB SQL over the raw extracts.
SELECT 'production' AS source, business_id, copies, deliveries, first_batch, last_batch, differing,
       rtrim(CASE WHEN ch_produced_volume THEN 'produced_volume,' ELSE '' END || CASE WHEN ch_quantity THEN 'quantity,' ELSE '' END || CASE WHEN ch_unit_cost THEN 'unit_cost,' ELSE '' END, ',') AS changed_measures
FROM (
  SELECT g.production_id AS business_id, g.copies, g.deliveries, g.first_batch, g.last_batch,
       (SELECT count(*) FROM (SELECT DISTINCT production_id, time_id, site_id, material_id, employee_id, shift_id, produced_volume, unit_cost, date, day, month, year, day_name, site_name, region, latitude, longitude, material_name, material_type, unit_of_measure, quantity, employee_name, position, department, status, hire_date, shift_name, start_time, end_time FROM production_log x WHERE x.production_id = g.production_id)) > 1 AS differing,
       (SELECT count(*) FROM (SELECT DISTINCT produced_volume FROM production_log x WHERE x.production_id = g.production_id)) > 1 AS ch_produced_volume,
       (SELECT count(*) FROM (SELECT DISTINCT quantity FROM production_log x WHERE x.production_id = g.production_id)) > 1 AS ch_quantity,
       (SELECT count(*) FROM (SELECT DISTINCT unit_cost FROM production_log x WHERE x.production_id = g.production_id)) > 1 AS ch_unit_cost
  FROM (SELECT production_id, count(*) AS copies, count(DISTINCT batch_id) AS deliveries, min(batch_id) AS first_batch,
               max(batch_id) AS last_batch
        FROM production_log WHERE production_id IS NOT NULL GROUP BY production_id HAVING count(*) > 1) g)
UNION ALL
SELECT 'equipment' AS source, business_id, copies, deliveries, first_batch, last_batch, differing,
       rtrim(CASE WHEN ch_downtime_hours THEN 'downtime_hours,' ELSE '' END || CASE WHEN ch_fuel_consumption THEN 'fuel_consumption,' ELSE '' END || CASE WHEN ch_maintenance_cost THEN 'maintenance_cost,' ELSE '' END || CASE WHEN ch_operating_hours THEN 'operating_hours,' ELSE '' END, ',') AS changed_measures
FROM (
  SELECT g.equipment_usage_id AS business_id, g.copies, g.deliveries, g.first_batch, g.last_batch,
       (SELECT count(*) FROM (SELECT DISTINCT equipment_usage_id, time_id, date, day, day_name, month, year, site_name, region, latitude, longitude, equipment_name, equipment_type, manufacture, model, capacity, purchase_date, operating_hours, downtime_hours, fuel_consumption, maintenance_cost FROM equipment_usage_log x WHERE x.equipment_usage_id = g.equipment_usage_id)) > 1 AS differing,
       (SELECT count(*) FROM (SELECT DISTINCT downtime_hours FROM equipment_usage_log x WHERE x.equipment_usage_id = g.equipment_usage_id)) > 1 AS ch_downtime_hours,
       (SELECT count(*) FROM (SELECT DISTINCT fuel_consumption FROM equipment_usage_log x WHERE x.equipment_usage_id = g.equipment_usage_id)) > 1 AS ch_fuel_consumption,
       (SELECT count(*) FROM (SELECT DISTINCT maintenance_cost FROM equipment_usage_log x WHERE x.equipment_usage_id = g.equipment_usage_id)) > 1 AS ch_maintenance_cost,
       (SELECT count(*) FROM (SELECT DISTINCT operating_hours FROM equipment_usage_log x WHERE x.equipment_usage_id = g.equipment_usage_id)) > 1 AS ch_operating_hours
  FROM (SELECT equipment_usage_id, count(*) AS copies, count(DISTINCT batch_id) AS deliveries, min(batch_id) AS first_batch,
               max(batch_id) AS last_batch
        FROM equipment_usage_log WHERE equipment_usage_id IS NOT NULL GROUP BY equipment_usage_id HAVING count(*) > 1) g)
UNION ALL
SELECT 'transaction' AS source, business_id, copies, deliveries, first_batch, last_batch, differing,
       rtrim(CASE WHEN ch_actual_cost THEN 'actual_cost,' ELSE '' END || CASE WHEN ch_budgeted_cost THEN 'budgeted_cost,' ELSE '' END || CASE WHEN ch_cost THEN 'cost,' ELSE '' END, ',') AS changed_measures
FROM (
  SELECT g.id AS business_id, g.copies, g.deliveries, g.first_batch, g.last_batch,
       (SELECT count(*) FROM (SELECT DISTINCT id, time_id, site_id, project_id, account_id, variance, budgeted_cost, actual_cost, date, day, day_name, month, year, site_name, region, latitude, longitude, project_name, project_manager, status, start_date, end_date, account_name, account_type, budget_category, cost FROM cost_ledger x WHERE x.id = g.id)) > 1 AS differing,
       (SELECT count(*) FROM (SELECT DISTINCT actual_cost FROM cost_ledger x WHERE x.id = g.id)) > 1 AS ch_actual_cost,
       (SELECT count(*) FROM (SELECT DISTINCT budgeted_cost FROM cost_ledger x WHERE x.id = g.id)) > 1 AS ch_budgeted_cost,
       (SELECT count(*) FROM (SELECT DISTINCT cost FROM cost_ledger x WHERE x.id = g.id)) > 1 AS ch_cost
  FROM (SELECT id, count(*) AS copies, count(DISTINCT batch_id) AS deliveries, min(batch_id) AS first_batch,
               max(batch_id) AS last_batch
        FROM cost_ledger WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) g)
