"""Declared layouts of the raw extracts, the staging tables and the warehouse tables.

Column names and order follow the source layouts. Measures are decimal(18,6); dates and
coordinates stay text in staging and are parsed by the warehouse steps that need them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

PRODUCTION_LOG = (
    "production_id bigint, time_id bigint, site_id bigint, material_id bigint, employee_id bigint, "
    "shift_id bigint, produced_volume decimal(18,6), unit_cost decimal(18,6), date string, day int, "
    "month int, year int, day_name string, site_name string, region string, latitude string, "
    "longitude string, material_name string, material_type string, unit_of_measure string, "
    "quantity decimal(18,6), employee_name string, position string, department string, status string, "
    "hire_date string, shift_name string, start_time string, end_time string, batch_id int"
)

EQUIPMENT_USAGE_LOG = (
    "equipment_usage_id bigint, time_id bigint, date string, day int, day_name string, month int, "
    "year int, site_name string, region string, latitude string, longitude string, "
    "equipment_name string, equipment_type string, manufacture string, model string, "
    "capacity decimal(18,6), purchase_date string, operating_hours decimal(18,6), "
    "downtime_hours decimal(18,6), fuel_consumption decimal(18,6), maintenance_cost decimal(18,6), "
    "created_at string, created_by string, batch_id int"
)

COST_LEDGER = (
    "id bigint, time_id bigint, site_id bigint, project_id bigint, account_id bigint, variance string, "
    "budgeted_cost decimal(18,6), actual_cost decimal(18,6), created_at string, created_by string, "
    "date string, day int, day_name string, month int, year int, site_name string, region string, "
    "latitude string, longitude string, project_name string, project_manager string, status string, "
    "start_date string, end_date string, account_name string, account_type string, "
    "budget_category string, cost decimal(18,6), batch_id int"
)

EQUIPMENT_VERSIONS = (
    "equipment_sk bigint, equipment_nk string, equipment_name string, equipment_type string, "
    "manufacture string, model string, capacity decimal(18,6), purchase_date date, "
    "effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean"
)

# Staging adds the decimal value of the coordinate text; the text itself feeds site keys.
COORDINATE_NUMBERS = ", latitude_num decimal(18,6), longitude_num decimal(18,6)"

DIM_DATE = (
    "date_key int, full_date date, day int, month int, quarter int, year int, day_name string, "
    "month_name string, is_weekend boolean"
)
DIM_SITE = (
    "site_sk bigint, site_nk string, source_system string, source_site_id bigint, site_name string, "
    "region string, latitude decimal(18,6), longitude decimal(18,6)"
)
DIM_MATERIAL = "material_sk bigint, material_id bigint, material_name string, material_type string, unit_of_measure string"
DIM_EMPLOYEE = (
    "employee_sk bigint, employee_id bigint, employee_name string, position string, department string, "
    "status string, hire_date date"
)
DIM_SHIFT = "shift_sk bigint, shift_id bigint, shift_name string, start_time string, end_time string"
DIM_PROJECT = (
    "project_sk bigint, project_id bigint, project_name string, project_manager string, status string, "
    "start_date date, end_date date"
)
DIM_ACCOUNT = "account_sk bigint, account_id bigint, account_name string, account_type string, budget_category string"
DIM_EQUIPMENT = EQUIPMENT_VERSIONS
FACT_PRODUCTION = (
    "production_sk bigint, production_id bigint, date_key int, site_sk bigint, material_sk bigint, "
    "employee_sk bigint, shift_sk bigint, produced_volume decimal(18,6), unit_cost decimal(18,6), "
    "quantity decimal(18,6), production_cost decimal(38,12)"
)
FACT_TRANSACTION = (
    "transaction_sk bigint, transaction_id bigint, date_key int, site_sk bigint, project_sk bigint, "
    "account_sk bigint, variance_status string, budgeted_cost decimal(18,6), actual_cost decimal(18,6), "
    "cost decimal(18,6), cost_variance decimal(19,6)"
)
FACT_EQUIPMENT_USAGE = (
    "equipment_usage_sk bigint, equipment_usage_id bigint, date_key int, site_sk bigint, "
    "equipment_sk bigint, operating_hours decimal(18,6), downtime_hours decimal(18,6), "
    "fuel_consumption decimal(18,6), maintenance_cost decimal(18,6), utilization_rate double"
)

WAREHOUSE_TABLES = {
    "dim_date": DIM_DATE,
    "dim_site": DIM_SITE,
    "dim_material": DIM_MATERIAL,
    "dim_employee": DIM_EMPLOYEE,
    "dim_shift": DIM_SHIFT,
    "dim_project": DIM_PROJECT,
    "dim_account": DIM_ACCOUNT,
    "dim_equipment": DIM_EQUIPMENT,
    "fact_production": FACT_PRODUCTION,
    "fact_transaction": FACT_TRANSACTION,
    "fact_equipment_usage": FACT_EQUIPMENT_USAGE,
}


def schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in schema(ddl).fields]
