"""Row-level marts over the facts, and the daily equipment detail.

Each mart keeps every fact row and left-joins its dimensions by surrogate key, so a
missing member gives NULL attributes instead of dropping the fact. The "monthly" view
names of the dashboard are row-level marts; only the KPI cube aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.functions.ratios import ratio_or_null
from strata.operators.joins import checked_broadcast

DATE_COLUMNS = ["full_date", "date_key", "day", "month", "month_name", "quarter", "year", "day_name", "is_weekend"]
SITE_COLUMNS = ["site_name", "region", "latitude", "longitude"]


def _date(w: dict[str, DataFrame]) -> DataFrame:
    return checked_broadcast(w["dim_date"].select(*DATE_COLUMNS))


def _site(w: dict[str, DataFrame]) -> DataFrame:
    return checked_broadcast(w["dim_site"].select("site_sk", *SITE_COLUMNS))


def mart_production(w: dict[str, DataFrame]) -> DataFrame:
    f = w["fact_production"]
    material = F.broadcast(w["dim_material"].select("material_sk", "material_name", "material_type", "unit_of_measure"))
    employee = w["dim_employee"].select("employee_sk", "employee_name", "position", "department")
    shift = F.broadcast(w["dim_shift"].select("shift_sk", "shift_name", "start_time", "end_time"))
    j = (f.join(_date(w), "date_key", "left").join(_site(w), "site_sk", "left")
         .join(material, "material_sk", "left").join(shift, "shift_sk", "left").join(employee, "employee_sk", "left"))
    return j.select(
        "production_sk", "production_id", *DATE_COLUMNS, *SITE_COLUMNS,
        "material_name", "material_type", "unit_of_measure", "employee_name", "position", "department",
        "shift_name", "start_time", "end_time", "produced_volume", "unit_cost", "quantity", "production_cost",
        ratio_or_null(F.col("production_cost"), F.col("produced_volume")).alias("cost_per_volume"))


def mart_equipment(w: dict[str, DataFrame]) -> DataFrame:
    f = w["fact_equipment_usage"]
    equipment = w["dim_equipment"].select(
        "equipment_sk", "equipment_name", "equipment_type", "manufacture", "model", "capacity", "purchase_date",
        "is_current")
    j = f.join(_date(w), "date_key", "left").join(_site(w), "site_sk", "left").join(equipment, "equipment_sk", "left")
    op, down = F.col("operating_hours"), F.col("downtime_hours")
    both = F.coalesce(op, F.lit(0)) + F.coalesce(down, F.lit(0))
    return j.select(
        "equipment_usage_sk", "equipment_usage_id", *DATE_COLUMNS, *SITE_COLUMNS,
        "equipment_name", "equipment_type", "manufacture", "model", "capacity", "purchase_date", "is_current",
        "operating_hours", "downtime_hours", "fuel_consumption", "maintenance_cost", "utilization_rate",
        ratio_or_null(down, both).alias("downtime_rate"),
        ratio_or_null(F.col("fuel_consumption"), op).alias("fuel_per_operating_hour"),
        ratio_or_null(F.col("maintenance_cost"), op).alias("maintenance_cost_per_hour"))


def mart_financial(w: dict[str, DataFrame]) -> DataFrame:
    f = w["fact_transaction"]
    project = w["dim_project"].select(
        "project_sk", "project_name", "project_manager", F.col("status").alias("project_status"),
        F.col("start_date").alias("project_start_date"), F.col("end_date").alias("project_end_date"))
    account = F.broadcast(w["dim_account"].select("account_sk", "account_name", "account_type", "budget_category"))
    j = (f.join(_date(w), "date_key", "left").join(_site(w), "site_sk", "left")
         .join(account, "account_sk", "left").join(project, "project_sk", "left"))
    return j.select(
        F.col("transaction_sk").alias("financial_sk"), F.col("transaction_id").alias("financial_id"),
        *DATE_COLUMNS, *SITE_COLUMNS,
        "project_name", "project_manager", "project_status", "project_start_date", "project_end_date",
        "account_name", "account_type", "budget_category", "variance_status",
        "budgeted_cost", "actual_cost", "cost", "cost_variance",
        ratio_or_null(F.col("actual_cost"), F.col("budgeted_cost")).alias("budget_realization_ratio"),
        ratio_or_null(F.col("cost_variance"), F.col("budgeted_cost")).alias("variance_ratio"))


DAILY_KEYS = ["full_date", "year", "month", "month_name", "quarter", "region", "site_name", "equipment_name",
              "equipment_type"]


def equipment_daily(mart: DataFrame) -> DataFrame:
    """Per day, site and unit: summed hours, fuel and maintenance with ratio-of-sums rates."""
    agg = mart.groupBy(*DAILY_KEYS).agg(
        F.sum("operating_hours").cast("decimal(38,6)").alias("total_operating_hours"),
        F.sum("downtime_hours").cast("decimal(38,6)").alias("total_downtime_hours"),
        F.sum("fuel_consumption").cast("decimal(38,6)").alias("total_fuel_consumption"),
        F.sum("maintenance_cost").cast("decimal(38,6)").alias("total_maintenance_cost"))
    op, down = F.col("total_operating_hours"), F.col("total_downtime_hours")
    return agg.select(*DAILY_KEYS, "total_operating_hours", "total_downtime_hours", "total_fuel_consumption",
                      "total_maintenance_cost",
                      ratio_or_null(op, op + down).alias("utilization_rate"),
                      ratio_or_null(down, op + down).alias("downtime_ratio"))
