"""Insert-once fact loads.

Each load returns only the new fact rows; the caller appends them, so a run writes
its own rows and never rewrites loaded ones.

A staged row is loadable when its date parses, its business id is present and every
dimension it needs has a row. For a business id not yet in the fact, the loaded row is
the one from the earliest delivery among its loadable rows (remaining ties go to the
smallest values, NULLs last). Ids already in the fact keep their row, so later
corrections never overwrite a loaded fact.

New rows are hash-partitioned on the business id once; the dedupe window, the
anti-join against the existing fact and the surrogate numbering all reuse that
partitioning. The ids of a delivery of checked size are sent to the loaded ids, which
then stay where they are stored. Dimensions with a fixed bound (materials, shifts, accounts) are
broadcast, and sites after a row count, so a hot site never lands in one join task;
dimensions that grow with the data (employees, projects, equipment) are left to the
planner, which broadcasts them only when their measured size is under its threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from strata.functions import keys
from strata.functions.dates import date_key, parse_flex_date
from strata.functions.ratios import utilization
from strata.operators.joins import BROADCAST_ROW_LIMIT, checked_broadcast
from strata.operators.keyed import deal, number_rows, pick_one_per_key, tie_break
from strata.sources import layouts


# Rows of one task that sorts them by id: some 50 MB, which fit in its memory however large the load is.
ROWS_PER_PARTITION = 200_000


def sorting_partitions(stored: DataFrame, partitions: int) -> int:
    """Partitions to sort the rows of a stored table in: more than ``partitions`` if these would be too large."""
    return max(partitions, 1 + stored.count() // ROWS_PER_PARTITION)


def first_delivery_rows(candidates: DataFrame, id_col: str, tie_cols: Sequence[str], partitions: int) -> DataFrame:
    """One row per business id: earliest delivery, then smallest values. Partitioned on the id."""
    keyed = deal(candidates, partitions, id_col)
    order = [F.col("batch_id").asc_nulls_last(), *tie_break(tie_cols)]
    return pick_one_per_key(keyed, [id_col], order)


def loaded_ids(prior: DataFrame, arrived: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The ids of the fact that may have arrived again, without a shuffle of the fact if few rows arrived.

    A fact holds each id once, so no more ids than arrived rows come back.
    """
    ids = prior.select(*arrived.columns)
    if arrived.limit(max_rows + 1).count() > max_rows:
        return ids
    return F.broadcast(ids.join(F.broadcast(arrived), arrived.columns, "left_semi"))


def new_ids_numbered(prior: DataFrame | None, picked: DataFrame, arrived: DataFrame, sk_col: str, base: int) -> DataFrame:
    """Drop ids already in the fact and number the rest, on the id partitioning.

    ``arrived`` holds the business ids of all staged rows, as its only column.
    """
    if prior is not None:
        picked = picked.join(loaded_ids(prior, arrived), arrived.columns, "left_anti")
    return number_rows(picked, arrived.columns, sk_col, base)


def append(prior: DataFrame | None, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    rows = rows.select(*columns)
    return rows if prior is None else prior.select(*columns).unionByName(rows)


def production_candidates(production: DataFrame) -> DataFrame:
    """Loadable production rows: parsed date, an id and valid dimension ids."""
    return production.withColumn("full_date", parse_flex_date("date")).filter(
        F.col("full_date").isNotNull() & F.col("production_id").isNotNull()
        & keys.valid_id("site_id") & keys.valid_id("material_id")
        & keys.valid_id("employee_id") & keys.valid_id("shift_id")
    ).select("production_id", "full_date", "site_id", "material_id", "employee_id", "shift_id",
             "produced_volume", "unit_cost", "quantity", "batch_id")


PRODUCTION_TIE = ["full_date", "site_id", "material_id", "employee_id", "shift_id", "produced_volume", "unit_cost", "quantity"]


def load_fact_production(prior, production, dims: dict[str, DataFrame], base: int, partitions: int) -> DataFrame:
    first = first_delivery_rows(production_candidates(production), "production_id", PRODUCTION_TIE, partitions)
    return production_facts(new_ids_numbered(prior, first, production.select("production_id"), "production_sk", base), dims)


def production_facts(picked: DataFrame, dims: dict[str, DataFrame], also: Sequence[str] = ()) -> DataFrame:
    """Fact rows of loadable production rows that have their surrogate, with the columns ``also``."""
    site = checked_broadcast(dims["dim_site"].select("site_nk", "site_sk"))
    material = F.broadcast(dims["dim_material"].select("material_id", "material_sk"))
    employee = dims["dim_employee"].select("employee_id", "employee_sk")
    shift = F.broadcast(dims["dim_shift"].select("shift_id", "shift_sk"))
    rows = (picked
            .withColumn("site_nk", keys.numbered_site_nk(keys.PRODUCTION, "site_id"))
            .join(site, "site_nk").join(material, "material_id").join(shift, "shift_id").join(employee, "employee_id")
            .select(
                "production_sk", "production_id", date_key(F.col("full_date")).alias("date_key"), "site_sk", "material_sk",
                "employee_sk", "shift_sk", "produced_volume", "unit_cost", "quantity",
                (F.col("produced_volume") * F.col("unit_cost")).cast("decimal(38,12)").alias("production_cost"), *also))
    return rows.select(*layouts.column_names(layouts.FACT_PRODUCTION), *also)


def transaction_candidates(cost: DataFrame) -> DataFrame:
    """Loadable cost rows: parsed date, an id and valid dimension ids."""
    return cost.withColumn("full_date", parse_flex_date("date")).filter(
        F.col("full_date").isNotNull() & F.col("id").isNotNull()
        & keys.valid_id("site_id") & keys.valid_id("project_id") & keys.valid_id("account_id")
    ).select(F.col("id").alias("transaction_id"), "full_date", "site_id", "project_id", "account_id",
             F.col("variance").alias("variance_status"), "budgeted_cost", "actual_cost", "cost", "batch_id")


TRANSACTION_TIE = ["full_date", "site_id", "project_id", "account_id", "variance_status", "budgeted_cost", "actual_cost", "cost"]


def load_fact_transaction(prior, cost, dims, base: int, partitions: int) -> DataFrame:
    first = first_delivery_rows(transaction_candidates(cost), "transaction_id", TRANSACTION_TIE, partitions)
    arrived = cost.select(F.col("id").alias("transaction_id"))
    return transaction_facts(new_ids_numbered(prior, first, arrived, "transaction_sk", base), dims)


def transaction_facts(picked: DataFrame, dims: dict[str, DataFrame], also: Sequence[str] = ()) -> DataFrame:
    """Fact rows of loadable cost rows that have their surrogate, with the columns ``also``."""
    site = checked_broadcast(dims["dim_site"].select("site_nk", "site_sk"))
    project = dims["dim_project"].select("project_id", "project_sk")
    account = F.broadcast(dims["dim_account"].select("account_id", "account_sk"))
    rows = (picked
            .withColumn("site_nk", keys.numbered_site_nk(keys.TRANSACTION, "site_id"))
            .join(site, "site_nk").join(account, "account_id").join(project, "project_id")
            .select(
                "transaction_sk", "transaction_id", date_key(F.col("full_date")).alias("date_key"), "site_sk", "project_sk",
                "account_sk", "variance_status", "budgeted_cost", "actual_cost", "cost",
                (F.col("actual_cost") - F.col("budgeted_cost")).cast("decimal(19,6)").alias("cost_variance"), *also))
    return rows.select(*layouts.column_names(layouts.FACT_TRANSACTION), *also)


def usage_candidates(equipment: DataFrame) -> DataFrame:
    """Loadable usage rows: parsed date, an id, and a unit name and model."""
    return equipment.withColumn("full_date", parse_flex_date("date")).filter(
        F.col("full_date").isNotNull() & F.col("equipment_usage_id").isNotNull()
        & F.col("equipment_name").isNotNull() & F.col("model").isNotNull()
    ).select(
        "equipment_usage_id", "full_date",
        keys.hashed_site_nk("site_name", "region", "latitude", "longitude").alias("site_nk"),
        keys.equipment_nk("equipment_name", "model").alias("equipment_nk"),
        "operating_hours", "downtime_hours", "fuel_consumption", "maintenance_cost", "batch_id")


USAGE_TIE = ["full_date", "site_nk", "equipment_nk", "operating_hours", "downtime_hours", "fuel_consumption", "maintenance_cost"]


def load_fact_equipment_usage(prior, equipment, dims, base: int, partitions: int) -> DataFrame:
    first = first_delivery_rows(usage_candidates(equipment), "equipment_usage_id", USAGE_TIE, partitions)
    picked = new_ids_numbered(prior, first, equipment.select("equipment_usage_id"), "equipment_usage_sk", base)
    current = dims["dim_equipment"].filter(F.col("is_current")).select("equipment_nk", "equipment_sk")
    return usage_facts(picked.join(current, "equipment_nk"), dims)


def usage_facts(bound: DataFrame, dims: dict[str, DataFrame], also: Sequence[str] = ()) -> DataFrame:
    """Fact rows of loadable usage rows that have their surrogate and their equipment version, with the columns ``also``."""
    site = checked_broadcast(dims["dim_site"].select("site_nk", "site_sk"))
    rows = (bound.join(site, "site_nk")
            .select(
                "equipment_usage_sk", "equipment_usage_id", date_key(F.col("full_date")).alias("date_key"), "site_sk", "equipment_sk",
                "operating_hours", "downtime_hours", "fuel_consumption", "maintenance_cost",
                utilization(F.col("operating_hours"), F.col("downtime_hours")).alias("utilization_rate"), *also))
    return rows.select(*layouts.column_names(layouts.FACT_EQUIPMENT_USAGE), *also)
