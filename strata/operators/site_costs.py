"""What physical sites produce, use and spend, across three systems that name them differently.

``clusters`` says which physical site (cluster_id) each site key belongs to. Facts are
summed up per stored site and month before they meet it, so a busy site sends a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from strata.functions.ratios import ratio_or_null
from strata.operators.joins import checked_broadcast

MEASURES = {
    "fact_production": {"produced_volume": "decimal(38,6)", "production_cost": "decimal(38,12)"},
    "fact_equipment_usage": {"operating_hours": "decimal(38,6)", "downtime_hours": "decimal(38,6)",
                             "fuel_consumption": "decimal(38,6)", "maintenance_cost": "decimal(38,6)"},
    "fact_transaction": {"budgeted_cost": "decimal(38,6)", "actual_cost": "decimal(38,6)"},
}
_KEYS = ["cluster_id", "year", "month"]


def _monthly(tables: dict[str, DataFrame], clusters: DataFrame, fact: str, also: Sequence[str] = ()) -> DataFrame:
    """A fact's measures per physical site and month, and per ``also``."""
    sums = {c: F.sum(c).cast(kind).alias(c) for c, kind in MEASURES[fact].items()}
    site = tables["dim_site"].select("site_sk", "site_nk").join(clusters.select("site_nk", "cluster_id"), "site_nk")
    month = [F.floor(F.col("date_key") / 10000).cast("int").alias("year"), (F.floor(F.col("date_key") / 100) % 100).cast("int").alias("month")]
    per_site = tables[fact].groupBy("site_sk", *month, *also).agg(*sums.values())
    return per_site.join(checked_broadcast(site), "site_sk").groupBy(*_KEYS, *also).agg(*sums.values())


def site_performance_monthly(tables: dict[str, DataFrame], clusters: DataFrame) -> DataFrame:
    """All measures of the three facts per physical site and month; a sum without values is NULL."""
    frames = [_monthly(tables, clusters, fact) for fact in MEASURES]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f, allowMissingColumns=True)
    kinds = {c: kind for group in MEASURES.values() for c, kind in group.items()}
    return rows.groupBy(*_KEYS).agg(*[F.max(c).cast(kind).alias(c) for c, kind in kinds.items()]).withColumn(
        "spend_per_volume", ratio_or_null(F.col("actual_cost"), F.col("produced_volume")))


def material_spend_allocation(tables: dict[str, DataFrame], clusters: DataFrame) -> DataFrame:
    """A site's spending in a month, divided among its materials in proportion to their production cost.

    Materials whose cost is not above 0 get nothing. Shares are rounded as running totals,
    so that a site's shares add up to its spending to the last digit. Spending that no
    material can take has a row without a material.
    """
    material = tables["dim_material"].select("material_sk", "material_id")
    made = _monthly(tables, clusters, "fact_production", ["material_sk"]).join(checked_broadcast(material), "material_sk").select(
        *_KEYS, "material_id", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in MEASURES["fact_production"].items()])
    spent = _monthly(tables, clusters, "fact_transaction").select(*_KEYS, F.coalesce("actual_cost", F.lit(0)).cast("decimal(38,6)").alias("spent"))
    site = Window.partitionBy(*_KEYS)
    upto = site.orderBy("material_id").rowsBetween(Window.unboundedPreceding, 0)
    weight = F.greatest("production_cost", F.lit(0)).cast("double")
    weighed = made.withColumn("_weight", weight).withColumns({"_all": F.sum("_weight").over(site), "_upto": F.sum("_weight").over(upto)})
    last = F.row_number().over(site.orderBy(F.when(F.col("_weight") > 0, F.col("material_id")).desc_nulls_last())) == 1
    joined = weighed.withColumn("_last", last).join(spent, _KEYS, "left").withColumn("spent", F.coalesce("spent", F.lit(0)))
    # From the last material with a weight on, the running total is the whole spending, whatever was rounded.
    share = F.when(F.col("_all") > 0, F.when(F.col("_last"), F.lit(1.0)).otherwise(F.col("_upto") / F.col("_all"))).otherwise(F.lit(0.0))
    total = F.when(share >= 1, F.col("spent")).otherwise((F.col("spent") * share).cast("decimal(38,6)")).cast("decimal(38,6)")
    running = joined.withColumn("_total", total)
    before = F.coalesce(F.lag("_total").over(site.orderBy("material_id")), F.lit(0))
    charged = running.select(*_KEYS, "material_id", "produced_volume", "production_cost",
                             F.when(F.col("_weight") > 0, F.col("_total") - before).otherwise(F.lit(0)).cast("decimal(38,6)").alias("allocated_cost"))
    takers = made.filter("production_cost > 0").select(*_KEYS).distinct()
    left = spent.filter("spent <> 0").join(takers, _KEYS, "left_anti").select(
        *_KEYS, F.lit(None).cast("bigint").alias("material_id"), F.lit(0).cast("decimal(38,6)").alias("produced_volume"),
        F.lit(0).cast("decimal(38,12)").alias("production_cost"), F.col("spent").alias("allocated_cost"))
    return charged.unionByName(left).withColumn("cost_per_volume", ratio_or_null(F.col("allocated_cost"), F.col("produced_volume")))
