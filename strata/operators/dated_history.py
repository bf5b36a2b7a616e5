"""Equipment history by usage date: what a unit was like on each day, whenever its rows arrived.

The load-time history (``strata.operators.history``) opens versions in order of arrival, so a
late row opens one that looks new. Here every observation counts on its own day: a unit's
attributes on a day are the latest known values up to that day, and a version is a longest
run of days on which none of them changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from strata.operators.history import TRACKED, run_units

TEXTS = ("equipment_type", "manufacture")


def observations(equipment: DataFrame, versions: DataFrame) -> DataFrame:
    """Unit, day and attributes of every staged usage row with a date and every known version.

    Text is trimmed and lower-cased, so spelling variants are no change.
    """
    used = run_units(equipment).select("equipment_nk", F.col("usage_date").alias("day"), *TRACKED)
    known = versions.select("equipment_nk", F.to_date("effective_from").alias("day"), *TRACKED)
    rows = used.unionByName(known).where("equipment_nk IS NOT NULL AND day IS NOT NULL")
    return rows.withColumns({c: F.lower(F.trim(c)) for c in TEXTS})


def unit_days(observed: DataFrame) -> DataFrame:
    """One row per unit and observed day: the attributes then, and the first day of their version.

    Where a day's observations differ, the most frequent value counts, then the smallest. An
    attribute without a value that day keeps its last one.
    """
    daily = observed.groupBy("equipment_nk", "day").agg(*[F.mode(c, True).alias(c) for c in TRACKED])
    by_day = Window.partitionBy("equipment_nk").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = daily.select("equipment_nk", "day", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in TRACKED])
    now = F.struct(*TRACKED)
    opens = ~F.lag(now).over(by_day).eqNullSafe(now)
    return filled.withColumn("_opens", F.when(opens, F.col("day"))).select(
        "equipment_nk", "day", *TRACKED, F.last("_opens", ignorenulls=True).over(so_far).alias("valid_from"))


def bind_usage(usage: DataFrame, days: DataFrame) -> DataFrame:
    """Usage facts (``equipment_nk``, ``full_date``) with the ``valid_from`` of the version valid on their day.

    A fact's own day is always an observed one, so this is an equality join, not a range join.
    """
    starts = days.select("equipment_nk", F.col("day").alias("full_date"), "valid_from")
    return usage.join(starts, ["equipment_nk", "full_date"], "left")


def history_by_date(equipment: DataFrame, versions: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per version with its first and last day and the number of usage facts within it.

    A unit's versions neither overlap nor leave gaps; the latest has no last day.
    """
    days = unit_days(observations(equipment, versions))
    usage = (tables["fact_equipment_usage"].select("equipment_sk", "date_key")
             .join(tables["dim_equipment"].select("equipment_sk", "equipment_nk"), "equipment_sk")
             .join(tables["dim_date"].select("date_key", "full_date"), "date_key"))
    used = bind_usage(usage, days).groupBy("equipment_nk", "valid_from").agg(F.count(F.lit(1)).alias("usage_facts"))
    spans = days.where("day = valid_from").withColumn(
        "valid_to", F.date_sub(F.lead("valid_from").over(Window.partitionBy("equipment_nk").orderBy("valid_from")), 1))
    return spans.join(used, ["equipment_nk", "valid_from"], "left").select(
        "equipment_nk", "valid_from", "valid_to", *TRACKED, F.coalesce("usage_facts", F.lit(0)).alias("usage_facts"))
