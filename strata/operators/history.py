"""Type-2 equipment history, extended set-based in one pass per run.

A unit is keyed by md5 of its normalised name and model. Its tracked tuple is
(equipment_type, manufacture, capacity, purchase_date); NULL equals NULL and text is
compared exactly. For each key the run's distinct tuples are put in a fixed order (first
delivery, first usage date, then the tuple values) behind the key's current version.
Walking that sequence, a tuple that differs from the one before it opens a new version
and closes the previous one at the run time T. Because a skipped tuple always equals its
predecessor, "differs from the previous tuple" is the same as "differs from the current
version", so a window ``lag`` replaces the row-by-row walk. Several changes in one run
give zero-length versions stamped T, as a sequential walk would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.functions.dates import parse_flex_date
from strata.functions.keys import equipment_nk
from strata.operators.keyed import deal
from strata.sources import layouts

TRACKED = ("equipment_type", "manufacture", "capacity", "purchase_date")
FAR_FUTURE = dt.date(9999, 12, 31)


def run_units(equipment: DataFrame) -> DataFrame:
    """Staged usage rows that identify a unit, with key and parsed dates."""
    return equipment.filter(F.col("equipment_name").isNotNull() & F.col("model").isNotNull()).select(
        equipment_nk("equipment_name", "model").alias("equipment_nk"),
        "equipment_name", "model", "equipment_type", "manufacture", "capacity",
        parse_flex_date("purchase_date").alias("purchase_date"),
        parse_flex_date("date").alias("usage_date"),
        "batch_id",
    )


def run_tuples(units: DataFrame, *runs: str) -> DataFrame:
    """Distinct tracked tuples per key with the row that first brought them.

    A single run groups all rows together; ``runs`` names the columns that keep several apart.
    """
    first = F.min(F.struct(
        F.col("batch_id").alias("b"),
        F.col("usage_date").alias("d"),
        F.col("equipment_name").alias("name"),
        F.col("model").alias("model"),
    )).alias("first")
    # The first day by hash, so that the text of all usage rows is never sorted.
    days = units.groupBy("equipment_nk", *TRACKED, "equipment_name", "model", "batch_id").agg(
        F.coalesce(F.min("usage_date"), F.lit(FAR_FUTURE)).alias("usage_date"))
    return days.groupBy("equipment_nk", *TRACKED, *runs).agg(first)


def _same_tuple(prev: str) -> Column:
    cond = F.lit(True)
    for c in TRACKED:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prev}{c}"))
    return cond


def extend_history(prior: DataFrame, equipment: DataFrame, run_ts: dt.datetime, base: int,
                   partitions: int) -> DataFrame:
    """The full history after one run: prior versions (some closed) plus new versions."""
    cols = layouts.column_names(layouts.DIM_EQUIPMENT)
    tuples = run_tuples(run_units(equipment.coalesce(1) if partitions == 1 else equipment)).selectExpr(
        "equipment_nk", *TRACKED, "first.name AS equipment_name", "first.model AS model", "1 AS _new", "first.b AS _batch", "first.d AS _day")
    current = prior.filter("is_current").select(*cols, F.lit(0).alias("_new"), F.lit(0).alias("_batch"), F.lit(FAR_FUTURE).alias("_day"))
    walked = current.unionByName(tuples, allowMissingColumns=True)
    walked = walked.coalesce(1) if partitions == 1 else walked
    walk = Window.partitionBy("equipment_nk").orderBy("_new", "_batch", "_day", *[F.col(c).asc_nulls_last() for c in TRACKED])
    tracked = F.struct(*TRACKED)
    unit = walk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    versions = (walked.withColumn("_opens", (F.col("_new") == 1) & ~F.lag(tracked).over(walk).eqNullSafe(tracked))
                .withColumns({"_version": F.count_if("_opens").over(walk.rowsBetween(Window.unboundedPreceding, 0)),
                              "_last": F.count_if("_opens").over(unit)})
                .filter("_new = 0 OR _opens"))
    # A unit's versions stand in one partition, new ones ahead, so their surrogates rise in the order they were opened.
    numbered = deal(versions, partitions, "equipment_nk").sortWithinPartitions(F.col("_new").desc(), "equipment_nk", "_version").withColumn(
        "_fresh", F.lit(base + 1) + F.monotonically_increasing_id()).withColumn("_t", F.lit(run_ts).cast("timestamp_ntz"))
    values = {"equipment_sk": "if(_opens, _fresh, equipment_sk)", "effective_from": "if(_opens, _t, effective_from)",
              "effective_to": "CASE WHEN _version < _last THEN _t WHEN NOT _opens THEN effective_to END",
              "is_current": "_version = _last"}
    changed = numbered.selectExpr(*[f"{values.get(c, c)} AS {c}" for c in cols])
    return prior.filter("is_current IS NOT TRUE").select(*cols).unionByName(changed)
