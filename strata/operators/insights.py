"""Rule-based findings over the sliced KPI cube, one typed row per finding.

A trend finding summarises a monthly series: periods, peak and trough (the earliest
period wins a tie), first and last value, change, direction and the peak's share of the
total. All series of the dashboard are summarised in one grouped aggregate, so adding a
series adds no job. Conditions (equipment, finance) are rule tables over the totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.functions.dates import period
from strata.functions.ratios import ratio_or_null, ratio_or_zero

TREND_COLUMNS = ["n_periods", "peak_period", "peak_value", "trough_period", "trough_value", "first_value",
                 "last_value", "total", "change", "change_pct", "top_share", "direction"]


def _trend_aggregates() -> list[Column]:
    v, t, p = F.col("value"), F.col("t"), F.col("period")
    return [
        F.count(F.lit(1)).alias("n_periods"),
        F.max(F.struct(v.alias("v"), (-t).alias("nt"), p.alias("p"))).alias("peak"),
        F.min(F.struct(v.alias("v"), t.alias("t"), p.alias("p"))).alias("trough"),
        F.min(F.struct(t.alias("t"), v.alias("v"))).alias("first"),
        F.max(F.struct(t.alias("t"), v.alias("v"))).alias("last"),
        F.sum(v).alias("total"),
    ]


def _trend_columns() -> list[Column]:
    single = F.col("n_periods") == 1
    change = F.col("last.v") - F.col("first.v")
    return [
        F.col("n_periods").cast("bigint").alias("n_periods"),
        F.col("peak.p").alias("peak_period"), F.col("peak.v").alias("peak_value"),
        F.col("trough.p").alias("trough_period"), F.col("trough.v").alias("trough_value"),
        F.col("first.v").alias("first_value"), F.col("last.v").alias("last_value"),
        F.col("total"),
        F.when(single, F.lit(None).cast("double")).otherwise(change).alias("change"),
        F.when(single, F.lit(None).cast("double")).otherwise(ratio_or_null(change, F.col("first.v"))).alias("change_pct"),
        ratio_or_zero(F.col("peak.v"), F.col("total")).alias("top_share"),
        F.when(single, "single_period").when(change > 0, "up").when(change < 0, "down").otherwise("flat")
        .alias("direction"),
    ]


def series_points(by_month: DataFrame, measure: str, name: str | None = None) -> DataFrame:
    """(series, t, period, value) points of one measure of a by-month frame, NULL values dropped."""
    pts = by_month.select(
        F.lit(name or measure).alias("series"),
        (F.col("year") * 12 + F.col("month")).alias("t"),
        period(F.col("year"), F.col("month")).alias("period"),
        F.col(measure).cast("double").alias("value"))
    return pts.filter(F.col("value").isNotNull())


def trend_insight(by_month: DataFrame, measure: str) -> DataFrame:
    """One finding row for a series; no row for an empty series."""
    pts = series_points(by_month, measure)
    agg = pts.groupBy("series").agg(*_trend_aggregates())
    return agg.select(*_trend_columns())


def trend_insight_suite(series: Sequence[DataFrame]) -> DataFrame:
    """Findings for many series at once: ``series`` are frames from ``series_points``."""
    pts = series[0]
    for s in series[1:]:
        pts = pts.unionByName(s)
    return pts.groupBy("series").agg(*_trend_aggregates()).select("series", *_trend_columns())


SUITE_SERIES = [
    ("produced_volume", "production", "total_produced_volume"),
    ("production_cost", "production", "total_production_cost"),
    ("downtime_hours", "equipment", "total_downtime_hours"),
    ("operating_hours", "equipment", "total_operating_hours"),
    ("maintenance_cost", "equipment", "total_maintenance_cost"),
    ("downtime_ratio", "equipment", None),
    ("cost_variance", "financial", "total_cost_variance"),
]


def suite_points(sliced: DataFrame) -> DataFrame:
    """All dashboard monthly series as (series, t, period, value) points from one aggregate.

    Each subject's months are summed once (NULL cells ignored, 0 if none, as the monthly
    tabs show them), then one explode turns the sums into the seven series.
    """
    measures = ["total_produced_volume", "total_production_cost", "total_downtime_hours", "total_operating_hours",
                "total_maintenance_cost", "total_cost_variance"]
    monthly = sliced.filter(F.col("year").isNotNull() & F.col("month").isNotNull()).groupBy(
        "subject_area", "year", "month").agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("double").alias(m) for m in measures])
    down, op = F.col("total_downtime_hours"), F.col("total_operating_hours")
    points = []
    for name, subject, measure in SUITE_SERIES:
        value = ratio_or_null(down, down + op) if measure is None else F.col(measure)
        points.append(F.when(F.col("subject_area") == subject,
                             F.struct(F.lit(name).alias("series"), value.alias("value"))))
    exploded = monthly.select("year", "month", F.explode(F.array(*points)).alias("p")).filter(
        F.col("p").isNotNull())
    return exploded.select(
        F.col("p.series").alias("series"), (F.col("year") * 12 + F.col("month")).alias("t"),
        period(F.col("year"), F.col("month")).alias("period"), F.col("p.value").alias("value")).filter(
        F.col("value").isNotNull())


def region_concentration(by_region: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Top region per series, its share of the total and a flag above one half."""
    frames = [df.select(F.lit(name).alias("series"), "region", F.col(measure).cast("double").alias("value"))
              for name, df, measure in by_region]
    pts = frames[0]
    for f in frames[1:]:
        pts = pts.unionByName(f)
    w = Window.partitionBy("series").orderBy(F.col("value").desc_nulls_last(), F.col("region").cast("binary"))
    totals = pts.groupBy("series").agg(F.sum("value").alias("total"))
    top = pts.withColumn("_r", F.row_number().over(w)).filter("_r = 1").join(totals, "series")
    share = ratio_or_zero(F.col("value"), F.col("total"))
    return top.select(
        "series", F.col("region").alias("top_region"), F.col("value").alias("top_value"),
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"), share.alias("share"),
        F.when(share > 0.5, "warning").otherwise("info").alias("status"))


def equipment_condition(totals: DataFrame) -> DataFrame:
    op = F.col("total_operating_hours").cast("double")
    down = F.col("total_downtime_hours").cast("double")
    total_time = op + down
    ratio = ratio_or_zero(down, total_time)
    return totals.select(
        total_time.alias("total_time"),
        ratio_or_zero(op, total_time).alias("utilization"),
        ratio.alias("downtime_ratio"),
        ratio_or_zero(F.col("total_maintenance_cost").cast("double"), op).alias("maintenance_per_hour"),
        ratio_or_zero(F.col("total_fuel_consumption").cast("double"), op).alias("fuel_per_hour"),
        F.when(total_time == 0, "neutral").when(ratio >= 0.30, "warning").when(ratio >= 0.10, "warning")
        .otherwise("good").alias("status"),
        F.when(total_time == 0, "none").when(ratio >= 0.30, "high").when(ratio >= 0.10, "visible")
        .otherwise("low").alias("level"))


def financial_condition(totals: DataFrame) -> DataFrame:
    b, a, v = F.col("total_budgeted_cost"), F.col("total_actual_cost"), F.col("total_cost_variance")
    return totals.select(
        b.alias("budgeted"), a.alias("actual"), v.alias("variance"),
        ratio_or_null(v, b).alias("variance_ratio"),
        F.when(b == 0, "neutral").when(v > 0, "warning").when(v < 0, "good").otherwise("info").alias("status"),
        F.when(b == 0, "no_budget").when(v > 0, "over").when(v < 0, "under").otherwise("on_budget")
        .alias("position"))


def overview_finance_status(totals: DataFrame) -> DataFrame:
    v = F.col("total_cost_variance")
    return totals.select(v.alias("total_cost_variance"),
                         F.when(v > 0, "warning").when(v < 0, "good").otherwise("info").alias("status"))


def top_ratio_region(equipment_by_region: DataFrame) -> DataFrame:
    """The region with the highest downtime ratio (NULL last, ties to the smallest name)."""
    return (equipment_by_region
            .orderBy(F.col("downtime_ratio").desc_nulls_last(), F.col("region").cast("binary"))
            .limit(1)
            .select("region", "downtime_ratio", "total_downtime_hours", "total_operating_hours"))


CARD_TOTALS = ["total_produced_volume", "total_production_cost", "total_operating_hours", "total_downtime_hours",
               "total_budgeted_cost", "total_actual_cost", "total_cost_variance"]


def formatted_kpi_cards(totals_and_ratios: DataFrame) -> DataFrame:
    """Display strings: thousands-separated totals, two-decimal cost per volume, percentages.

    Takes the one-row frame of ``kpi_ratios(totals, keep_totals=True)``.
    """
    both = totals_and_ratios
    cards = []
    for m in CARD_TOTALS:
        v = F.col(m).cast("double")
        cards.append(F.struct(F.lit(m).alias("metric"), v.alias("value"),
                              F.coalesce(F.format_number(v, 0), F.lit("0")).alias("display")))
    cpv = F.col("avg_cost_per_volume")
    cards.append(F.struct(F.lit("avg_cost_per_volume").alias("metric"), cpv.alias("value"),
                          F.coalesce(F.format_number(cpv, 2), F.lit("0.00")).alias("display")))
    util = F.col("utilization_rate")
    cards.append(F.struct(F.lit("utilization_rate").alias("metric"), util.alias("value"),
                          F.coalesce(F.format_string("%.2f%%", util * 100), F.lit("0.00%")).alias("display")))
    return both.select(F.explode(F.array(*cards)).alias("c")).select("c.*")


def measure_mean_and_distinct(sliced: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean (unreadable values missing) and distinct count of each named column."""
    present = [c for c in columns if c in sliced.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(present):
        aggs.append(F.avg(F.col(c).try_cast("double")).alias(f"m{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d{i}"))
    stats = sliced.agg(*aggs)
    rows = []
    for c in columns:
        if c in present:
            i = present.index(c)
            mean = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.col(f"m{i}"))
            rows.append(F.struct(F.lit(c).alias("column_name"), mean.alias("mean_value"),
                                 F.col(f"d{i}").cast("bigint").alias("distinct_count")))
        else:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(0.0).alias("mean_value"),
                                 F.lit(0).cast("bigint").alias("distinct_count")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
