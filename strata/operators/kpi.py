"""The monthly KPI cube and the dashboard's slices and rollups over it.

``kpi_monthly`` is one sparse table: a row per (subject area, year, month, region) with
the measures of its subject and NULL in the others. It aggregates the facts joined only
to the calendar and site dimensions it needs (the other mart joins would not change a
total), with partial aggregation before the shuffle.

The slice functions reproduce the dashboard filters: three lists (subjects, years,
regions), all required, an empty list selecting nothing and NULL never matching.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.functions.dates import period, period_label
from strata.functions.ratios import ratio_or_null, ratio_or_zero
from strata.operators.joins import checked_broadcast

GROUP = ["year", "month", "month_name", "quarter", "region"]
PRODUCTION_MEASURES = ["total_produced_volume", "total_production_cost"]
EQUIPMENT_MEASURES = ["total_operating_hours", "total_downtime_hours", "total_fuel_consumption",
                      "total_maintenance_cost"]
FINANCIAL_MEASURES = ["total_budgeted_cost", "total_actual_cost", "total_cost_variance"]
KPI_COLUMNS = ["subject_area", *GROUP, *PRODUCTION_MEASURES, *EQUIPMENT_MEASURES, "avg_utilization_rate",
               *FINANCIAL_MEASURES]
KPI_TYPES = {
    "total_produced_volume": "decimal(38,6)", "total_production_cost": "decimal(38,12)",
    "total_operating_hours": "decimal(38,6)", "total_downtime_hours": "decimal(38,6)",
    "total_fuel_consumption": "decimal(38,6)", "total_maintenance_cost": "decimal(38,6)",
    "avg_utilization_rate": "double", "total_budgeted_cost": "decimal(38,6)",
    "total_actual_cost": "decimal(38,6)", "total_cost_variance": "decimal(38,6)",
}
SUBJECTS = ("production", "equipment", "financial")


def _calendar_and_region(w: dict[str, DataFrame], fact: str) -> DataFrame:
    date = checked_broadcast(w["dim_date"].select("date_key", "year", "month", "month_name", "quarter"))
    site = checked_broadcast(w["dim_site"].select("site_sk", "region"))
    return w[fact].join(date, "date_key", "left").join(site, "site_sk", "left")


def _typed_row(subject: str, values: dict[str, Column]) -> list[Column]:
    cols = [F.lit(subject).alias("subject_area"), *[F.col(c) for c in GROUP]]
    for name, typ in KPI_TYPES.items():
        cols.append((values[name] if name in values else F.lit(None)).cast(typ).alias(name))
    return cols


def kpi_monthly(w: dict[str, DataFrame]) -> DataFrame:
    prod = _calendar_and_region(w, "fact_production").groupBy(*GROUP).agg(
        F.sum("produced_volume").alias("v"), F.sum("production_cost").alias("c"))
    prod = prod.select(*_typed_row("production", {
        "total_produced_volume": F.col("v"), "total_production_cost": F.col("c")}))
    eq = _calendar_and_region(w, "fact_equipment_usage").groupBy(*GROUP).agg(
        F.sum("operating_hours").alias("op"), F.sum("downtime_hours").alias("down"),
        F.sum("fuel_consumption").alias("fuel"), F.sum("maintenance_cost").alias("maint"),
        F.avg("utilization_rate").alias("util"))
    eq = eq.select(*_typed_row("equipment", {
        "total_operating_hours": F.col("op"), "total_downtime_hours": F.col("down"),
        "total_fuel_consumption": F.col("fuel"), "total_maintenance_cost": F.col("maint"),
        "avg_utilization_rate": F.col("util")}))
    fin = _calendar_and_region(w, "fact_transaction").groupBy(*GROUP).agg(
        F.sum("budgeted_cost").alias("b"), F.sum("actual_cost").alias("a"), F.sum("cost_variance").alias("v"))
    fin = fin.select(*_typed_row("financial", {
        "total_budgeted_cost": F.col("b"), "total_actual_cost": F.col("a"), "total_cost_variance": F.col("v")}))
    return prod.unionByName(eq).unionByName(fin)


MEASURED = {"fact_production": ("production", PRODUCTION_MEASURES), "fact_equipment_usage": ("equipment", EQUIPMENT_MEASURES),
            "fact_transaction": ("financial", FINANCIAL_MEASURES)}


def site_month_sums(facts: dict[str, DataFrame], earlier: DataFrame | None = None) -> DataFrame:
    """The cube's measures per subject, site and month (yyyymm), added to ``earlier`` sums if there are any.

    A mean is kept as its sum and count, so sums of different facts add up to those of all.
    """
    totals = [m for m in KPI_TYPES if m.startswith("total_")]
    frames = [] if earlier is None else [earlier]
    for table, df in facts.items():
        subject, measures = MEASURED[table]
        values = {m: m.removeprefix("total_") if m in measures else "NULL" for m in totals}
        rate = "utilization_rate" if subject == "equipment" else "CAST(NULL AS double)"
        frames.append(df.selectExpr(
            f"'{subject}' AS subject_area", "site_sk", "date_key DIV 100 AS month", *[f"CAST({v} AS {KPI_TYPES[m]}) AS {m}" for m, v in values.items()],
            f"{rate} AS rate_sum", f"CAST({rate} IS NOT NULL AS bigint) AS rate_count"))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return rows.groupBy("subject_area", "site_sk", "month").agg(
        *[F.sum(m).cast(KPI_TYPES[m]).alias(m) for m in totals], F.sum("rate_sum").alias("rate_sum"), F.sum("rate_count").alias("rate_count"))


def kpi_of_sums(sums: DataFrame, dim_site: DataFrame) -> DataFrame:
    """``kpi_monthly`` from the sums of all facts, with the regions that the sites have now."""
    first = F.to_date(F.concat(F.col("month").cast("string"), F.lit("01")), "yyyyMMdd")
    merged = sums.join(dim_site.select("site_sk", "region"), "site_sk", "left").groupBy("subject_area", "month", "region").agg(
        *[F.sum(m).cast(kind).alias(m) for m, kind in KPI_TYPES.items() if m.startswith("total_")],
        ratio_or_null(F.sum("rate_sum"), F.sum("rate_count")).alias("avg_utilization_rate")).withColumn("_first", first)
    return merged.select("subject_area", F.year("_first").alias("year"), F.month("_first").alias("month"),
                         F.date_format("_first", "MMMM").alias("month_name"), F.quarter("_first").alias("quarter"), "region", *KPI_TYPES)


@dataclass(frozen=True)
class Slice:
    """Dashboard selections. ``None`` means every value the cube offers for that facet."""

    subjects: Sequence[str] | None = None
    years: Sequence[int] | None = None
    regions: Sequence[str] | None = None


def _in_list(c: Column, values: Sequence | None) -> Column:
    if values is None:
        return c.isNotNull()
    vals = [v for v in values if v is not None]
    if not vals:
        return F.lit(False)
    return c.isin(*vals)


def slice_kpis(kpi: DataFrame, sel: Slice = Slice()) -> DataFrame:
    """Cube rows whose subject, year and region each lie in the selection."""
    cond = (_in_list(F.col("subject_area"), sel.subjects) & _in_list(F.col("year"), sel.years)
            & _in_list(F.col("region"), sel.regions))
    return kpi.filter(cond)


def facet_values(kpi: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL subject areas, years and regions with 1-based positions."""
    frames = []
    for facet in ("subject_area", "year", "region"):
        vals = kpi.select(F.col(facet).alias("v")).filter(F.col("v").isNotNull()).distinct()
        order = F.col("v") if facet == "year" else F.col("v").cast("binary")
        w = Window.partitionBy(F.lit(facet)).orderBy(order)
        frames.append(vals.select(F.lit(facet).alias("facet"), F.col("v").cast("string").alias("value"),
                                  F.row_number().over(w).cast("int").alias("position")))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def facet_summary(kpi: DataFrame, sel: Slice = Slice()) -> DataFrame:
    """Selected versus available values per facet (a default selection is everything offered)."""
    avail = kpi.agg(*[F.count_distinct(c).alias(c) for c in ("subject_area", "year", "region")])
    sizes = {}
    for facet, chosen in (("subject_area", sel.subjects), ("year", sel.years), ("region", sel.regions)):
        sizes[facet] = F.col(facet) if chosen is None else F.lit(len(chosen))
    return avail.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), sizes[f].cast("int").alias("selected_count"),
                 F.col(f).cast("bigint").alias("available_count"))
        for f in ("subject_area", "year", "region")])).alias("s")).select("s.*")


def kpi_totals(sliced: DataFrame) -> DataFrame:
    """One row of headline totals; a sum with no values is 0."""
    measures = [*PRODUCTION_MEASURES, *EQUIPMENT_MEASURES, *FINANCIAL_MEASURES]
    return sliced.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(KPI_TYPES[m]).alias(m) for m in measures])


def kpi_ratios(totals: DataFrame, keep_totals: bool = False) -> DataFrame:
    """Ratios of the headline totals; a zero denominator gives 0."""
    op, down = F.col("total_operating_hours"), F.col("total_downtime_hours")
    kept = [F.col(c) for c in totals.columns] if keep_totals else []
    return totals.select(
        *kept,
        ratio_or_zero(F.col("total_production_cost"), F.col("total_produced_volume")).alias("avg_cost_per_volume"),
        ratio_or_zero(op, op + down).alias("utilization_rate"),
        ratio_or_zero(down, op + down).alias("downtime_ratio"),
        ratio_or_zero(F.col("total_maintenance_cost"), op).alias("maintenance_cost_per_hour"),
        ratio_or_zero(F.col("total_fuel_consumption"), op).alias("fuel_per_operating_hour"))


def subject_row_count(sliced: DataFrame) -> DataFrame:
    return sliced.groupBy("subject_area").agg(F.count(F.lit(1)).alias("total_rows"))


def _subject(sliced: DataFrame, subject: str) -> DataFrame:
    return sliced.filter(F.col("subject_area") == subject)


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(KPI_TYPES[c]).alias(c)


def _by_month(sliced: DataFrame, subject: str, measures: Sequence[str]) -> DataFrame:
    rows = _subject(sliced, subject).filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    agg = rows.groupBy("year", "month", "month_name").agg(*[_sum0(m) for m in measures])
    return agg.select("year", "month", "month_name",
                      period(F.col("year"), F.col("month")).alias("period"),
                      period_label(F.col("month_name"), F.col("year")).alias("period_label"), *measures)


def production_by_month(sliced: DataFrame) -> DataFrame:
    return _by_month(sliced, "production", PRODUCTION_MEASURES).orderBy("year", "month")


def equipment_by_month(sliced: DataFrame) -> DataFrame:
    m = _by_month(sliced, "equipment", EQUIPMENT_MEASURES)
    down, op = F.col("total_downtime_hours"), F.col("total_operating_hours")
    return m.withColumn("downtime_ratio", ratio_or_null(down, down + op)).orderBy("year", "month")


def financial_by_month(sliced: DataFrame) -> DataFrame:
    return _by_month(sliced, "financial", FINANCIAL_MEASURES).orderBy("year", "month")


def _by_region(sliced: DataFrame, subject: str, measures: Sequence[str]) -> DataFrame:
    rows = _subject(sliced, subject).filter(F.col("region").isNotNull())
    return rows.groupBy("region").agg(*[_sum0(m) for m in measures])


def production_by_region(sliced: DataFrame) -> DataFrame:
    return _by_region(sliced, "production", PRODUCTION_MEASURES)


def equipment_by_region(sliced: DataFrame) -> DataFrame:
    m = _by_region(sliced, "equipment", ["total_downtime_hours", "total_operating_hours", "total_maintenance_cost"])
    down, op = F.col("total_downtime_hours"), F.col("total_operating_hours")
    return m.withColumn("downtime_ratio", ratio_or_null(down, down + op))


def financial_by_region(sliced: DataFrame) -> DataFrame:
    return _by_region(sliced, "financial", ["total_actual_cost"])


def budget_vs_actual_long(by_month: DataFrame) -> DataFrame:
    """Monthly budget and actual in long form: one row per month and kind."""
    return by_month.select(
        "year", "month", "period", "period_label",
        F.explode(F.array(
            F.struct(F.lit("Budgeted Cost").alias("kind"), F.col("total_budgeted_cost").alias("value")),
            F.struct(F.lit("Actual Cost").alias("kind"), F.col("total_actual_cost").alias("value")))).alias("kv"),
    ).select("year", "month", "period", "period_label", "kv.kind", F.col("kv.value").cast("decimal(38,6)").alias("value"))


def project_available(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in the listed order."""
    return df.select(*[c for c in wanted if c in df.columns])


VIEW_PRODUCTION = ["subject_area", *GROUP, *PRODUCTION_MEASURES]
VIEW_EQUIPMENT = ["subject_area", *GROUP, *EQUIPMENT_MEASURES]
VIEW_FINANCIAL = ["subject_area", *GROUP, *FINANCIAL_MEASURES]


def view_production_data(sliced: DataFrame) -> DataFrame:
    return project_available(_subject(sliced, "production"), VIEW_PRODUCTION)


def view_equipment_monthly_data(sliced: DataFrame) -> DataFrame:
    return project_available(_subject(sliced, "equipment"), VIEW_EQUIPMENT)


def view_financial_data(sliced: DataFrame) -> DataFrame:
    return project_available(_subject(sliced, "financial"), VIEW_FINANCIAL)


def view_monthly_raw(sliced: DataFrame) -> DataFrame:
    return sliced.select(*KPI_COLUMNS).orderBy("subject_area", "year", "month")


def view_equipment_daily_detail(daily: DataFrame, sel: Slice = Slice()) -> DataFrame:
    """Daily equipment rows for the selected years and regions; none unless equipment is selected."""
    if sel.subjects is not None and "equipment" not in sel.subjects:
        return daily.limit(0)
    return daily.filter(_in_list(F.col("year"), sel.years) & _in_list(F.col("region"), sel.regions))


def daily_series(detail: DataFrame, measure: str) -> DataFrame:
    """One equipment measure summed per day, labelled 'dd MMM yyyy', in date order."""
    rows = detail.filter(F.col("full_date").isNotNull())
    agg = rows.groupBy("full_date").agg(F.sum(measure).cast("double").alias("value"))
    return agg.select("full_date", F.date_format("full_date", "dd MMM yyyy").alias("date_label"), "value") \
        .orderBy("full_date")
