"""Operational analytics over the loaded warehouse.

Every analysis pre-aggregates facts to the grain it needs (unit-day, unit-month,
site-month, project-month) before any window, so a unit, site or project that holds a
third of all rows still reaches each window task as at most one row per day or month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from strata.functions.ratios import ratio_or_null
from strata.operators.joins import checked_broadcast
from strata.operators.dimensions import site_rows


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _dates(w: dict[str, DataFrame], *cols: str) -> DataFrame:
    return checked_broadcast(w["dim_date"].select("date_key", *cols))


# Rollups --------------------------------------------------------------------------------

ROLLUP_MEASURES = ["total_produced_volume", "total_operating_hours", "total_downtime_hours", "total_budgeted_cost",
                   "total_actual_cost"]


def kpi_quarter_rollup(w: dict[str, DataFrame]) -> DataFrame:
    """Sums by (year, quarter, region) with quarter, year and grand-total subtotals."""
    date = _dates(w, "year", "quarter")
    site = checked_broadcast(w["dim_site"].select("site_sk", "region"))

    def narrow(fact: str, values: dict[str, str]) -> DataFrame:
        f = w[fact].join(date, "date_key", "left").join(site, "site_sk", "left")
        return f.select("year", "quarter", "region", *[
            (F.col(values[m]) if m in values else F.lit(None)).cast("decimal(18,6)").alias(m) for m in ROLLUP_MEASURES])

    facts = _union([
        narrow("fact_production", {"total_produced_volume": "produced_volume"}),
        narrow("fact_equipment_usage", {"total_operating_hours": "operating_hours",
                                        "total_downtime_hours": "downtime_hours"}),
        narrow("fact_transaction", {"total_budgeted_cost": "budgeted_cost", "total_actual_cost": "actual_cost"}),
    ])
    agg = facts.rollup("year", "quarter", "region").agg(
        F.grouping_id().alias("_g"), *[F.sum(m).cast("decimal(38,6)").alias(m) for m in ROLLUP_MEASURES])
    level = (F.when(F.col("_g") == 0, "region").when(F.col("_g") == 1, "quarter").when(F.col("_g") == 3, "year")
             .otherwise("all"))
    return agg.select(level.alias("level"), "year", "quarter", "region", *ROLLUP_MEASURES)


HEADLINE = {"production": "total_produced_volume", "equipment": "total_operating_hours",
            "financial": "total_actual_cost"}


def kpi_year_over_year(kpi: DataFrame) -> DataFrame:
    """Each month of 2025 against the same month of 2024, per subject and region."""
    value = F.coalesce(*[F.when(F.col("subject_area") == s, F.col(m)) for s, m in HEADLINE.items()])
    rows = kpi.filter(F.col("year").isin(2024, 2025)).select("subject_area", "month", "region", "year",
                                                            value.cast("decimal(38,6)").alias("v"))
    agg = rows.groupBy("subject_area", "month", "region").agg(
        F.max(F.when(F.col("year") == 2024, F.col("v"))).alias("value_2024"),
        F.max(F.when(F.col("year") == 2025, F.col("v"))).alias("value_2025"))
    change = (F.col("value_2025") - F.col("value_2024")).cast("decimal(38,6)")
    return agg.select("subject_area", "month", "region", "value_2024", "value_2025", change.alias("change"),
                      ratio_or_null(change, F.col("value_2024")).alias("change_pct"))


def shift_weekday_production(w: dict[str, DataFrame]) -> DataFrame:
    shift = F.broadcast(w["dim_shift"].select("shift_sk", "shift_id", "shift_name"))
    f = w["fact_production"].join(_dates(w, "is_weekend"), "date_key", "left").join(shift, "shift_sk", "left")
    agg = f.groupBy("shift_id", "is_weekend").agg(
        F.max("shift_name").alias("shift_name"), F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.sum("produced_volume").cast("decimal(38,6)").alias("total_produced_volume"),
        F.sum("production_cost").cast("decimal(38,12)").alias("total_production_cost"),
        F.count("produced_volume").alias("_n"))
    return agg.select("shift_id", "is_weekend", "shift_name", "fact_rows", "total_produced_volume",
                      "total_production_cost",
                      ratio_or_null(F.col("total_produced_volume"), F.col("_n")).alias("avg_volume_per_record"))


def material_unit_cost(mart_production: DataFrame) -> DataFrame:
    agg = mart_production.groupBy("material_type", "year", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.sum("produced_volume").cast("decimal(38,6)").alias("total_produced_volume"),
        F.sum("production_cost").cast("decimal(38,12)").alias("total_production_cost"))
    return agg.withColumn("cost_per_volume",
                          ratio_or_null(F.col("total_production_cost"), F.col("total_produced_volume")))


def fleet_utilization_by_type(mart_equipment: DataFrame) -> DataFrame:
    pre = mart_equipment.groupBy("equipment_type", "year", "month",
                                 F.lower(F.trim(F.col("equipment_name"))).alias("unit")).agg(
        F.sum("operating_hours").alias("op"), F.sum("downtime_hours").alias("down"),
        F.sum("utilization_rate").alias("rate_sum"), F.count("utilization_rate").alias("rate_n"))
    agg = pre.groupBy("equipment_type", "year", "month").agg(
        F.count("unit").cast("bigint").alias("units"),
        F.sum("op").cast("decimal(38,6)").alias("total_operating_hours"),
        F.sum("down").cast("decimal(38,6)").alias("total_downtime_hours"),
        F.sum("rate_sum").alias("_rs"), F.sum("rate_n").alias("_rn"))
    op, down = F.col("total_operating_hours"), F.col("total_downtime_hours")
    return agg.select("equipment_type", "year", "month", "units", "total_operating_hours", "total_downtime_hours",
                      ratio_or_null(op, op + down).alias("util_of_sums"),
                      ratio_or_null(F.col("_rs"), F.col("_rn")).alias("mean_row_rate"))


# Unit-day analyses ------------------------------------------------------------------------

def unit_days(w: dict[str, DataFrame]) -> DataFrame:
    """Daily operating and downtime sums per equipment unit (all versions of a key are one unit)."""
    eq = w["dim_equipment"].select("equipment_sk", "equipment_nk")
    f = w["fact_equipment_usage"].join(eq, "equipment_sk", "left").join(_dates(w, "full_date"), "date_key", "left")
    return f.groupBy("equipment_nk", "full_date").agg(
        F.sum("operating_hours").alias("op"), F.sum("downtime_hours").alias("down"))


def rolling_utilization(days: DataFrame, window_days: int = 7) -> DataFrame:
    w = (Window.partitionBy("equipment_nk").orderBy(F.unix_date(F.col("full_date")))
         .rangeBetween(-(window_days - 1), 0))
    out = days.select(
        "equipment_nk", "full_date",
        F.sum("op").over(w).cast("decimal(38,6)").alias("op_7d"),
        F.sum("down").over(w).cast("decimal(38,6)").alias("down_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"))
    return out.select("equipment_nk", "full_date", "op_7d", "down_7d",
                      ratio_or_null(F.col("op_7d"), F.col("op_7d") + F.col("down_7d")).alias("util_7d"), "days_7d")


def downtime_streaks(days: DataFrame, threshold: float = 0.30, min_days: int = 2) -> DataFrame:
    """Maximal runs of consecutive heavy-downtime days per unit."""
    op, down = F.coalesce(F.col("op"), F.lit(0)), F.coalesce(F.col("down"), F.lit(0))
    heavy = days.filter((op + down > 0) & (down.cast("double") / (op + down).cast("double") >= threshold))
    order = Window.partitionBy("equipment_nk").orderBy("full_date")
    islands = heavy.withColumn("_grp", F.date_sub(F.col("full_date"), F.row_number().over(order)))
    streaks = islands.groupBy("equipment_nk", "_grp").agg(
        F.min("full_date").alias("start_date"), F.max("full_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum(F.col("down")).cast("decimal(38,6)").alias("downtime_hours"))
    return streaks.filter(F.col("days") >= min_days).select("equipment_nk", "start_date", "end_date", "days",
                                                            "downtime_hours")


def downtime_outlier_days(days: DataFrame, cutoff: float = 3.5) -> DataFrame:
    """Unit-days far above the unit's median, scored by the median absolute deviation."""
    vals = days.filter(F.col("down").isNotNull()).select("equipment_nk", "full_date",
                                                         F.col("down").cast("decimal(38,6)").alias("downtime_hours"))
    med = vals.groupBy("equipment_nk").agg(F.median(F.col("downtime_hours").cast("double")).alias("unit_median"))
    dev = vals.join(med, "equipment_nk").withColumn(
        "_absdev", F.abs(F.col("downtime_hours").cast("double") - F.col("unit_median")))
    mad = dev.groupBy("equipment_nk").agg(F.median("_absdev").alias("unit_mad"))
    scored = dev.join(mad, "equipment_nk").withColumn(
        "score", F.lit(0.6745) * (F.col("downtime_hours").cast("double") - F.col("unit_median")) / F.col("unit_mad"))
    return scored.filter((F.col("unit_mad") > 0) & (F.col("score") > cutoff)).select(
        "equipment_nk", "full_date", "downtime_hours", "unit_median", "unit_mad", "score")


# Projects, sites and people -----------------------------------------------------------------

def project_months(w: dict[str, DataFrame]) -> DataFrame:
    project = w["dim_project"].select("project_sk", "project_id")
    f = w["fact_transaction"].join(project, "project_sk", "left").join(_dates(w, "year", "month"), "date_key", "left")
    return f.groupBy("project_id", "year", "month").agg(
        F.coalesce(F.sum("budgeted_cost"), F.lit(0)).cast("decimal(38,6)").alias("month_budget"),
        F.coalesce(F.sum("actual_cost"), F.lit(0)).cast("decimal(38,6)").alias("month_actual"))


def project_overrun_top(w: dict[str, DataFrame], k: int = 20) -> DataFrame:
    months = project_months(w)
    per = months.groupBy("project_id").agg(F.sum("month_budget").cast("decimal(38,6)").alias("budget"),
                                           F.sum("month_actual").cast("decimal(38,6)").alias("actual"))
    per = per.withColumn("overrun", (F.col("actual") - F.col("budget")).cast("decimal(38,6)")) \
        .filter(F.col("overrun") > 0)
    top = per.orderBy(F.col("overrun").desc(), F.col("project_id").asc()).limit(k)
    names = w["dim_project"].select("project_id", "project_name")
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("overrun").desc(), F.col("project_id").asc())).cast("int"))
    return ranked.join(names, "project_id", "left").select(
        "rank", "project_id", "project_name", "budget", "actual", "overrun",
        ratio_or_null(F.col("overrun"), F.col("budget")).alias("overrun_ratio"))


def budget_burn_cumulative(w: dict[str, DataFrame]) -> DataFrame:
    months = project_months(w)
    run = Window.partitionBy("project_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    out = months.select("project_id", "year", "month", "month_budget", "month_actual",
                        F.sum("month_budget").over(run).cast("decimal(38,6)").alias("cum_budget"),
                        F.sum("month_actual").over(run).cast("decimal(38,6)").alias("cum_actual"))
    return out.withColumn("over_budget", F.col("cum_actual") > F.col("cum_budget"))


def _production_site_month(w: dict[str, DataFrame]) -> DataFrame:
    site = checked_broadcast(w["dim_site"].select("site_sk", "site_nk"))
    return w["fact_production"].join(site, "site_sk", "left").join(_dates(w, "year", "month"), "date_key", "left")


def employee_productivity_rank(w: dict[str, DataFrame], k: int = 10) -> DataFrame:
    emp = w["dim_employee"].select("employee_sk", "employee_id", "employee_name")
    f = _production_site_month(w).join(emp, "employee_sk", "left")
    per = f.groupBy("site_nk", "year", "month", "employee_id").agg(
        F.sum("produced_volume").cast("decimal(38,6)").alias("volume"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.max("employee_name").alias("employee_name")).filter(F.col("volume").isNotNull())
    r = Window.partitionBy("site_nk", "year", "month").orderBy(F.col("volume").desc())
    ranked = per.withColumn("rank", F.rank().over(r).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("site_nk", "year", "month", "employee_id", "employee_name", "volume", "records", "rank")


def site_monthly_share(w: dict[str, DataFrame]) -> DataFrame:
    per = _production_site_month(w).groupBy("site_nk", "year", "month").agg(
        F.coalesce(F.sum("produced_volume"), F.lit(0)).cast("decimal(38,6)").alias("volume"))
    month = Window.partitionBy("year", "month")
    ranked = per.select("site_nk", "year", "month", "volume",
                        ratio_or_null(F.col("volume"), F.sum("volume").over(month)).alias("share"),
                        F.rank().over(month.orderBy(F.col("volume").desc())).cast("int").alias("rank"))
    return ranked


# Approximate sizing -----------------------------------------------------------------------

def _distinct_per_group(rows: DataFrame, group: Sequence[str], item: str, name: str) -> DataFrame:
    """Distinct items per group, counted exactly from the distinct (group, item) rows."""
    return rows.select(*group, item).distinct().groupBy(*group).agg(F.count(item).cast("bigint").alias(name))


def approx_distinct_units(w: dict[str, DataFrame]) -> DataFrame:
    date = _dates(w, "year", "month")
    site = checked_broadcast(w["dim_site"].select("site_sk", "region"))
    eq = w["dim_equipment"].select("equipment_sk", "equipment_nk")
    emp = w["dim_employee"].select("employee_sk", "employee_id")
    units = (w["fact_equipment_usage"].join(date, "date_key", "left").join(site, "site_sk", "left")
             .join(eq, "equipment_sk", "left").select("region", "year", "month", "equipment_nk"))
    people = (w["fact_production"].join(date, "date_key", "left").join(site, "site_sk", "left")
              .join(emp, "employee_sk", "left").select("region", "year", "month", "employee_id"))
    keys = ["region", "year", "month"]
    u = _distinct_per_group(units, keys, "equipment_nk", "active_units").toDF(*[f"u_{g}" for g in keys], "active_units")
    p = _distinct_per_group(people, keys, "employee_id", "active_employees").toDF(
        *[f"p_{g}" for g in keys], "active_employees")
    joined = u.join(p, [u[f"u_{g}"].eqNullSafe(p[f"p_{g}"]) for g in keys], "full")
    return joined.select(*[F.coalesce(F.col(f"u_{g}"), F.col(f"p_{g}")).alias(g) for g in keys],
                         F.coalesce(F.col("active_units"), F.lit(0)).cast("bigint").alias("active_units"),
                         F.coalesce(F.col("active_employees"), F.lit(0)).cast("bigint").alias("active_employees"))


def approx_fuel_quantiles(mart_equipment: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of fuel per operating hour by equipment type."""
    v = mart_equipment.filter(F.col("fuel_per_operating_hour").isNotNull())
    q = F.percentile_approx("fuel_per_operating_hour", [0.5, 0.9, 0.99], accuracy)
    agg = v.groupBy("equipment_type").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    return agg.select("equipment_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


# Repairs ----------------------------------------------------------------------------------

def repair_intervals(w: dict[str, DataFrame], large: float = 10_000) -> DataFrame:
    """A unit's hours between large repairs: days on which its maintenance costs ``large`` or more.

    Each large repair ends an interval, which holds its day. What follows the last one, or
    all usage of a unit without one, is an open interval without a repair date. All versions
    of a unit count together; sums without values are 0.
    """
    eq = w["dim_equipment"].select("equipment_sk", "equipment_nk")
    money = {c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,6)").alias(c) for c in ("maintenance_cost", "operating_hours", "downtime_hours")}
    days = (w["fact_equipment_usage"].groupBy("equipment_sk", "date_key").agg(*money.values()).join(eq, "equipment_sk")
            .groupBy("equipment_nk", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("day")).agg(*money.values()))
    unit = Window.partitionBy("equipment_nk").orderBy("day")
    repaired = F.col("maintenance_cost") >= large
    numbered = days.withColumn("_interval", F.coalesce(F.sum(repaired.cast("int")).over(
        unit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rows = numbered.groupBy("equipment_nk", "_interval").agg(
        F.max(F.when(repaired, F.col("day"))).alias("repair_date"), F.max(F.when(repaired, F.col("maintenance_cost"))).alias("repair_cost"),
        F.count(F.lit(1)).alias("usage_days"), money["operating_hours"], money["downtime_hours"])
    before = F.lag("repair_date").over(Window.partitionBy("equipment_nk").orderBy("_interval"))
    return rows.select("equipment_nk", "repair_date", before.alias("previous_repair"), "repair_cost", "usage_days", "operating_hours",
                       "downtime_hours")


# Site identity ----------------------------------------------------------------------------

def site_links(staged: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Distinct (site_nk, link key) pairs (normalised name, rounded coordinates) and all site keys."""
    rows = site_rows(staged)
    name_key = F.concat(F.lit("n:"), F.lower(F.regexp_replace(F.col("site_name"), r"\s", "")))
    coord_key = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.concat(
        F.lit("c:"), F.round(F.col("latitude"), 3).cast("string"), F.lit(","),
        F.round(F.col("longitude"), 3).cast("string")))
    links = rows.select("site_nk", F.explode(F.array(name_key, coord_key)).alias("link")).filter(
        F.col("link").isNotNull())
    nodes = rows.select("site_nk").distinct()
    return links.distinct(), nodes


def site_identity_resolution(staged: dict[str, DataFrame]) -> DataFrame:
    """Connected components of site keys linked by shared name or coordinate keys.

    Each round gives every link key the smallest label among its sites, then every site
    the smallest label among its keys, and lets the site follow that label to the label's
    own one, which halves long chains. Rounds go on until no label changes. Labels start
    as the site keys themselves, so a cluster ends labelled by its smallest key.
    """
    links, nodes = site_links(staged)
    links = links.checkpoint()
    labels = nodes.select("site_nk", F.col("site_nk").alias("label")).checkpoint()
    moved = True
    while moved:
        key_label = links.join(labels, "site_nk").groupBy("link").agg(F.min("label").alias("kl"))
        site_best = links.join(key_label, "link").groupBy("site_nk").agg(F.min("kl").alias("best"))
        follow = labels.select(F.col("site_nk").alias("best"), F.col("label").alias("next"))
        updated = labels.join(site_best, "site_nk", "left").join(follow, "best", "left").select(
            "site_nk", F.least("label", "best", "next").alias("label"), F.col("label").alias("_was")).checkpoint()
        moved = updated.filter("label <> _was").limit(1).count() > 0
        labels = updated.select("site_nk", "label")
    size = Window.partitionBy("label")
    return labels.select("site_nk", F.col("label").alias("cluster_id"),
                         F.count(F.lit(1)).over(size).cast("bigint").alias("cluster_size"))


# Forecasts and risk -----------------------------------------------------------------------

def monthly_downtime(mart_equipment: DataFrame) -> DataFrame:
    return mart_equipment.filter(F.col("year").isNotNull()).groupBy("region", "equipment_type", "year", "month").agg(
        F.coalesce(F.sum("downtime_hours"), F.lit(0)).cast("double").alias("downtime_hours"))


def downtime_forecast(mart_equipment: DataFrame, last_delivery: int) -> DataFrame:
    """Downtime per region and type in the month after the last delivery: mean level plus trend.

    Delivery 1 closes January 2024. A series runs from its first month to the month of the
    last delivery; months without rows count as zero, and stray rows of later, unfinished
    months are left out. The forecast extends the least-squares line over the whole series
    by one month, floored at zero.
    """
    last = 2024 * 12 + last_delivery - 1
    m = monthly_downtime(mart_equipment).withColumn("t", F.col("year") * 12 + F.col("month") - 1).filter(F.col("t") <= last)
    agg = m.groupBy("region", "equipment_type").agg(
        (F.lit(last + 1) - F.min("t")).cast("int").alias("n"), F.sum("downtime_hours").alias("total"),
        F.sum(F.col("downtime_hours") * (F.col("t") - last)).alias("moment"),
        F.coalesce(F.sum(F.when(F.col("t") == last, F.col("downtime_hours"))), F.lit(0.0)).alias("last_value"))
    # With months numbered -(n-1) ... 0, their mean and variance follow from n alone.
    mean, mean_t = F.col("total") / F.col("n"), -(F.col("n") - 1) / 2
    slope = F.when(F.col("n") > 1, (F.col("moment") / F.col("n") - mean_t * mean) / (
        (F.greatest("n", F.lit(2)) * F.greatest("n", F.lit(2)) - 1) / 12)).otherwise(F.lit(0.0))
    return agg.select("region", "equipment_type", F.lit((last + 1) // 12).alias("forecast_year"),
                      F.lit((last + 1) % 12 + 1).alias("forecast_month"), F.col("n").alias("history_months"),
                      "last_value", mean.alias("mean_downtime_hours"), slope.alias("trend_per_month"),
                      F.greatest(F.lit(0.0), mean + slope * (1 - mean_t)).alias("forecast_downtime_hours"))


def equipment_failure_risk(w: dict[str, DataFrame], heavy_ratio: float = 0.30) -> DataFrame:
    """Per unit: how often its months were heavy-downtime months, smoothed, with drivers.

    risk_score is the Laplace-smoothed share of heavy months, (heavy + 1) / (months + 2),
    an estimate of the chance that the next month is heavy; the driver columns explain it.
    """
    eq_all = w["dim_equipment"]
    eq = eq_all.select("equipment_sk", "equipment_nk")
    f = (w["fact_equipment_usage"].join(eq, "equipment_sk", "left")
         .join(_dates(w, "year", "month"), "date_key", "left"))
    months = f.groupBy("equipment_nk", "year", "month").agg(
        F.coalesce(F.sum("operating_hours"), F.lit(0)).cast("double").alias("op"),
        F.coalesce(F.sum("downtime_hours"), F.lit(0)).cast("double").alias("down"),
        F.coalesce(F.sum("maintenance_cost"), F.lit(0)).cast("double").alias("maint"))
    months = months.withColumn("ratio", ratio_or_null(F.col("down"), F.col("op") + F.col("down")))
    per = months.groupBy("equipment_nk").agg(
        F.count(F.lit(1)).cast("int").alias("active_months"),
        F.count_if(F.col("ratio") >= heavy_ratio).cast("int").alias("heavy_months"),
        F.sum("op").alias("op"), F.sum("down").alias("down"), F.sum("maint").alias("maint"),
        F.max_by("ratio", F.col("year") * 12 + F.col("month")).alias("last_month_ratio"))
    versions = eq_all.groupBy("equipment_nk").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.max_by("purchase_date", F.struct(F.col("is_current"), F.col("effective_from"))).alias("purchase_date"))
    out = per.join(versions, "equipment_nk", "left")
    return out.select(
        "equipment_nk", "active_months", "heavy_months",
        ratio_or_null(F.col("down"), F.col("op") + F.col("down")).alias("downtime_ratio"),
        ratio_or_null(F.col("maint"), F.col("op")).alias("maintenance_per_hour"),
        "last_month_ratio", "versions", "purchase_date",
        ((F.col("heavy_months") + 1) / (F.col("active_months") + 2)).cast("double").alias("risk_score"))
