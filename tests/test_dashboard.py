import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators import insights, kpi


def cube(spark, rows):
    cols = ", ".join(f"{c} {t}" for c, t in [("subject_area", "string"), ("year", "int"), ("month", "int"),
                                             ("month_name", "string"), ("quarter", "int"), ("region", "string")]
                     + list(kpi.KPI_TYPES.items()))
    full = []
    for r in rows:
        full.append(tuple(r.get(c) for c in kpi.KPI_COLUMNS))
    return spark.createDataFrame(full, cols)


def prod(year, month, region, volume):
    return dict(subject_area="production", year=year, month=month, month_name=dt.date(2024, month, 1).strftime("%B"),
                quarter=(month - 1) // 3 + 1, region=region, total_produced_volume=Decimal(str(volume)),
                total_production_cost=Decimal("1"))


def test_slice_empty_list_and_null_never_match(spark):
    c = cube(spark, [prod(2024, 1, "East", 5), prod(2024, 2, None, 7), dict(prod(2024, 3, "East", 1), year=None)])
    assert kpi.slice_kpis(c, kpi.Slice(regions=[])).count() == 0
    assert kpi.slice_kpis(c, kpi.Slice(regions=["East", None])).count() == 1
    assert kpi.slice_kpis(c).count() == 1
    assert kpi.slice_kpis(c, kpi.Slice(subjects=["production"], years=[2024, 2024], regions=["East"])).count() == 1


def test_totals_of_empty_slice_are_zero_and_ratios_zero(spark):
    c = cube(spark, [prod(2024, 1, "East", 5)])
    t = kpi.kpi_totals(kpi.slice_kpis(c, kpi.Slice(subjects=[])))
    row = t.first()
    assert all(v == 0 for v in row.asDict().values())
    r = kpi.kpi_ratios(t).first()
    assert r["utilization_rate"] == 0.0 and r["avg_cost_per_volume"] == 0.0


def series(spark, values):
    rows = [(2024, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "year int, month int, v double")


def test_trend_rules(spark):
    one = insights.trend_insight(series(spark, [5.0]), "v").first()
    assert one["direction"] == "single_period" and one["change"] is None and one["change_pct"] is None
    tie = insights.trend_insight(series(spark, [3.0, 9.0, 9.0, 1.0, 1.0]), "v").first()
    assert tie["peak_period"] == "2024-02" and tie["trough_period"] == "2024-04"
    assert tie["direction"] == "down" and tie["n_periods"] == 5
    zero = insights.trend_insight(series(spark, [0.0, 4.0]), "v").first()
    assert zero["change_pct"] is None and zero["direction"] == "up"
    neg = insights.trend_insight(series(spark, [-2.0, 2.0]), "v").first()
    assert neg["change_pct"] == -2.0
    flat = insights.trend_insight(series(spark, [0.0, 0.0]), "v").first()
    assert flat["direction"] == "flat" and flat["top_share"] == 0.0
    empty = spark.createDataFrame([(2024, 1, None)], "year int, month int, v double")
    assert insights.trend_insight(empty, "v").count() == 0


def test_region_concentration_threshold_and_ties(spark):
    def by_region(pairs):
        return spark.createDataFrame(pairs, "region string, total double")
    half = insights.region_concentration([("s", by_region([("B", 1.0), ("A", 1.0)]), "total")]).first()
    assert half["top_region"] == "A" and half["share"] == 0.5 and half["status"] == "info"
    over = insights.region_concentration([("s", by_region([("A", 51.0), ("B", 49.0)]), "total")]).first()
    assert over["status"] == "warning"
    none = insights.region_concentration([("s", by_region([("A", 0.0)]), "total")]).first()
    assert none["share"] == 0.0 and none["status"] == "info"


def totals(spark, op, down, budget=0, actual=0, variance=0):
    row = {m: Decimal(0) for m in [*kpi.PRODUCTION_MEASURES, *kpi.EQUIPMENT_MEASURES, *kpi.FINANCIAL_MEASURES]}
    row.update(total_operating_hours=Decimal(str(op)), total_downtime_hours=Decimal(str(down)),
               total_budgeted_cost=Decimal(str(budget)), total_actual_cost=Decimal(str(actual)),
               total_cost_variance=Decimal(str(variance)))
    return spark.createDataFrame([row]).select(*[F.col(c).cast(kpi.KPI_TYPES[c]) for c in row])


def test_equipment_condition_boundaries(spark):
    cases = [((7, 3), ("warning", "high")), ((9, 1), ("warning", "visible")), ((9001, 999), ("good", "low")),
             ((0, 0), ("neutral", "none"))]
    for (op, down), want in cases:
        r = insights.equipment_condition(totals(spark, op, down)).first()
        assert (r["status"], r["level"]) == want, (op, down)


def test_financial_condition_and_overview(spark):
    cases = [((0, 5, 5), ("neutral", "no_budget")), ((10, 12, 2), ("warning", "over")),
             ((10, 8, -2), ("good", "under")), ((10, 10, 0), ("info", "on_budget"))]
    for (b, a, v), want in cases:
        r = insights.financial_condition(totals(spark, 0, 0, b, a, v)).first()
        assert (r["status"], r["position"]) == want
    assert insights.overview_finance_status(totals(spark, 0, 0, 0, 5, 5)).first()["status"] == "warning"
