"""Marts, daily detail and dashboard rollups, worked out again with pandas from the stored tables."""

import numpy as np
import pandas as pd
import pytest

from strata import jobs
from strata.operators import insights, kpi, marts

CHOSEN = kpi.Slice(subjects=["production", "equipment", "financial"], years=[2024], regions=None)


def frame(df):
    """Numbers as floats, dates as they are."""
    out = df.toPandas()
    for field in df.schema.fields:
        if field.dataType.typeName() == "decimal":
            out[field.name] = out[field.name].astype(float)
    return out


def same(got, want, keys):
    """Equal columns and rows, whatever their order; numbers up to rounding."""
    assert sorted(got.columns) == sorted(want.columns)
    assert len(got) == len(want) > 0
    got, want = (d.sort_values(keys, na_position="last").reset_index(drop=True)[sorted(d.columns)] for d in (got, want))
    for c in got.columns:
        if pd.api.types.is_numeric_dtype(want[c]) and want[c].dtype != bool:
            assert np.allclose(got[c].astype(float), want[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert got[c].astype(object).where(got[c].notna(), None).tolist() == want[c].astype(object).where(want[c].notna(), None).tolist(), c


def ratio(num, den):
    return num / den.where(den != 0)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def stored(spark, folder):
    return {name: frame(df) for name, df in jobs.loaded_warehouse(spark, folder).tables.items()}


@pytest.fixture(scope="module")
def cube(spark, folder):
    return frame(jobs.kpi_monthly(spark, folder))


@pytest.fixture(scope="module")
def chosen(cube):
    return cube[(cube.year == 2024) & cube.region.notna()]


def joined(stored, fact, *dims):
    """The fact with all its dimensions' columns; a missing member leaves them empty."""
    out = stored[fact]
    for dim, key in (("dim_date", "date_key"), ("dim_site", "site_sk"), *dims):
        out = out.merge(stored[dim], on=key, how="left", suffixes=("", "_other"))
    return out


def test_production_mart(spark, folder, stored):
    want = joined(stored, "fact_production", ("dim_material", "material_sk"), ("dim_employee", "employee_sk"), ("dim_shift", "shift_sk"))
    want["cost_per_volume"] = ratio(want.production_cost, want.produced_volume)
    got = frame(jobs.mart_production(spark, folder))
    same(got, want[got.columns], ["production_id"])


def test_equipment_mart_and_daily_detail(spark, folder, stored):
    want = joined(stored, "fact_equipment_usage", ("dim_equipment", "equipment_sk"))
    want["downtime_rate"] = ratio(want.downtime_hours, want.operating_hours.fillna(0) + want.downtime_hours.fillna(0))
    want["fuel_per_operating_hour"] = ratio(want.fuel_consumption, want.operating_hours)
    want["maintenance_cost_per_hour"] = ratio(want.maintenance_cost, want.operating_hours)
    got = frame(jobs.mart_equipment(spark, folder))
    same(got, want[got.columns], ["equipment_usage_id"])

    sums = {"total_operating_hours": "operating_hours", "total_downtime_hours": "downtime_hours",
            "total_fuel_consumption": "fuel_consumption", "total_maintenance_cost": "maintenance_cost"}
    grouped = want.groupby(marts.DAILY_KEYS, dropna=False)
    daily = pd.DataFrame({total: grouped[c].sum(min_count=1) for total, c in sums.items()}).reset_index()
    hours = daily.total_operating_hours + daily.total_downtime_hours
    daily["utilization_rate"] = ratio(daily.total_operating_hours, hours)
    daily["downtime_ratio"] = ratio(daily.total_downtime_hours, hours)
    same(frame(jobs.equipment_daily(spark, folder)), daily, marts.DAILY_KEYS)

    detail = daily[(daily.year == 2024) & daily.region.notna()]
    same(frame(jobs.view_equipment_daily_detail(spark, folder, CHOSEN)), detail, marts.DAILY_KEYS)
    assert jobs.view_equipment_daily_detail(spark, folder, kpi.Slice(subjects=["production"])).count() == 0
    series = detail.groupby("full_date").total_fuel_consumption.sum(min_count=1).rename("value").reset_index()
    series["date_label"] = [d.strftime("%d %b %Y") for d in series.full_date]
    got = frame(jobs.daily_series(spark, folder, "total_fuel_consumption", CHOSEN))
    assert got.full_date.is_monotonic_increasing
    same(got, series, ["full_date"])
    coverage = jobs.equipment_daily_coverage(spark, folder).first()
    assert tuple(coverage) == (daily.full_date.min(), daily.full_date.max(), len(daily))


def test_financial_mart(spark, folder, stored):
    project = stored["dim_project"].rename(columns={"status": "project_status", "start_date": "project_start_date",
                                                    "end_date": "project_end_date"})
    want = joined(dict(stored, dim_project=project), "fact_transaction", ("dim_project", "project_sk"), ("dim_account", "account_sk"))
    want = want.rename(columns={"transaction_sk": "financial_sk", "transaction_id": "financial_id"})
    want["budget_realization_ratio"] = ratio(want.actual_cost, want.budgeted_cost)
    want["variance_ratio"] = ratio(want.cost_variance, want.budgeted_cost)
    got = frame(jobs.mart_financial(spark, folder))
    same(got, want[got.columns], ["financial_id"])


MONTHLY = [(jobs.production_by_month, "production", kpi.PRODUCTION_MEASURES),
           (jobs.equipment_by_month, "equipment", kpi.EQUIPMENT_MEASURES),
           (jobs.financial_by_month, "financial", kpi.FINANCIAL_MEASURES)]


@pytest.mark.parametrize("job, subject, measures", MONTHLY)
def test_monthly_rollups(spark, folder, chosen, job, subject, measures):
    want = chosen[chosen.subject_area == subject].groupby(["year", "month", "month_name"])[measures].sum().reset_index()
    want["period"] = [f"{y:.0f}-{m:02.0f}" for y, m in zip(want.year, want.month)]
    want["period_label"] = [f"{n} {y:.0f}" for n, y in zip(want.month_name, want.year)]
    if subject == "equipment":
        want["downtime_ratio"] = ratio(want.total_downtime_hours, want.total_downtime_hours + want.total_operating_hours)
    got = frame(job(spark, folder, CHOSEN))
    assert got.period.is_monotonic_increasing
    same(got, want, ["period"])
    if subject == "financial":
        long = want.melt(["year", "month", "period", "period_label"], ["total_budgeted_cost", "total_actual_cost"], "kind")
        long["kind"] = long.kind.map({"total_budgeted_cost": "Budgeted Cost", "total_actual_cost": "Actual Cost"})
        same(frame(jobs.budget_vs_actual_long(spark, folder, CHOSEN)), long, ["period", "kind"])


def test_regional_rollups(spark, folder, chosen):
    def sums(subject, measures):
        return chosen[chosen.subject_area == subject].groupby("region")[measures].sum().reset_index()

    same(frame(jobs.production_by_region(spark, folder, CHOSEN)), sums("production", kpi.PRODUCTION_MEASURES), ["region"])
    same(frame(jobs.financial_by_region(spark, folder, CHOSEN)), sums("financial", ["total_actual_cost"]), ["region"])
    want = sums("equipment", ["total_downtime_hours", "total_operating_hours", "total_maintenance_cost"])
    want["downtime_ratio"] = ratio(want.total_downtime_hours, want.total_downtime_hours + want.total_operating_hours)
    same(frame(jobs.equipment_by_region(spark, folder, CHOSEN)), want, ["region"])
    top = want.sort_values(["downtime_ratio", "region"], ascending=[False, True]).iloc[0]
    assert jobs.top_ratio_region(spark, folder, CHOSEN).first()["region"] == top.region


def test_headline_totals_ratios_and_cards(spark, folder, chosen):
    measures = [*kpi.PRODUCTION_MEASURES, *kpi.EQUIPMENT_MEASURES, *kpi.FINANCIAL_MEASURES]
    t = chosen[measures].sum()
    got = frame(jobs.kpi_totals(spark, folder, CHOSEN)).iloc[0]
    assert np.allclose(got[measures].astype(float), t, rtol=1e-9)
    hours = t.total_operating_hours + t.total_downtime_hours
    ratios = dict(avg_cost_per_volume=t.total_production_cost / t.total_produced_volume,
                  utilization_rate=t.total_operating_hours / hours, downtime_ratio=t.total_downtime_hours / hours,
                  maintenance_cost_per_hour=t.total_maintenance_cost / t.total_operating_hours,
                  fuel_per_operating_hour=t.total_fuel_consumption / t.total_operating_hours)
    assert jobs.kpi_ratios(spark, folder, CHOSEN).first().asDict() == pytest.approx(ratios)
    counts = {r["subject_area"]: r["total_rows"] for r in jobs.subject_row_count(spark, folder, CHOSEN).collect()}
    assert counts == chosen.subject_area.value_counts().to_dict()
    cards = {r["metric"]: r["display"] for r in jobs.formatted_kpi_cards(spark, folder, CHOSEN).collect()}
    assert cards == {**{m: f"{t[m]:,.0f}" for m in insights.CARD_TOTALS}, "avg_cost_per_volume": f"{ratios['avg_cost_per_volume']:,.2f}",
                     "utilization_rate": f"{100 * ratios['utilization_rate']:.2f}%"}


def test_filters_and_data_tabs(spark, folder, cube, chosen):
    offered = {f: sorted(cube[f].dropna().unique()) for f in ("subject_area", "year", "region")}
    got = frame(jobs.facet_values(spark, folder)).sort_values(["facet", "position"])
    for facet, values in offered.items():
        assert got[got.facet == facet].value.tolist() == [str(int(v)) if facet == "year" else v for v in values]
        assert got[got.facet == facet].position.tolist() == list(range(1, len(values) + 1))
    summary = {r["facet"]: (r["selected_count"], r["available_count"]) for r in jobs.facet_summary(spark, folder, CHOSEN).collect()}
    assert summary == {"subject_area": (3, 3), "year": (1, len(offered["year"])), "region": (len(offered["region"]),) * 2}

    keys = ["subject_area", "year", "month", "region"]
    same(frame(jobs.view_monthly_raw(spark, folder, CHOSEN)), chosen, keys)
    for job, subject, measures in ((jobs.view_production_data, "production", kpi.PRODUCTION_MEASURES),
                                   (jobs.view_equipment_monthly_data, "equipment", kpi.EQUIPMENT_MEASURES),
                                   (jobs.view_financial_data, "financial", kpi.FINANCIAL_MEASURES)):
        same(frame(job(spark, folder, CHOSEN)), chosen.loc[chosen.subject_area == subject, ["subject_area", *kpi.GROUP, *measures]], keys)
    coverage = {r["subject_area"]: tuple(r)[1:] for r in jobs.kpi_view_coverage(spark, folder).collect()}
    assert coverage == {s: (g.year.min(), g.year.max(), len(g)) for s, g in cube.groupby("subject_area")}


def test_trends_of_all_series_match_single_ones(spark, folder):
    suite = {r["series"]: r.asDict() for r in jobs.trend_insight_suite(spark, folder, CHOSEN).collect()}
    assert set(suite) == {name for name, _, _ in insights.SUITE_SERIES}
    for name, _, measure in insights.SUITE_SERIES:
        single = jobs.trend_insight(spark, folder, measure or "downtime_ratio", CHOSEN).first().asDict()
        assert {c: suite[name][c] for c in single} == {c: pytest.approx(v) if isinstance(v, float) else v for c, v in single.items()}


def test_mean_and_distinct_tolerate_missing_columns(spark, folder, chosen):
    rows = jobs.measure_mean_and_distinct(spark, folder, ["region", "total_actual_cost", "no_such"], CHOSEN).collect()
    cost = chosen.total_actual_cost
    assert [tuple(r) for r in rows] == [("region", None, chosen.region.nunique()),
                                        ("total_actual_cost", pytest.approx(cost.mean()), cost.nunique()), ("no_such", 0.0, 0)]
