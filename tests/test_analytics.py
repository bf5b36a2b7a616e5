"""Analyses checked against brute-force Python on small frames built here (made-up values)."""

import datetime as dt
import math
import random
import statistics
from decimal import Decimal

from strata.operators import analytics

D0 = dt.date(2024, 1, 1)


def unit_days(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for unit in ("u1", "u2", "u3"):
        for k in range(40):
            if rnd.random() < 0.3:
                continue
            op = None if rnd.random() < 0.05 else Decimal(str(round(rnd.uniform(0, 10), 2)))
            down = None if rnd.random() < 0.05 else Decimal(str(round(rnd.choice([0.1, 0.2, 0.3, 5, 9]), 2)))
            rows.append((unit, D0 + dt.timedelta(days=k), op, down))
    rows.append(("u4", D0, Decimal(0), Decimal(0)))
    return rows, spark.createDataFrame(rows, "equipment_nk string, full_date date, op decimal(38,6), down decimal(38,6)")


def test_rolling_window_matches_brute_force(spark):
    rows, df = unit_days(spark)
    got = {(r["equipment_nk"], r["full_date"]): r for r in analytics.rolling_utilization(df).collect()}
    for unit, day, _, _ in rows:
        win = [r for r in rows if r[0] == unit and 0 <= (day - r[1]).days <= 6]
        ops = [r[2] for r in win if r[2] is not None]
        downs = [r[3] for r in win if r[3] is not None]
        op = sum(ops) if ops else None
        down = sum(downs) if downs else None
        g = got[(unit, day)]
        assert g["days_7d"] == len(win)
        assert g["op_7d"] == op and g["down_7d"] == down
        if op is None or down is None or op + down == 0:
            assert g["util_7d"] is None
        else:
            assert math.isclose(g["util_7d"], float(op) / float(op + down))


def test_streaks_match_brute_force(spark):
    rows, df = unit_days(spark)
    got = sorted((r["equipment_nk"], r["start_date"], r["end_date"], r["days"])
                 for r in analytics.downtime_streaks(df, 0.30, 2).collect())
    heavy = {}
    for unit, day, op, down in rows:
        o, d = float(op or 0), float(down or 0)
        if o + d > 0 and d / (o + d) >= 0.30:
            heavy.setdefault(unit, []).append(day)
    want = []
    for unit, days in heavy.items():
        days.sort()
        start = prev = days[0]
        for day in days[1:] + [None]:
            if day is not None and (day - prev).days == 1:
                prev = day
                continue
            n = (prev - start).days + 1
            if n >= 2:
                want.append((unit, start, prev, n))
            if day is not None:
                start = prev = day
    assert got == sorted(want)


def test_outlier_days_match_brute_force(spark):
    rows, df = unit_days(spark)
    got = {(r["equipment_nk"], r["full_date"]): r["score"] for r in analytics.downtime_outlier_days(df).collect()}
    want = {}
    for unit in {r[0] for r in rows}:
        vals = [(r[1], float(r[3])) for r in rows if r[0] == unit and r[3] is not None]
        if not vals:
            continue
        med = statistics.median(v for _, v in vals)
        mad = statistics.median(abs(v - med) for _, v in vals)
        for day, v in vals:
            if mad > 0 and 0.6745 * (v - med) / mad > 3.5:
                want[(unit, day)] = 0.6745 * (v - med) / mad
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9)


def test_small_quantiles_are_exact_nearest_rank(spark):
    vals = [3.0, 1.0, 4.0, 1.5, 9.0, 2.6, 5.0]
    mart = spark.createDataFrame([("A", v) for v in vals] + [(None, 2.0), ("A", None)],
                                 "equipment_type string, fuel_per_operating_hour double")
    got = {r["equipment_type"]: r for r in analytics.approx_fuel_quantiles(mart).collect()}
    s = sorted(vals)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        assert got["A"][col] == s[math.ceil(q * len(s)) - 1]
    assert got["A"]["n"] == 7 and got[None]["n"] == 1


def test_distinct_items_are_counted_exactly(spark):
    df = spark.range(3000).selectExpr("if(id < 2990, 'large', NULL) AS g", "if(id % 10 = 0, NULL, id % 700) AS item")
    got = {r["g"]: r["n"] for r in analytics._distinct_per_group(df, ["g"], "item", "n").collect()}
    assert got == {"large": 630, None: 9}


def test_site_clusters_match_union_find(spark):
    from builders import make_rows
    from strata.sources import layouts
    from strata.sources.extracts import PRODUCTION, COST, stage
    # Made-up sites: B and C share coordinates, A and C share a name spelling.
    prod = make_rows(spark, layouts.PRODUCTION_LOG, [
        dict(site_id=1, site_name="North Pit", latitude="1.0001", longitude="2.0", batch_id=1),
        dict(site_id=2, site_name="South Pit", latitude="5.0", longitude="6.0", batch_id=1),
        dict(site_id=3, site_name="Lonely", latitude=None, longitude="6.0", batch_id=1)])
    cost = make_rows(spark, layouts.COST_LEDGER, [
        dict(site_id=1, site_name="north  pit", latitude="9.0", longitude="9.0", batch_id=1),
        dict(site_id=2, site_name="Other", latitude="5.0004", longitude="6.0", batch_id=1)])
    staged = {"production": stage(prod, PRODUCTION)[0], "transaction": stage(cost, COST)[0]}
    got = {r["site_nk"]: (r["cluster_id"], r["cluster_size"])
           for r in analytics.site_identity_resolution(staged).collect()}
    assert got["PRODUCTION:1"] == got["TRANSACTION:1"] == ("PRODUCTION:1", 2)
    assert got["PRODUCTION:2"] == got["TRANSACTION:2"] == ("PRODUCTION:2", 2)
    assert got["PRODUCTION:3"] == ("PRODUCTION:3", 1)


def test_quarter_rollup_subtotals_add_up(spark, data_root):
    from strata.jobs import kpi_quarter_rollup
    rows = kpi_quarter_rollup(spark, f"{data_root}/sf0.001").collect()
    by = {}
    for r in rows:
        by.setdefault(r["level"], []).append(r)
    total = by["all"][0]["total_produced_volume"]
    assert sum(r["total_produced_volume"] or 0 for r in by["year"]) == total
    for y in {r["year"] for r in by["year"]}:
        year_total = [r for r in by["year"] if r["year"] == y][0]["total_produced_volume"] or 0
        assert sum(r["total_produced_volume"] or 0 for r in by["quarter"] if r["year"] == y) == year_total


def test_downtime_forecast_matches_least_squares(spark):
    import numpy as np
    # Made-up monthly downtime for one region and type, with a gap month.
    months = [(2024, 1, 4.0), (2024, 2, 6.0), (2024, 3, 5.0), (2024, 5, 9.0), (2024, 6, 10.0), (2024, 7, 12.0),
              (2024, 8, 11.0)]
    rows = [("R", "Dozer", y, m, Decimal(str(v))) for y, m, v in months]
    mart = spark.createDataFrame(rows, "region string, equipment_type string, year int, month int, "
                                       "downtime_hours decimal(18,6)")
    late = spark.createDataFrame([("R", "Dozer", 2024, 9, Decimal("99"))], mart.schema)  # a stray row of an open month
    got = analytics.downtime_forecast(mart.union(late), last_delivery=8).first()
    v = np.zeros(8)
    for _, m, hours in months:
        v[m - 1] = hours
    slope, intercept = np.polyfit(np.arange(8), v, 1)
    assert (got["forecast_year"], got["forecast_month"], got["history_months"], got["last_value"]) == (2024, 9, 8, 11.0)
    assert math.isclose(got["trend_per_month"], slope, rel_tol=1e-9)
    assert math.isclose(got["forecast_downtime_hours"], max(0.0, slope * 8 + intercept), rel_tol=1e-9)


def test_failure_risk_is_smoothed_share_of_heavy_months(spark):
    from strata.sources import layouts
    from builders import make_rows
    versions = make_rows(spark, layouts.DIM_EQUIPMENT, [
        dict(equipment_sk=1, equipment_nk="a", is_current=True, effective_from=dt.datetime(2020, 1, 1)),
        dict(equipment_sk=2, equipment_nk="b", is_current=True, effective_from=dt.datetime(2020, 1, 1))])
    dates = make_rows(spark, layouts.DIM_DATE, [dict(date_key=20240000 + m * 100 + 1, year=2024, month=m)
                                                 for m in range(1, 5)])
    # Unit a: heavy in two of four months; unit b: never heavy.
    facts = [(1, 20240101, 5, 5), (1, 20240201, 9, 1), (1, 20240301, 6, 4), (1, 20240401, 10, 0),
             (2, 20240101, 9, 1), (2, 20240201, 9, 1)]
    fact = spark.createDataFrame([(sk, dk, Decimal(op), Decimal(down), Decimal(1)) for sk, dk, op, down in facts],
                                 "equipment_sk bigint, date_key int, operating_hours decimal(18,6), "
                                 "downtime_hours decimal(18,6), maintenance_cost decimal(18,6)")
    w = {"dim_equipment": versions, "dim_date": dates, "fact_equipment_usage": fact}
    got = {r["equipment_nk"]: r for r in analytics.equipment_failure_risk(w).collect()}
    assert got["a"]["heavy_months"] == 2 and got["a"]["active_months"] == 4
    assert math.isclose(got["a"]["risk_score"], 3 / 6) and math.isclose(got["b"]["risk_score"], 1 / 4)
