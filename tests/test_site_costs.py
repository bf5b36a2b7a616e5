"""Physical sites across three systems, against sums over all facts in plain Python."""

from collections import defaultdict
from decimal import Decimal

from strata import jobs


def facts_by_site(spark, folder):
    tables = jobs.loaded_warehouse(spark, folder).tables
    site = {r["site_sk"]: r["site_nk"] for r in tables["dim_site"].collect()}
    cluster = {r["site_nk"]: r["cluster_id"] for r in jobs.site_identity_resolution(spark, folder).collect()}
    out = {}
    for fact in ("fact_production", "fact_equipment_usage", "fact_transaction"):
        out[fact] = [((cluster[site[r["site_sk"]]], r["date_key"] // 10000, r["date_key"] // 100 % 100), r) for r in tables[fact].collect()]
    material = {r["material_sk"]: r["material_id"] for r in tables["dim_material"].collect()}
    return out, material


def test_site_performance_and_allocation(spark, data_root):
    folder = f"{data_root}/sf0.001"
    facts, material = facts_by_site(spark, folder)
    want = defaultdict(dict)
    for fact, columns in (("fact_production", ["produced_volume", "production_cost"]), ("fact_transaction", ["budgeted_cost", "actual_cost"]),
                          ("fact_equipment_usage", ["operating_hours", "downtime_hours", "fuel_consumption", "maintenance_cost"])):
        for key, r in facts[fact]:
            for c in columns:
                if r[c] is not None:
                    want[key][c] = want[key].get(c, 0) + r[c]
                want[key].setdefault("any", 1)
    got = {(r["cluster_id"], r["year"], r["month"]): r.asDict() for r in jobs.site_performance_monthly(spark, folder).collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        assert {c: v for c, v in r.items() if v is not None and c not in ("cluster_id", "year", "month", "spend_per_volume")} == {
            c: v for c, v in want[key].items() if c != "any"}

    spent, made = defaultdict(Decimal), defaultdict(lambda: defaultdict(Decimal))
    for key, r in facts["fact_transaction"]:
        spent[key] += r["actual_cost"] or 0
    for key, r in facts["fact_production"]:
        made[key][material[r["material_sk"]]] += r["production_cost"] or 0
    charged = defaultdict(dict)
    for r in jobs.material_spend_allocation(spark, folder).collect():
        charged[r["cluster_id"], r["year"], r["month"]][r["material_id"]] = r["allocated_cost"]
    assert set(charged) == set(made) | {k for k, v in spent.items() if v}
    for key, shares in charged.items():
        assert sum(shares.values()) == spent[key]
        total = sum(c for c in made[key].values() if c > 0)
        assert set(shares) - {None} == set(made[key]) and (None in shares) == (total == 0 and spent[key] != 0)
        for m, c in made[key].items():
            assert abs(shares[m] - (spent[key] * c / total if c > 0 else 0)) < Decimal("0.01")


def test_repair_intervals_walked_day_by_day(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tables = jobs.loaded_warehouse(spark, folder).tables
    unit = {r["equipment_sk"]: r["equipment_nk"] for r in tables["dim_equipment"].collect()}
    days = defaultdict(lambda: defaultdict(lambda: [0, 0, 0]))
    for r in tables["fact_equipment_usage"].collect():
        day = days[unit[r["equipment_sk"]]][r["date_key"]]
        for i, c in enumerate(("maintenance_cost", "operating_hours", "downtime_hours")):
            day[i] += r[c] or 0
    want = set()
    for nk, by_day in days.items():
        previous, n, ran, down = None, 0, 0, 0
        for day, (money, op, dn) in sorted(by_day.items()):
            n, ran, down = n + 1, ran + op, down + dn
            if money >= 10_000:
                want.add((nk, day, previous, money, n, ran, down))
                previous, n, ran, down = day, 0, 0, 0
        if n:
            want.add((nk, None, previous, None, n, ran, down))
    key = lambda d: d and int(d.strftime("%Y%m%d"))
    got = {(r[0], key(r[1]), key(r[2]), *r[3:]) for r in map(tuple, jobs.repair_intervals(spark, folder).collect())}
    assert got == want and any(w[1] for w in want)
