"""Jobs on a stored warehouse: the newest delivery alone, corrected re-sends, and the views it serves."""

from dataclasses import replace
from decimal import Decimal

import pytest
from builders import make_rows, usage_row
from test_load_run import production

from strata.operators import ledger
from strata.plans import runs, views
from strata.plans.compaction import compact_months
from strata.plans.store import WarehouseStore
from strata.session import scratch_path
from strata.sources import layouts
from strata.sources.extracts import COST, stage


def cost(i, batch, actual, date="20240110", budget="10", site=1008, **kw):
    return dict(id=i, site_id=site, project_id=1, account_id=1, variance="over", budgeted_cost=Decimal(budget), date=date,
                actual_cost=None if actual is None else Decimal(actual), cost=Decimal(1), site_name="Pit", region="East", latitude="1.5",
                longitude="2.5", project_name="P", status="Open", account_name="A", batch_id=batch, **kw)


COSTS = [cost(1, 1, "10"), cost(2, 1, "20"), cost(3, 1, "30"), cost(1, 2, "99"), cost(2, 2, None, date="20240211"), cost(3, 2, "30"),
         cost(4, 2, "5"), cost(1, 3, "12"), cost(4, 3, "77", date="TBD"), cost(5, 3, "1"), cost(5, 3, "2")]


@pytest.fixture(scope="module")
def extracts(spark):
    return {"cost_ledger": make_rows(spark, layouts.COST_LEDGER, COSTS),
            "production_log": make_rows(spark, layouts.PRODUCTION_LOG, [production(b, b, material=b) for b in (1, 2, 3)]),
            "equipment_usage_log": make_rows(spark, layouts.EQUIPMENT_USAGE_LOG, [usage_row(b, "20240105", "Digger", "X", b, b) for b in (1, 2, 3)]),
            "equipment_versions": make_rows(spark, layouts.EQUIPMENT_VERSIONS, [])}


@pytest.fixture(scope="module")
def replayed(spark, extracts):
    store = WarehouseStore(spark, scratch_path(spark, "stored"))
    runs.replay(store, extracts)
    return store


def rows(store, table):
    return {tuple(r) for r in store.read(store.latest())[table].collect()}


def test_newest_delivery_without_an_extract(spark, extracts, replayed):
    root = scratch_path(spark, "nightly-test")
    replayed.fork(root, before=3)
    store = WarehouseStore(spark, root)
    before, after = runs.load_newest(store, extracts, absent=("cost_ledger",))
    assert (before.batch_id, after.batch_id) == (2, 3)
    assert after.staging["transaction"] == before.staging["transaction"] and after.staging["production"] != before.staging["production"]
    assert after.tables["fact_transaction"] != [] and after.counts["fact_transaction"] == before.counts["fact_transaction"]
    full = replayed.latest().counts
    assert {k: v for k, v in after.counts.items() if k != "fact_transaction"} == {k: v for k, v in full.items() if k != "fact_transaction"}
    again = runs.load_newest(store, {k: v for k, v in extracts.items() if k != "cost_ledger"})[1]
    assert again.counts == after.counts and again.seq == after.seq + 1


def test_status_of_served_views(spark, replayed):
    names = views.publish_views(spark, replayed.read(replayed.latest()))
    spark.range(1).createOrReplaceTempView("VW_Tableau_Old")
    spark.range(1).createOrReplaceTempView("vw_other")
    spark.range(0).createOrReplaceTempView("VW_EQUIPMENT_DAILY")
    served = [n for n in names if n not in ("vw_equipment_daily", "vw_dashboard_kpi_monthly")] + ["VW_Tableau_Old", "vw_other", "VW_EQUIPMENT_DAILY"]
    before = {t.name for t in spark.catalog.listTables()}
    got = {r["view_name"]: r["status"] for r in views.view_status(spark, served).collect()}
    assert got == {"vw_dashboard_production_monthly": "current", "vw_dashboard_equipment_monthly": "current",
                   "vw_dashboard_financial_monthly": "current", "vw_dashboard_kpi_monthly": "missing", "vw_equipment_daily": "empty",
                   "vw_tableau_old": "stale", "vw_other": "unknown"}
    assert {t.name for t in spark.catalog.listTables()} == before
    for name in ("VW_Tableau_Old", "vw_other", "VW_EQUIPMENT_DAILY"):
        spark.catalog.dropTempView(name)


def test_ledger_of_closed_months(spark, extracts):
    d = Decimal
    want = [(1, 1, 2024, 1, 2024, 1, "current", d(10)), (1, 2, 2024, 2, 2024, 1, "correction", d(89)), (1, 3, 2024, 3, 2024, 1, "correction", d(-87)),
            (2, 1, 2024, 1, 2024, 1, "current", d(20)), (2, 2, 2024, 2, 2024, 2, "correction", d(-20)), (3, 1, 2024, 1, 2024, 1, "current", d(30)),
            (4, 2, 2024, 2, 2024, 1, "late", d(5)), (5, 3, 2024, 3, 2024, 1, "late", d(1))]
    staged = stage(extracts["cost_ledger"], COST)[0]
    path = scratch_path(spark, "ledger-test")
    first = ledger.book(ledger.ledger_entries(staged.filter("batch_id < 3")), path).collect()
    both = ledger.book(ledger.ledger_entries(staged), path).collect()
    assert sorted(tuple(r) for r in both) == want and {tuple(r) for r in first} == {w for w in want if w[1] < 3}
    assert ledger.book(ledger.ledger_entries(staged), path).count() == len(want)


def test_replay_stages_all_deliveries_in_one_pass(replayed):
    parts = replayed._staged_parts([])["production"]
    assert len(parts) == 3 and len({path.rsplit("/", 1)[0] for path in parts.values()}) == 1
    assert sorted((r["production_id"], r["batch_id"]) for r in replayed.delivered()["production"].collect()) == [(1, 1), (2, 2), (3, 3)]
