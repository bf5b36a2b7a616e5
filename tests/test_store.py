"""Committed runs: counts after a full load, and a repeated run changes no count."""

from pyspark.sql import functions as F

from strata.operators.quality import warehouse_counts
from strata.plans import runs
from strata.plans.store import WarehouseStore
from strata.session import scratch_path
from strata.sources.extracts import SOURCES, read_extracts


def counts(store):
    return {r["table_name"]: r["row_count"] for r in warehouse_counts(store.read(store.latest())).collect()}


def test_full_load_counts_and_repeat_is_stable(spark, data_root):
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    store = WarehouseStore(spark, scratch_path(spark, "store-test"))
    runs.seed(store, ex["equipment_versions"])
    extracts = {s.name: ex[s.name] for s in SOURCES}
    runs.run_and_commit(store, extracts)
    first = counts(store)
    for source, fact, bid in (("production_log", "fact_production", "production_id"),
                              ("cost_ledger", "fact_transaction", "id")):
        staged_ids = ex[source].filter(F.col(bid).isNotNull()).select(bid).distinct().count()
        assert 0 < first[fact] <= staged_ids
    runs.run_and_commit(store, extracts)
    assert counts(store) == first
    manifest = store.latest()
    assert manifest.seq == 2 and manifest.counts["fact_production"] == first["fact_production"]


def test_run_without_a_source_keeps_its_tables(spark, data_root):
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    store = WarehouseStore(spark, scratch_path(spark, "store-partial"))
    runs.seed(store, ex["equipment_versions"])
    runs.run_and_commit(store, {"production_log": ex["production_log"]})
    before = store.latest()
    runs.run_and_commit(store, {"cost_ledger": ex["cost_ledger"]})
    after = store.latest()
    assert after.tables["dim_material"] == before.tables["dim_material"]
    assert after.staging["production"] == before.staging["production"]
    assert after.counts["fact_production"] == before.counts["fact_production"]
    assert after.counts["fact_transaction"] > 0
