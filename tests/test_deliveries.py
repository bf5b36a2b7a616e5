"""One-pass delivery analyses against an actual delivery-by-delivery committed replay."""

import json

import pytest
from pyspark.sql import functions as F

from strata.operators import kpi
from strata.plans import runs
from strata.plans.store import WarehouseStore
from strata.session import scratch_path
from strata.sources.extracts import read_extracts, stage_all

UPTO = 3


@pytest.fixture(scope="module")
def replay(spark, data_root):
    ex = read_extracts(spark, f"{data_root}/sf0.001")
    # The first three deliveries keep the replay short; every row of them is used.
    sub = {k: (v.filter(F.col("batch_id") <= UPTO) if k != "equipment_versions" else v) for k, v in ex.items()}
    store = WarehouseStore(spark, scratch_path(spark, "replay-test"))
    runs.replay(store, sub)
    return ex, sub, store, stage_all(sub)[0]


def test_replay_resumes_without_repeating(spark, replay):
    ex, sub, store, _ = replay
    before = store.latest()
    runs.replay(store, sub)
    assert store.latest().seq == before.seq
    counts = runs.replay_counts(store).orderBy("batch_id").collect()
    assert [r["batch_id"] for r in counts] == list(range(1, UPTO + 1))
    for a, b in zip(counts, counts[1:]):
        assert b["fact_production_rows"] >= a["fact_production_rows"]


def test_stopped_replay_resumes_to_the_same_state(spark, replay):
    ex, sub, store, _ = replay
    other = WarehouseStore(spark, scratch_path(spark, "replay-stop"))
    runs.replay(other, sub, stop_after=1)
    assert other.latest().batch_id == 1
    runs.replay(other, sub)
    assert other.latest().batch_id == UPTO
    assert other.latest().counts == store.latest().counts
    final_a = other.read(other.latest())
    final_b = store.read(store.latest())
    for table in ("fact_production", "fact_transaction", "fact_equipment_usage"):
        ids = {"fact_production": "production_id", "fact_transaction": "transaction_id",
               "fact_equipment_usage": "equipment_usage_id"}[table]
        cols = [c for c in final_a[table].columns if not c.endswith("_sk")]
        assert sorted(map(tuple, final_a[table].select(*cols).collect()), key=str) == \
            sorted(map(tuple, final_b[table].select(*cols).collect()), key=str), table
        assert final_a[table].select(ids).distinct().count() == final_a[table].count()


def test_sums_of_parts_of_the_facts_add_up_to_the_cube(spark, replay):
    _, _, store, _ = replay
    w, sums = store.read(store.latest()), None
    for rest in (0, 1):
        sums = kpi.site_month_sums({t: w[t].filter(f"{t.removeprefix('fact_')}_id % 2 = {rest}")
                                    for t in kpi.MEASURED}, sums)

    def rounded(df):  # averages may differ in the last digit
        return sorted(str(tuple(round(v, 6) if isinstance(v, float) else v for v in r)) for r in df.select(*kpi.KPI_COLUMNS).collect())
    assert rounded(kpi.kpi_of_sums(sums, w["dim_site"])) == rounded(kpi.kpi_monthly(w))
