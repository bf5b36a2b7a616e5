import datetime as dt
from decimal import Decimal

from builders import make_rows
from strata.operators import facts
from strata.operators.dimensions import build_dim_material, latest_per_key
from strata.plans.runs import run_and_commit
from strata.plans.store import WarehouseStore
from strata.plans.warehouse import load_run
from strata.session import scratch_path
from strata.sources import layouts


def production(pid, batch, site=1008, material=7, name="Ore A", volume="10", date="20240105", employee=1, **kw):
    row = dict(production_id=pid, site_id=site, material_id=material, employee_id=employee, shift_id=1,
               produced_volume=Decimal(volume) if volume is not None else None, unit_cost=Decimal("2"),
               quantity=Decimal("1"), date=date, site_name="Pit", region="East", latitude="1.5", longitude="2.5",
               material_name=name, material_type="Ore", unit_of_measure="ton", employee_name="E", shift_name="Day",
               start_time="06:00", end_time="14:00:00", batch_id=batch)
    row.update(kw)
    return row


def extracts(spark, rows):
    return {"production_log": make_rows(spark, layouts.PRODUCTION_LOG, rows)}


def test_upsert_keeps_surrogate_writes_nulls_and_keeps_vanished_ids(spark):
    first = load_run(extracts(spark, [production(1, 1, material=7, name="Ore A"),
                                      production(2, 1, material=8, name="Ore B")]), {}, dt.datetime(2024, 2, 1))
    dim1 = {r["material_id"]: r for r in first.tables["dim_material"].collect()}
    prior = {k: v.persist() for k, v in first.tables.items()}
    second = load_run(extracts(spark, [production(3, 2, material=7, name=None)]), prior, dt.datetime(2024, 3, 1),
                      high_water=first.high_water)
    dim2 = {r["material_id"]: r for r in second.tables["dim_material"].collect()}
    assert dim2[7]["material_sk"] == dim1[7]["material_sk"]
    assert dim2[7]["material_name"] is None
    assert dim2[8]["material_name"] == "Ore B"


def test_insert_once_first_delivery_wins_and_in_batch_repeat_loads_once(spark):
    rows = [production(1, 1, volume="10"), production(1, 1, volume="10"), production(1, 2, volume="99")]
    run = load_run(extracts(spark, rows), {}, dt.datetime(2024, 2, 1))
    loaded = run.tables["fact_production"].collect()
    assert len(loaded) == 1 and str(loaded[0]["produced_volume"]) == "10.000000"
    assert str(loaded[0]["production_cost"]) == "20.000000000000"
    prior = {k: v.persist() for k, v in run.tables.items()}
    again = load_run(extracts(spark, [production(1, 3, volume="55"), production(2, 3)]), prior,
                     dt.datetime(2024, 3, 1), high_water=run.high_water)
    f2 = {r["production_id"]: r for r in again.tables["fact_production"].collect()}
    assert str(f2[1]["produced_volume"]) == "10.000000"
    assert f2[1]["production_sk"] == loaded[0]["production_sk"] and f2[2]["production_sk"] != f2[1]["production_sk"]


def test_loaded_ids_are_not_shuffled_for_a_small_delivery(spark):
    path = scratch_path(spark, "loaded-ids")
    spark.range(0, 1000).selectExpr("id AS production_id", "id AS production_sk").write.parquet(path)
    prior, arrived = spark.read.parquet(path), spark.range(990, 1010).selectExpr("id AS production_id")
    known = facts.loaded_ids(prior, arrived)
    assert "Exchange hashpartitioning" not in known._jdf.queryExecution().executedPlan().toString()
    assert {r[0] for r in known.collect()} == set(range(990, 1000))
    assert facts.loaded_ids(prior, arrived, max_rows=19).count() == 1000
    rows = facts.new_ids_numbered(prior, arrived.union(spark.range(1)), arrived.union(spark.range(1)), "production_sk", 1000)
    assert {r["production_id"] for r in rows.collect()} == set(range(1000, 1010))


def test_rows_missing_a_dimension_or_date_make_no_fact(spark):
    rows = [production(1, 1, material=None), production(2, 1, date="2024/01/05"), production(3, 1, site=-1),
            production(4, 1)]
    run = load_run(extracts(spark, rows), {}, dt.datetime(2024, 2, 1))
    assert [r["production_id"] for r in run.tables["fact_production"].collect()] == [4]


def test_all_empty_staging_changes_nothing(spark):
    empty = make_rows(spark, layouts.PRODUCTION_LOG, [])
    run = load_run({"production_log": empty}, {}, dt.datetime(2024, 2, 1))
    assert run.skipped


def test_unmatched_rows_name_each_missing_dimension(spark):
    from strata.operators.audit import load_reject_report, unmatched_fact_rows
    rows = [production(1, 1, material=None), production(2, 1, site=-1, employee=-5), production(3, 1),
            production(4, 1, date="TBD"), production(3, 2)]
    run = load_run(extracts(spark, rows), {}, dt.datetime(2024, 2, 1))
    got = sorted((r["business_id"], r["dimension"], r["lookup_key"])
                 for r in unmatched_fact_rows(run.staged, run.tables).collect())
    assert got == [(1, "material", None), (2, "employee", "-5"), (2, "site", "PRODUCTION:-1")]
    reasons = {r["reason"]: r["row_count"] for r in load_reject_report(run.staged).collect()}
    assert reasons == {"invalid_material": 1, "invalid_site": 1, "bad_date": 1, "duplicate_id": 1}
    loaded = run.tables["fact_production"].count()
    assert loaded + sum(reasons.values()) == len(rows)


def test_rows_that_repeat_a_member_are_merged_before_they_are_sorted(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS key", "'Ore ' || (id % 2) AS name", "cast(id % 5 AS int) AS batch_id")
    latest = latest_per_key(rows, "key", ["name"])
    assert {tuple(r) for r in latest.collect()} == {(k, "Ore 0") for k in range(3)}
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate")


def test_a_small_delivery_finds_its_members_without_a_shuffle(spark):
    arrived = extracts(spark, [production(1, 2, material=7, name="Ore B"), production(2, 2, material=8, name="Coal")])["production_log"]
    prior = make_rows(spark, layouts.DIM_MATERIAL, [dict(material_sk=3, material_id=7, material_name="Ore A")])
    found = build_dim_material(prior, arrived, 3, 1)
    picked = latest_per_key(arrived.select("material_id", "material_name", "batch_id"), "material_id", ["material_name"], 1)
    assert "Exchange" not in picked._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[:3] for r in found.collect()} == {(3, 7, "Ore B"), (4, 8, "Coal")}


def test_a_large_load_is_sorted_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(facts, "ROWS_PER_PARTITION", 10)
    dealt, deal = [], facts.deal
    monkeypatch.setattr(facts, "deal", lambda df, n, *keys: dealt.append(n) or deal(df, n, *keys))
    store = WarehouseStore(spark, scratch_path(spark, "large-load"))
    run_and_commit(store, extracts(spark, [production(i, 1) for i in range(95)]))
    assert dealt == [10]
    loaded = store.read(store.latest())["fact_production"]
    assert loaded.select("production_sk").distinct().count() == loaded.select("production_id").distinct().count() == 95
