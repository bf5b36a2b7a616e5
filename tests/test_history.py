import datetime as dt

from pyspark.sql import functions as F

from builders import make_rows, usage_row
from strata.operators.history import extend_history
from strata.sources import layouts
from strata.sources.extracts import EQUIPMENT, stage

T1 = dt.datetime(2024, 2, 1)
T2 = dt.datetime(2024, 3, 1)


def run(spark, prior, rows, ts):
    staged, _ = stage(make_rows(spark, layouts.EQUIPMENT_USAGE_LOG, rows), EQUIPMENT)
    if prior is None:
        prior = spark.createDataFrame([], layouts.schema(layouts.DIM_EQUIPMENT))
    base = prior.agg(F.coalesce(F.max("equipment_sk"), F.lit(0))).first()[0]
    return extend_history(prior, staged, ts, base, 4).persist()


def current(df):
    return {r["equipment_nk"]: r for r in df.filter("is_current").collect()}


def test_new_key_then_same_again_then_change(spark):
    h1 = run(spark, None, [usage_row(1, "20240105", "EX-1", "K1", 10)], T1)
    assert h1.count() == 1 and h1.filter("is_current").count() == 1
    h2 = run(spark, h1, [usage_row(2, "20240205", "ex-1 ", "k1", 10)], T2)
    assert h2.count() == 1, "a spelling variant with the same tuple adds no version"
    h3 = run(spark, h2, [usage_row(3, "20240305", "EX-1", "K1", 12)], dt.datetime(2024, 4, 1))
    assert h3.count() == 2 and h3.filter("is_current").count() == 1
    closed = h3.filter(~F.col("is_current")).first()
    assert closed["effective_to"] == dt.datetime(2024, 4, 1)
    assert str(current(h3).popitem()[1]["capacity"]) == "12.000000"
    assert set(r["equipment_sk"] for r in h3.collect()) >= set(r["equipment_sk"] for r in h1.collect())


def test_two_tuples_in_one_run_chain_and_rerun_adds_versions(spark):
    rows = [usage_row(1, "20240105", "EX-2", "K2", 10), usage_row(2, "20240110", "EX-2", "K2", 12)]
    h1 = run(spark, None, rows, T1)
    assert h1.count() == 2 and h1.filter("is_current").count() == 1
    assert str(current(h1).popitem()[1]["capacity"]) == "12.000000"
    zero = h1.filter(~F.col("is_current")).first()
    assert zero["effective_from"] == zero["effective_to"] == T1
    h2 = run(spark, h1, rows, T2)
    assert h2.count() == 4 and h2.filter("is_current").count() == 1


def test_null_equals_null_and_null_to_value_is_a_change(spark):
    h1 = run(spark, None, [usage_row(1, "20240105", "EX-3", "K3", None)], T1)
    h2 = run(spark, h1, [usage_row(2, "20240205", "EX-3", "K3", None)], T2)
    assert h2.count() == 1
    h3 = run(spark, h2, [usage_row(3, "20240305", "EX-3", "K3", 10)], dt.datetime(2024, 4, 1))
    assert h3.count() == 2


def test_rows_without_name_or_model_make_no_version(spark):
    h = run(spark, None, [usage_row(1, "20240105", None, "K4", 10), usage_row(2, "20240105", "EX-4", None, 10)], T1)
    assert h.count() == 0
