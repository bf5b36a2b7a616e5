"""Integrity checks on a warehouse that the tests break on purpose."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.operators import quality


@pytest.fixture(scope="module")
def sound(spark, data_root):
    return jobs.loaded_warehouse(spark, f"{data_root}/sf0.001").tables


def test_sound_warehouse_has_no_findings(sound):
    assert quality.uniqueness_check(sound).count() == 0
    rows = quality.referential_check(sound).collect()
    assert {(r["fact_table"], r["fk_column"]) for r in rows} == {(f, c) for f, c, _ in quality.FOREIGN_KEYS}
    assert all(r["orphan_rows"] == r["null_rows"] == 0 for r in rows)
    assert {r["null_count"] for r in quality.not_null_check(sound).collect()} == {0}


def test_repeated_keys_are_listed(sound):
    shift = sound["dim_shift"].orderBy("shift_sk").limit(1)
    unit = sound["dim_equipment"].where("is_current").orderBy("equipment_sk").limit(1)
    nk, shift_id, shift_sk = unit.first()["equipment_nk"], shift.first()["shift_id"], shift.first()["shift_sk"]
    no_id = sound["dim_account"].withColumn("account_id", F.lit(None).cast("bigint"))
    broken = dict(sound, dim_shift=sound["dim_shift"].unionByName(shift).unionByName(shift), dim_account=no_id,
                  dim_equipment=sound["dim_equipment"].unionByName(unit.withColumn("equipment_sk", F.lit(-1).cast("bigint")))
                  .unionByName(unit.withColumns({"equipment_sk": F.lit(-2).cast("bigint"), "is_current": F.lit(False)})))
    found = {tuple(r) for r in quality.uniqueness_check(broken).select("table_name", "key_column", "key_value", "occurrences").collect()}
    assert found == {("dim_shift", "shift_id", str(shift_id), 3), ("dim_shift", "shift_sk", str(shift_sk), 3),
                     ("dim_equipment", "equipment_nk", nk, 2)}


def test_orphans_and_missing_keys_are_counted(sound):
    facts = sound["fact_production"]
    material = facts.groupBy("material_sk").count().orderBy("count", "material_sk").first()
    broken = dict(sound, dim_material=sound["dim_material"].where(F.col("material_sk") != material["material_sk"]),
                  fact_production=facts.withColumn("shift_sk", F.lit(None).cast("bigint")),
                  fact_transaction=sound["fact_transaction"].limit(0))
    found = {(r["fact_table"], r["fk_column"]): (r["orphan_rows"], r["null_rows"]) for r in quality.referential_check(broken).collect()}
    assert len(found) == 12
    assert found.pop(("fact_production", "material_sk")) == (material["count"], 0)
    assert found.pop(("fact_production", "shift_sk")) == (0, facts.count())
    assert set(found.values()) == {(0, 0)}


def test_missing_required_values_are_counted(sound):
    broken = dict(sound, dim_site=sound["dim_site"].withColumn("site_nk", F.lit(None).cast("string")))
    found = {(r["table_name"], r["column_name"]): r["null_count"] for r in quality.not_null_check(broken).collect()}
    assert found.pop(("dim_site", "site_nk")) == sound["dim_site"].count()
    assert set(found.values()) == {0}


def test_coverage_and_period(sound):
    days = {r["date_key"]: r["full_date"] for r in sound["dim_date"].collect()}
    lost = max(r["date_key"] for r in sound["fact_production"].collect())
    broken = dict(sound, dim_date=sound["dim_date"].where(F.col("date_key") != lost))
    days.pop(lost)
    coverage = {r["subject_area"]: r for r in quality.subject_date_coverage(broken).collect()}
    period = {r["subject_area"]: r for r in quality.period_conformance(broken).collect()}
    for subject, fact in quality.FACT_BY_SUBJECT.items():
        dates = [days.get(r["date_key"]) for r in sound[fact].collect()]
        dated = [d for d in dates if d]
        inside = sum(dt.date(2024, 1, 1) <= d <= dt.date(2025, 12, 31) for d in dated)
        assert tuple(coverage[subject])[1:] == (min(dated), max(dated), len(dated))
        assert tuple(period[subject])[1:] == (inside, len(dated) - inside, len(dates) - len(dated), inside == len(dated))
    assert period["production"]["null_date_rows"] > 0
