"""Queries compared with the independent DuckDB statements kept beside their operators."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from strata import jobs

TABLES = ["production_log", "equipment_usage_log", "cost_ledger", "equipment_versions"]
CASES = ["resend_conflicts", "late_row_report", "data_quality_scorecard", "dim_date"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    want = con.execute(jobs.sql_text(name)).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, tables_dir).collect()]
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, surrogate", [("dim_material", "material_sk"), ("dim_account", "account_sk"),
                                             ("dim_shift", "shift_sk"), ("dim_employee", "employee_sk"),
                                             ("dim_project", "project_sk"), ("dim_site", "site_sk")])
def test_dimension_matches_sql_apart_from_surrogates(spark, data_root, folder, name, surrogate):
    tables_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    want = con.execute(jobs.sql_text(name)).fetchall()
    got = getattr(jobs, name)(spark, tables_dir)
    assert got.select(surrogate).distinct().count() == got.count()
    assert rows_of(tuple(r) for r in got.drop(surrogate).collect()) == rows_of(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["fact_production", "fact_transaction", "fact_equipment_usage"])
def test_fact_matches_sql_apart_from_surrogates(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    want = con.execute(jobs.sql_text(name)).fetchall()
    got = getattr(jobs, name)(spark, tables_dir)
    got = got.drop(*[c for c in got.columns if c.endswith("_sk")])
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(want)
