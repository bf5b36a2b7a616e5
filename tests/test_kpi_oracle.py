import os

import duckdb
import numpy as np
import pytest

from conftest import to_pandas_sorted
from strata import jobs
from strata.operators import kpi

SQL = os.path.join(os.path.dirname(kpi.__file__), "kpi_monthly.sql")
KEYS = ["subject_area", "year", "month", "region"]
TABLES = ["production_log", "equipment_usage_log", "cost_ledger", "equipment_versions"]


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    out = con.execute(open(SQL).read()).df()
    return out.sort_values(KEYS, na_position="last").reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kpi_monthly_matches_sql(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = to_pandas_sorted(jobs.kpi_monthly(spark, tables_dir), KEYS)
    want = duck(tables_dir)
    assert len(got) == len(want)
    assert list(got.columns) == list(want.columns)
    for c in KEYS + ["month_name", "quarter"]:
        assert got[c].astype(str).tolist() == want[c].astype(str).tolist(), c
    for c in kpi.KPI_TYPES:
        a = got[c].astype(float).to_numpy()
        b = want[c].astype(float).to_numpy()
        assert np.allclose(a, b, rtol=1e-9, atol=1e-6, equal_nan=True), c


def test_kpi_sums_equal_fact_sums(spark, data_root):
    from pyspark.sql import functions as F
    from strata.plans.warehouse import build_warehouse
    w = build_warehouse(spark, f"{data_root}/sf0.001").tables
    cube = kpi.kpi_monthly(w)
    total = cube.agg(F.sum("total_produced_volume")).first()[0]
    fact = w["fact_production"].agg(F.sum("produced_volume")).first()[0]
    assert total == fact
