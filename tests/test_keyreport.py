"""Natural keys of the surrogate report, also where one run opens several versions of a unit."""

import datetime as dt

from builders import make_rows, usage_row

from strata.operators.keyreport import surrogate_keys
from strata.plans.warehouse import load_run
from strata.sources import layouts


def test_versions_opened_at_once_are_numbered_in_order(spark):
    rows = [usage_row(i, f"2024010{i}", "Digger", "X", 10 * i) for i in (1, 2, 3)] + [usage_row(9, "20240101", "Crane", "Y", 5)]
    usage = {"equipment_usage_log": make_rows(spark, layouts.EQUIPMENT_USAGE_LOG, rows)}
    tables = load_run(usage, {}, dt.datetime(2024, 2, 1)).tables
    capacity = {r["equipment_sk"]: int(r["capacity"]) for r in tables["dim_equipment"].collect()}
    keys = {r["natural_key"]: capacity[r["surrogate"]] for r in surrogate_keys(tables).filter("table_name = 'dim_equipment'").collect()}
    assert sorted((k.split("#", 1)[1], v) for k, v in keys.items()) == [
        ("2024-02-01 00:00:00.000000#1", 5), ("2024-02-01 00:00:00.000000#1", 10), ("2024-02-01 00:00:00.000000#2", 20),
        ("2024-02-01 00:00:00.000000#3", 30)]
