import pytest

from strata.operators.quality import quarantine_report
from strata.plans.staging import StagingArea
from strata.session import scratch_path
from strata.sources.extracts import PRODUCTION, read_csv_extract, stage


def test_csv_staging_tokens_header_and_quarantine(spark, tmp_path):
    # Made-up extract rows for the test: a padded header, tokens, and one id that is not a number.
    header = " production_id ,site_id,produced_volume,date,site_name,region,latitude,longitude,batch_id"
    rows = [
        "1,1008,12.5,20240131,Pit A,NA,-2.7143,110.5,1",
        "2,1008,null,2024-01-31,N/A,East,-2.71430,110.5,1",
        "x3,1009,1.0,20240131,Pit B,East,abc,110.5,2",
        "4,,None,TBD,<NA>,East,1.5,2,2",
    ]
    path = tmp_path / "production.csv"
    path.write_text("\n".join([header] + rows) + "\n")
    raw = read_csv_extract(spark, str(path))
    staged, quarantine = stage(raw, PRODUCTION)
    got = {r["production_id"]: r for r in staged.collect()}
    q = quarantine.collect()
    assert staged.count() + quarantine.count() == len(rows)
    assert len(q) == 1 and (q[0]["failed_column"], q[0]["reason"]) == ("production_id", "not_a_number")
    assert got[1]["region"] is None and got[1]["latitude"] == "-2.7143"
    assert got[2]["produced_volume"] is None and got[2]["site_name"] is None
    assert str(got[2]["latitude_num"]) == "-2.714300"
    assert got[4]["site_id"] is None and got[4]["date"] == "TBD"
    assert "material_id" in staged.columns and got[1]["material_id"] is None


def test_typed_table_staging_keeps_rows_and_adds_coordinates(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/production_log.parquet")
    staged, quarantine = stage(raw, PRODUCTION)
    assert staged.count() == raw.count()
    assert quarantine.count() == 0
    assert staged.columns[-2:] == ["latitude_num", "longitude_num"]


# Made-up values of a whole-number and a decimal column, with what is wrong with them.
WHOLE = {" 12\n": None, "+7": None, "-0": None, "NA": None, None: None, "9223372036854775807": None, "0" * 30 + "5": None,
         "9223372036854775808": "out_of_range", "1001.0": "not_a_number", "1 000": "not_a_number", "  ": "not_a_number",
         " NA": "not_a_number", "1e3": "not_a_number", "5\u2028": "not_a_number", "#REF!": "not_a_number"}
DECIMAL = {"12.5": None, ".5": None, "5.": None, "1.5e3": None, "\t-2E-1 ": None, "999999999999.9999994": None, "0." + "1" * 60: None,
           "1e-400": None, "999999999999.9999995": "out_of_range", "1e12": "out_of_range", "1e999": "out_of_range", "1" * 50: "out_of_range",
           "1,5": "not_a_number", "1,000.5": "not_a_number", "1.2.3": "not_a_number", "ten": "not_a_number", "NaN": None, "Infinity": "not_a_number",
           "1.5d": "not_a_number"}


@pytest.mark.parametrize("column, cases", [("site_id", WHOLE), ("unit_cost", DECIMAL)])
def test_number_grammar(spark, column, cases):
    raw = spark.createDataFrame([(str(i), v) for i, v in enumerate(cases)], f"production_id string, {column} string")
    staged, quarantine = stage(raw, PRODUCTION)
    found = {int(r["production_id"]): r["reason"] for r in quarantine.collect()}
    assert {v: found.get(i) for i, v in enumerate(cases)} == cases
    assert staged.count() + len(found) == len(cases)


def test_first_failing_column_counts_and_rows_stay_as_received(spark):
    rows = [("x", "y", " NA"), ("1", "y", "z"), ("1", "y", "z"), ("2", " 3 ", "4")]
    raw = spark.createDataFrame(rows, "production_id string, site_id string, quantity string")
    staged, quarantine = stage(raw, PRODUCTION)
    assert sorted((r["failed_column"], r["quantity"]) for r in quarantine.collect()) == [("production_id", " NA"), ("site_id", "z"), ("site_id", "z")]
    report = quarantine_report({"production": quarantine}).collect()
    assert sorted(tuple(r) for r in report) == [("production", "production_id", "not_a_number", 1), ("production", "site_id", "not_a_number", 2)]
    assert [(r["site_id"], str(r["quantity"])) for r in staged.collect()] == [(3, "4.000000")]


def test_staging_area_replaces_and_keeps(spark):
    area = StagingArea(spark, scratch_path(spark, "staging-test"))
    raw = spark.createDataFrame([("1",), ("bad",)], "production_id string")
    assert area.rows(PRODUCTION) is None
    area.load(PRODUCTION, raw)
    area.load(PRODUCTION, raw.limit(0).unionByName(spark.createDataFrame([("7",), ("8",)], "production_id string")))
    assert sorted(r["production_id"] for r in area.rows(PRODUCTION).collect()) == [7, 8]
    assert area.rejected(PRODUCTION).count() == 0
    area.load(PRODUCTION, None)
    assert area.rows(PRODUCTION).count() == 2


def test_typed_value_out_of_range_is_set_aside(spark):
    raw = spark.createDataFrame([(1, 10**14), (2, 5)], "production_id bigint, unit_cost bigint")
    staged, quarantine = stage(raw, PRODUCTION)
    assert [r["production_id"] for r in staged.collect()] == [2]
    assert [(r["failed_column"], r["reason"]) for r in quarantine.collect()] == [("unit_cost", "out_of_range")]
