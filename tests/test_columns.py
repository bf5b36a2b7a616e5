import datetime as dt

from pyspark.sql import functions as F

from strata.functions.dates import date_attributes, normalize_time_of_day, parse_flex_date
from strata.functions.keys import equipment_nk, hashed_site_nk, valid_id
from strata.functions.ratios import ratio_or_null, ratio_or_zero, utilization
from strata.functions.tokens import MISSING_TOKENS, null_tokens


def test_parse_flex_date_accepts_two_spellings_only(spark):
    rows = [("20240131", dt.date(2024, 1, 31)), (" 2024-01-31 ", dt.date(2024, 1, 31)),
            ("2024/01/31", None), ("31-01-2024", None), ("", None), (None, None), ("20240131\n", None),
            ("20240230", None), ("2024-13-01", None), ("TBD", None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "d string")
    got = [r["p"] for r in df.select(parse_flex_date(F.col("d")).alias("p")).collect()]
    assert got == [r[1] for r in rows]


def test_date_attributes_weekend_and_names(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 2),), (dt.date(2024, 3, 4),)], "d date")
    out = df.select(*date_attributes(F.col("d"))).collect()
    assert out[0]["is_weekend"] is True and out[1]["is_weekend"] is False
    assert out[0]["day_name"] == "Saturday" and out[0]["month_name"] == "March"
    assert out[0]["date_key"] == 20240302 and out[0]["quarter"] == 1


def test_site_hash_ignores_case_and_spaces_not_coordinate_text(spark):
    df = spark.createDataFrame([(" Pit A ", "East", "1.5", "2"), ("pit a", "EAST", "1.5", "2"),
                                ("pit a", "EAST", "1.50", "2"), ("pit a", None, "1.5", "2")],
                               "n string, r string, la string, lo string")
    keys = [r[0] for r in df.select(hashed_site_nk(F.col("n"), F.col("r"), F.col("la"), F.col("lo"))).collect()]
    assert keys[0] == keys[1]
    assert keys[1] != keys[2]
    assert keys[3] is not None and keys[3] != keys[1]


def test_equipment_key_matches_md5_of_normalised_text(spark):
    import hashlib
    df = spark.createDataFrame([(" EX-01 ", "KX-1")], "n string, m string")
    got = df.select(equipment_nk(F.col("n"), F.col("m"))).first()[0]
    assert got == hashlib.md5(b"ex-01|kx-1").hexdigest()


def test_tokens_become_null_and_other_text_is_kept(spark):
    values = list(MISSING_TOKENS) + [" NA", "open", "TBD"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(null_tokens(F.col("v"))).collect()]
    assert got[:len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert got[len(MISSING_TOKENS):] == [" NA", "open", "TBD"]


def test_valid_ids(spark):
    df = spark.createDataFrame([(7,), (-1,), (None,)], "i bigint")
    assert [r[0] for r in df.select(valid_id(F.col("i"))).collect()] == [True, False, False]


def test_time_of_day(spark):
    df = spark.createDataFrame([("06:00",), (" 6:00 ",), ("14:00:00",), (None,), ("25:00",)], "t string")
    got = [r[0] for r in df.select(normalize_time_of_day(F.col("t"))).collect()]
    assert got == ["06:00:00", "06:00:00", "14:00:00", None, None]


def test_ratio_policies(spark):
    df = spark.createDataFrame([(6.0, 2.0), (0.0, 0.0), (5.0, None)], "op double, down double")
    got = df.select(utilization(F.col("op"), F.col("down")).alias("u"),
                    ratio_or_zero(F.col("op"), F.col("down")).alias("z")).collect()
    assert got[0]["u"] == 0.75 and got[1]["u"] is None and got[2]["u"] is None
    assert got[1]["z"] == 0.0 and got[2]["z"] == 0.0
    d = spark.createDataFrame([(None, 4.0), (4.0, None)], "op double, down double")
    both = F.coalesce(F.col("op"), F.lit(0.0)) + F.coalesce(F.col("down"), F.lit(0.0))
    rates = [r[0] for r in d.select(ratio_or_null(F.col("down"), both)).collect()]
    assert rates == [1.0, None]


def test_labels_fall_back_to_the_code(spark):
    from strata.functions.labels import label
    df = spark.createDataFrame([("a",), ("other",), (None,)], "s string")
    assert [r[0] for r in df.select(label(F.col("s"), {"a": "First", "b": "Second"})).collect()] == ["First", "other", None]


def test_name_and_column_forms_agree(spark):
    df = spark.createDataFrame(
        [("20240131", " Pit A ", None, "1.5", "2", "EX-1 ", "k1", 5), ("2024/01/31", "b", "East", None, "3", None, "m", -1),
         (" 2024-02-29 ", None, None, None, None, "x", None, None),
         ("20240131\n", "c", "r", "1", "2", "n", "m", 0), ("20240230", "d", "r", "1", "2", "n", "m", 3)],
        "date string, site_name string, region string, latitude string, longitude string, "
        "equipment_name string, model string, site_id bigint")
    pairs = [
        (parse_flex_date("date"), parse_flex_date(F.col("date"))),
        (hashed_site_nk("site_name", "region", "latitude", "longitude"),
         hashed_site_nk(F.col("site_name"), F.col("region"), F.col("latitude"), F.col("longitude"))),
        (equipment_nk("equipment_name", "model"), equipment_nk(F.col("equipment_name"), F.col("model"))),
        (valid_id("site_id"), valid_id(F.col("site_id"))),
    ]
    from strata.functions.keys import numbered_site_nk
    pairs.append((numbered_site_nk("PRODUCTION", "site_id"), numbered_site_nk("PRODUCTION", F.col("site_id"))))
    assert [r[0] for r in df.select(parse_flex_date("date")).collect()][3:] == [None, None]
    for by_name, by_column in pairs:
        got = df.select(by_name.alias("a"), by_column.alias("b")).collect()
        assert all(r["a"] == r["b"] for r in got)
