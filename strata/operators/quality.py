"""Warehouse checks: row counts, key uniqueness, referential integrity, required
columns, and date coverage of facts and views.

Each check is a set of small aggregates unioned into one report frame, so a report is
one Spark job however many tables it covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from strata.operators.joins import checked_broadcast

STAGING_NAMES = {"production": "stg_production", "equipment": "stg_alat_berat", "transaction": "stg_transaksi"}
COUNTED = ["dim_date", "dim_site", "dim_material", "dim_employee", "dim_shift", "dim_project", "dim_account",
           "fact_production", "fact_transaction", "fact_equipment_usage"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count")


def warehouse_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per dimension and fact, plus the number of current equipment versions."""
    frames = [_count(t, tables[t]) for t in COUNTED]
    frames.append(_count("dim_equipment_current", tables["dim_equipment"].filter("is_current")))
    return _union(frames)


def count_changes(before: dict[str, DataFrame], after: dict[str, DataFrame], removed: bool = False) -> DataFrame:
    """Per table: rows before a run, rows it added (or removed), and rows after it."""
    b = warehouse_counts(before).select("table_name", F.col("row_count").alias("rows_before"))
    a = warehouse_counts(after).select("table_name", F.col("row_count").alias("rows_after"))
    gained = F.col("rows_after") - F.col("rows_before")
    change = (-gained).alias("rows_removed") if removed else gained.alias("rows_added")
    return b.join(a, "table_name").select("table_name", "rows_before", change, "rows_after")


def quarantine_report(rejected: dict[str, DataFrame]) -> DataFrame:
    """Quarantined rows per source, first failing column and reason."""
    keys = ["source", "column_name", "reason"]
    return _union([df.select(F.lit(label).alias("source"), F.col("failed_column").alias("column_name"), "reason")
                   for label, df in rejected.items()]).groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def table_counts(staged: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    frames = [_count(STAGING_NAMES[label], df) for label, df in staged.items()]
    return _union(frames).unionByName(warehouse_counts(tables))


NATURAL_KEYS = [
    ("dim_date", "date_key"), ("dim_date", "full_date"), ("dim_site", "site_nk"), ("dim_site", "site_sk"),
    ("dim_material", "material_id"), ("dim_material", "material_sk"), ("dim_employee", "employee_id"),
    ("dim_employee", "employee_sk"), ("dim_shift", "shift_id"), ("dim_shift", "shift_sk"),
    ("dim_project", "project_id"), ("dim_project", "project_sk"), ("dim_account", "account_id"),
    ("dim_account", "account_sk"), ("dim_equipment", "equipment_sk"),
    ("fact_production", "production_id"), ("fact_production", "production_sk"),
    ("fact_transaction", "transaction_id"), ("fact_transaction", "transaction_sk"),
    ("fact_equipment_usage", "equipment_usage_id"), ("fact_equipment_usage", "equipment_usage_sk"),
]


def uniqueness_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that occur more than once (NULL keys are not counted).

    Each table is read once, and all keys are counted by one shuffle. A unit's
    ``equipment_nk`` may recur in its history, but not among current versions.
    """
    frames = []
    for table in dict.fromkeys(t for t, _ in NATURAL_KEYS):
        keys = {c: f"CAST({c} AS string)" for t, c in NATURAL_KEYS if t == table}
        if table == "dim_equipment":
            keys["equipment_nk"] = "IF(is_current, equipment_nk, NULL)"
        pairs = ", ".join(f"'{c}', {value}" for c, value in keys.items())
        frames.append(tables[table].selectExpr(f"'{table}' AS table_name", f"stack({len(keys)}, {pairs}) AS (key_column, key_value)"))
    return (_union(frames).where("key_value IS NOT NULL").groupBy("table_name", "key_column", "key_value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences")).where("occurrences > 1"))


FOREIGN_KEYS = [
    ("fact_production", "date_key", "dim_date"), ("fact_production", "site_sk", "dim_site"),
    ("fact_production", "material_sk", "dim_material"), ("fact_production", "employee_sk", "dim_employee"),
    ("fact_production", "shift_sk", "dim_shift"),
    ("fact_transaction", "date_key", "dim_date"), ("fact_transaction", "site_sk", "dim_site"),
    ("fact_transaction", "project_sk", "dim_project"), ("fact_transaction", "account_sk", "dim_account"),
    ("fact_equipment_usage", "date_key", "dim_date"), ("fact_equipment_usage", "site_sk", "dim_site"),
    ("fact_equipment_usage", "equipment_sk", "dim_equipment"),
]


def referential_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan and NULL foreign-key values per fact column (all twelve rows always present).

    Each fact is read once and reduced to its distinct keys with their counts before any
    join, so a key that many facts share is one row.
    """
    names = ["fact_table", "fk_column", "dimension"]
    session = tables["dim_date"].sparkSession
    used = [session.createDataFrame([(f, c, d, None, 0) for f, c, d in FOREIGN_KEYS],
                                    "fact_table string, fk_column string, dimension string, k bigint, n bigint")]
    for fact in dict.fromkeys(f for f, _, _ in FOREIGN_KEYS):
        columns = [(c, d) for f, c, d in FOREIGN_KEYS if f == fact]
        triples = ", ".join(f"'{c}', '{d}', CAST({c} AS bigint)" for c, d in columns)
        used.append(tables[fact].selectExpr(f"'{fact}' AS fact_table", f"stack({len(columns)}, {triples}) AS (fk_column, dimension, k)")
                    .groupBy(*names, "k").agg(F.count(F.lit(1)).alias("n")))
    members = _union([tables[d].selectExpr(f"'{d}' AS dimension", f"CAST({c} AS bigint) AS k") for d, c in
                      dict.fromkeys((d, c) for _, c, d in FOREIGN_KEYS)]).distinct().withColumn("known", F.lit(True))
    return _union(used).join(members, ["dimension", "k"], "left").groupBy("fact_table", "fk_column").agg(
        F.sum(F.expr("IF(k IS NOT NULL AND known IS NULL, n, 0)")).alias("orphan_rows"),
        F.sum(F.expr("IF(k IS NULL, n, 0)")).alias("null_rows"))


REQUIRED = {
    "dim_date": ["date_key", "full_date"], "dim_site": ["site_sk", "site_nk"],
    "dim_material": ["material_sk", "material_id"], "dim_employee": ["employee_sk", "employee_id"],
    "dim_shift": ["shift_sk", "shift_id"], "dim_project": ["project_sk", "project_id"],
    "dim_account": ["account_sk", "account_id"],
    "dim_equipment": ["equipment_sk", "equipment_nk", "effective_from", "is_current"],
    "fact_production": ["production_sk", "production_id"], "fact_transaction": ["transaction_sk", "transaction_id"],
    "fact_equipment_usage": ["equipment_usage_sk", "equipment_usage_id"],
}


def not_null_check(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table, cols in REQUIRED.items():
        stats = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(stats.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_count")) for c in cols])).alias("r")).select("r.*"))
    return _union(frames)


FACT_BY_SUBJECT = {"production": "fact_production", "equipment": "fact_equipment_usage",
                   "financial": "fact_transaction"}


def subject_date_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Earliest and latest business date and matched rows per fact (inner join to the calendar)."""
    date = checked_broadcast(tables["dim_date"].select("date_key", "full_date"))
    frames = []
    for subject, fact in FACT_BY_SUBJECT.items():
        j = tables[fact].select("date_key").join(date, "date_key")
        frames.append(j.agg(F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"),
                            F.count(F.lit(1)).cast("bigint").alias("row_count"))
                      .select(F.lit(subject).alias("subject_area"), "min_date", "max_date", "row_count"))
    return _union(frames)


def kpi_view_coverage(kpi: DataFrame) -> DataFrame:
    return kpi.groupBy("subject_area").agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.count(F.lit(1)).cast("bigint").alias("kpi_rows"))


def equipment_daily_coverage(daily: DataFrame) -> DataFrame:
    return daily.agg(F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"),
                     F.count(F.lit(1)).cast("bigint").alias("row_count"))


def period_conformance(tables: dict[str, DataFrame], start: dt.date = dt.date(2024, 1, 1),
                       end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Rows inside, outside and without a date per subject, against a reporting period."""
    calendar = checked_broadcast(tables["dim_date"].select("date_key", "full_date"))
    frames = []
    for subject, fact in FACT_BY_SUBJECT.items():
        d = F.col("full_date")
        inside = d.between(F.lit(start), F.lit(end))
        frames.append(tables[fact].select("date_key").join(calendar, "date_key", "left").agg(
            F.count_if(inside).cast("bigint").alias("inside_rows"),
            F.count_if(d.isNotNull() & ~inside).cast("bigint").alias("outside_rows"),
            F.count_if(d.isNull()).cast("bigint").alias("null_date_rows"),
        ).select(F.lit(subject).alias("subject_area"), "inside_rows", "outside_rows", "null_date_rows",
                 (F.col("outside_rows") == 0).alias("conforming")))
    return _union(frames)
