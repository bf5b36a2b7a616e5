"""Reading the raw extracts and staging them with declared types.

Staging keeps one row per input row. Column names are trimmed, missing-value tokens in
text columns become NULL, and every column takes its declared type. A row whose text
cannot take its type is not dropped: it goes to a quarantine output with a reason, so
staged rows plus quarantined rows always equal input rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from strata.functions.tokens import null_tokens_sql
from strata.session import path_exists
from strata.sources import layouts


@dataclass(frozen=True)
class Source:
    """One raw extract: its table name, its label in reports and its staging table."""

    name: str
    label: str
    staging_table: str
    layout: str
    business_id: str


PRODUCTION = Source("production_log", "production", "stg_production", layouts.PRODUCTION_LOG, "production_id")
EQUIPMENT = Source("equipment_usage_log", "equipment", "stg_alat_berat", layouts.EQUIPMENT_USAGE_LOG, "equipment_usage_id")
COST = Source("cost_ledger", "transaction", "stg_transaksi", layouts.COST_LEDGER, "id")

SOURCES = (EQUIPMENT, PRODUCTION, COST)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table named ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_csv_extract(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a CSV extract with a header, every value as text.

    ``multiline`` allows quoted values with line breaks, which the extracts contain; it
    makes each file one split, so deliveries should arrive as several files.
    """
    return (
        spark.read.option("header", True).option("inferSchema", False)
        .option("multiLine", multiline).option("escape", '"')
        .csv(path)
    )


def read_extracts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The extracts that have arrived and the prior equipment history, keyed by table name."""
    names = [s.name for s in SOURCES] + ["equipment_versions"]
    return {n: read_table(spark, tables_dir, n) for n in names if path_exists(spark, f"{tables_dir.rstrip('/')}/{n}.parquet")}


# How numbers are written: whole ones, and decimals with one point and an exponent at most.
_WHOLE = "^[+-]?[0-9]+\\\\z"
_DECIMAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\\\z"


def _number_sql(name: str, target: str) -> tuple[str, str]:
    """SQL of a text column's number, and of what is wrong with it (NULL if nothing is)."""
    text = null_tokens_sql(name)
    digits = f"btrim({text}, ' \\t\\n\\r')"
    reads = f"{digits} RLIKE '{_DECIMAL if target.startswith('decimal') else _WHOLE}'"
    number = f"CASE WHEN {reads} THEN TRY_CAST({digits} AS {target}) END"
    return number, f"CASE WHEN NOT {reads} THEN 'not_a_number' WHEN {reads} AND ({number}) IS NULL THEN 'out_of_range' END"


def stage(raw: DataFrame, source: Source) -> tuple[DataFrame, DataFrame]:
    """Stage one extract: returns (staged rows, quarantined rows).

    Works the same on a text-only frame and on an already typed table. Quarantined rows
    keep every value as received and name the first column, in table order, whose value
    does not take its type (``failed_column``), and the ``reason``: 'not_a_number', or
    'out_of_range' for a number that does not fit. White space around a number is ignored.
    Each column is one SQL expression, so the plan stays small however wide the extract is.
    """
    trimmed = raw.toDF(*[c.strip() for c in raw.columns])
    declared = layouts.schema(source.layout)
    known = {f.name for f in declared.fields}
    unknown = [c for c in trimmed.columns if c not in known]
    if unknown:
        raise ValueError(f"{source.name}: columns not in the staging layout: {unknown}")
    present = {f.name: f.dataType for f in trimmed.schema.fields}

    values, failures = [], []
    for f in declared.fields:
        target, name, wrong = f.dataType.simpleString(), f.name, None
        if name not in present:
            value = f"CAST(NULL AS {target})"
        elif target == "string" and isinstance(present[name], StringType):
            value = null_tokens_sql(name)
        elif isinstance(present[name], StringType):
            value, wrong = _number_sql(name, target)
        elif present[name] == f.dataType:
            value = f"`{name}`"
        else:
            value = f"TRY_CAST(`{name}` AS {target})"
            wrong = f"CASE WHEN `{name}` IS NOT NULL AND {value} IS NULL THEN 'out_of_range' END"
        values.append(f"{value} AS `{name}`")
        if wrong:
            failures.append(f"'{name}:' || {wrong}")
    failure = f"coalesce({', '.join(failures)})" if len(failures) > 1 else failures[0] if failures else "CAST(NULL AS string)"
    coords = ["TRY_CAST(latitude AS decimal(18,6)) AS latitude_num",
              "TRY_CAST(longitude AS decimal(18,6)) AS longitude_num"]
    good = trimmed.filter(F.expr(failure).isNull()) if failures else trimmed
    staged = good.selectExpr(*values).selectExpr("*", *coords)
    received = [f"CAST(`{c}` AS string) AS `{c}`" for c in trimmed.columns]
    quarantine = trimmed.selectExpr(*received, f"{failure} AS _failure").filter(F.col("_failure").isNotNull()).selectExpr(
        *[f"`{c}`" for c in trimmed.columns], "split_part(_failure, ':', 1) AS failed_column", "split_part(_failure, ':', 2) AS reason")
    return staged, quarantine


def stage_all(extracts: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Stage every extract present; returns (staged, quarantine) keyed by source label."""
    staged, quarantine = {}, {}
    for source in SOURCES:
        if source.name in extracts and extracts[source.name] is not None:
            staged[source.label], quarantine[source.label] = stage(extracts[source.name], source)
    return staged, quarantine
