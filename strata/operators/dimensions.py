"""Type-1 dimensions: one row per natural key, upserted with stable surrogate keys.

Each dimension takes one row per key from the run's staged rows. Where rows of one key
disagree, the row of the latest delivery wins (so a one-shot load over many deliveries
ends where a delivery-by-delivery replay ends), and remaining ties go to the smallest
attribute values, NULLs last. The upsert keeps an existing key's surrogate, replaces its
attributes with the run's values (NULL included) and leaves keys absent from the run
untouched. The calendar dimension is insert-once instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from strata.functions import keys
from strata.functions.dates import date_attributes, normalize_time_of_day, parse_flex_date
from strata.operators.keyed import assign_surrogates, deal, pick_one_per_key, tie_break
from strata.sources import layouts


def latest_per_key(rows: DataFrame, key: str, attrs: Sequence[str], partitions: int | None = None) -> DataFrame:
    """One row per key: latest delivery first, then smallest attributes (NULLs last).

    Equal rows are merged by hash first, so that only the spellings of a key are sorted, not all its rows.
    Rows for a single partition are read together, so that nothing is shuffled.
    """
    rows = rows.coalesce(1) if partitions == 1 else rows
    spellings = rows.groupBy(key, *attrs).agg(F.max("batch_id").alias("batch_id"))
    order = [F.col("batch_id").desc_nulls_last(), *tie_break(attrs)]
    return pick_one_per_key(spellings, [key], order).select(key, *attrs)


def upsert(prior: DataFrame | None, run_rows: DataFrame, key: str, sk_col: str, columns: Sequence[str],
           base: int, partitions: int, keep_on_match: Sequence[str] = ()) -> DataFrame:
    """Merge the run's one-row-per-key frame into a dimension.

    Matched keys keep ``sk_col`` (and ``keep_on_match`` columns) and take the run's other
    values; new keys get fresh surrogates above ``base``; keys absent from the run stay.
    """
    if prior is None:
        fresh = assign_surrogates(run_rows, [key], sk_col, base, partitions)
        return fresh.select(*columns)
    others = [c for c in columns if c not in (key, sk_col)]
    known = prior.selectExpr(f"`{key}`", f"`{sk_col}`", *[f"`{c}` AS `_prior_{c}`" for c in others])
    run = run_rows.selectExpr(f"`{key}`", *[f"`{c}`" for c in others], "true AS _arrived")
    # One pass over both sides; new keys are sorted ahead of the known ones, so they are numbered without gaps.
    both = deal(run, partitions, key).join(deal(known, partitions, key), key, "full")
    keyed = (both.coalesce(1) if partitions == 1 else both).withColumn("_known", F.col(sk_col).isNotNull())
    ordered = keyed.sortWithinPartitions("_known", key).withColumn("_fresh", F.lit(base + 1) + F.monotonically_increasing_id())
    values = {c: f"if({f'_known' if c in keep_on_match else '_arrived IS NULL'}, `_prior_{c}`, `{c}`) AS `{c}`" for c in others}
    values |= {key: f"`{key}`", sk_col: f"if(_known, `{sk_col}`, _fresh) AS `{sk_col}`"}
    return ordered.selectExpr(*[values[c] for c in columns])


def run_dates(staged: dict[str, DataFrame], *by: str, partitions: int | None = None) -> DataFrame:
    """Distinct parsed business dates of the run's staged rows (NULLs dropped), and of each group ``by`` other columns."""
    parts = [df.select("date", *by) for df in staged.values()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    texts = (union.coalesce(1) if partitions == 1 else union).distinct()
    return texts.select(parse_flex_date("date").alias("full_date"), *by).filter(F.col("full_date").isNotNull()).distinct()


def build_dim_date(prior: DataFrame | None, staged: dict[str, DataFrame], partitions: int | None = None) -> DataFrame:
    """Insert-once calendar rows for the run's dates."""
    rows = run_dates(staged, partitions=partitions).select(*date_attributes(F.col("full_date")))
    if prior is None:
        return rows
    return prior.unionByName(rows.join(prior.select("date_key"), on="date_key", how="left_anti"))


def site_rows(staged: dict[str, DataFrame]) -> DataFrame:
    """Candidate dim_site rows of all three systems, before picking one per key."""
    cols = ["site_nk", "source_system", "source_site_id", "site_name", "region", "latitude", "longitude", "batch_id"]
    frames = []
    for label, system in (("production", keys.PRODUCTION), ("transaction", keys.TRANSACTION)):
        if label in staged:
            df = staged[label]
            frames.append(df.filter(keys.valid_id("site_id")).select(
                keys.numbered_site_nk(system, "site_id").alias("site_nk"),
                F.lit(system).alias("source_system"),
                F.col("site_id").alias("source_site_id"),
                "site_name", "region",
                F.col("latitude_num").alias("latitude"), F.col("longitude_num").alias("longitude"),
                "batch_id"))
    if "equipment" in staged:
        df = staged["equipment"]
        frames.append(df.select(
            keys.hashed_site_nk("site_name", "region", "latitude", "longitude").alias("site_nk"),
            F.lit(keys.EQUIPMENT).alias("source_system"),
            F.lit(None).cast("bigint").alias("source_site_id"),
            "site_name", "region",
            F.col("latitude_num").alias("latitude"), F.col("longitude_num").alias("longitude"),
            "batch_id"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*cols)


def build_dim_site(prior, staged, base, partitions) -> DataFrame:
    attrs = ["source_system", "source_site_id", "site_name", "region", "latitude", "longitude"]
    run = latest_per_key(site_rows(staged), "site_nk", attrs, partitions)
    return upsert(prior, run, "site_nk", "site_sk", layouts.column_names(layouts.DIM_SITE), base, partitions,
                  keep_on_match=("source_system", "source_site_id"))


def _type1(prior, rows: DataFrame, key: str, sk: str, attrs: Sequence[str], ddl: str, base, partitions):
    run = latest_per_key(rows, key, attrs, partitions)
    return upsert(prior, run, key, sk, layouts.column_names(ddl), base, partitions)


def build_dim_material(prior, production: DataFrame, base, partitions) -> DataFrame:
    rows = production.filter(keys.valid_id("material_id")).select(
        "material_id", "material_name", "material_type", "unit_of_measure", "batch_id")
    return _type1(prior, rows, "material_id", "material_sk",
                  ["material_name", "material_type", "unit_of_measure"], layouts.DIM_MATERIAL, base, partitions)


def build_dim_employee(prior, production: DataFrame, base, partitions) -> DataFrame:
    rows = production.filter(keys.valid_id("employee_id")).select(
        "employee_id", "employee_name", "position", "department", "status",
        parse_flex_date("hire_date").alias("hire_date"), "batch_id")
    return _type1(prior, rows, "employee_id", "employee_sk",
                  ["employee_name", "position", "department", "status", "hire_date"],
                  layouts.DIM_EMPLOYEE, base, partitions)


def build_dim_shift(prior, production: DataFrame, base, partitions) -> DataFrame:
    rows = production.filter(keys.valid_id("shift_id")).select(
        "shift_id", "shift_name",
        normalize_time_of_day(F.col("start_time")).alias("start_time"),
        normalize_time_of_day(F.col("end_time")).alias("end_time"), "batch_id")
    return _type1(prior, rows, "shift_id", "shift_sk", ["shift_name", "start_time", "end_time"],
                  layouts.DIM_SHIFT, base, partitions)


def build_dim_project(prior, cost: DataFrame, base, partitions) -> DataFrame:
    rows = cost.filter(keys.valid_id("project_id")).select(
        "project_id", "project_name", "project_manager", "status",
        parse_flex_date("start_date").alias("start_date"),
        parse_flex_date("end_date").alias("end_date"), "batch_id")
    return _type1(prior, rows, "project_id", "project_sk",
                  ["project_name", "project_manager", "status", "start_date", "end_date"],
                  layouts.DIM_PROJECT, base, partitions)


def build_dim_account(prior, cost: DataFrame, base, partitions) -> DataFrame:
    rows = cost.filter(keys.valid_id("account_id")).select(
        "account_id", "account_name", "account_type", "budget_category", "batch_id")
    return _type1(prior, rows, "account_id", "account_sk", ["account_name", "account_type", "budget_category"],
                  layouts.DIM_ACCOUNT, base, partitions)
