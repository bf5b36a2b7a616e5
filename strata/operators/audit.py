"""Audits of what a load run keeps and drops, and of the raw deliveries themselves.

Every staged row that does not become a fact is counted under one reason, so no row
vanishes silently. Re-sent business ids, late rows and per-delivery defects are measured
with grouped aggregates that pre-aggregate before the shuffle; wide distinct counts are
replaced by min/max comparisons over structs, which stay one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from strata.functions import keys
from strata.functions.dates import delivery_month_index, month_index, parse_flex_date
from strata.operators.joins import checked_broadcast
from strata.functions.tokens import MISSING_TOKENS, TOKEN_SQL_LIST, is_token_sql
from strata.sources.extracts import SOURCES

REQUIRED_IDS = {
    "production": [("site", "site_id"), ("material", "material_id"), ("employee", "employee_id"),
                   ("shift", "shift_id")],
    "transaction": [("site", "site_id"), ("project", "project_id"), ("account", "account_id")],
    "equipment": [],
}
MEASURES = {
    "production": ["produced_volume", "unit_cost", "quantity"],
    "equipment": ["operating_hours", "downtime_hours", "fuel_consumption", "maintenance_cost"],
    "transaction": ["budgeted_cost", "actual_cost", "cost"],
}
HEADLINE = {"production": "produced_volume", "equipment": "operating_hours", "transaction": "actual_cost"}
SOURCE_BY_LABEL = {s.label: s for s in SOURCES}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reject_reason(label: str) -> Column:
    """The first reason a staged row of this source cannot load, or NULL if it can."""
    date = F.col("date")
    parsed = parse_flex_date(date)
    rule = F.when(date.isNull(), "missing_date").when(parsed.isNull(), "bad_date")
    for dim, col in REQUIRED_IDS[label]:
        rule = rule.when(~keys.valid_id(col), f"invalid_{dim}")
    if label == "equipment":
        rule = rule.when(F.col("equipment_name").isNull() | F.col("model").isNull(), "no_equipment_key")
    return rule.when(F.col(SOURCE_BY_LABEL[label].business_id).isNull(), "missing_id")


def load_reject_report(staged: dict[str, DataFrame], prior_facts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows per (source, reason) that a run does not turn into facts.

    Loadable rows beyond the one loaded per id count as ``duplicate_id``; with an
    existing fact, every loadable row of an id already loaded does.
    """
    fact_ids = {"production": ("fact_production", "production_id"),
                "transaction": ("fact_transaction", "transaction_id"),
                "equipment": ("fact_equipment_usage", "equipment_usage_id")}
    frames = []
    for label, df in staged.items():
        bid = SOURCE_BY_LABEL[label].business_id
        marked = df.select(F.col(bid).alias("bid"), reject_reason(label).alias("reason"))
        rejected = marked.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
        per_id = marked.filter(F.col("reason").isNull()).groupBy("bid").agg(F.count(F.lit(1)).alias("c"))
        table, fid = fact_ids[label]
        prior = (prior_facts or {}).get(table)
        if prior is not None:
            loaded_before = prior.select(F.col(fid).alias("bid")).withColumn("_old", F.lit(True))
            per_id = per_id.join(loaded_before, "bid", "left")
            extra = F.when(F.col("_old"), F.col("c")).otherwise(F.col("c") - 1)
        else:
            extra = F.col("c") - 1
        dups = per_id.agg(F.coalesce(F.sum(extra), F.lit(0)).alias("n")).select(F.lit("duplicate_id").alias("reason"), "n")
        frames.append(rejected.unionByName(dups).select(F.lit(label).alias("source"), "reason", "n"))
    out = _union(frames)
    return out.filter(F.col("n") > 0).select("source", "reason", F.col("n").cast("bigint").alias("row_count"))


def unmatched_fact_rows(staged: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (staged row, dimension) that the fact load cannot match.

    Each source is read once: every lookup key is formed, each dimension's key set is
    joined on with a hit flag (bounded ones broadcast after a size check), and the
    misses are exploded into rows.
    """
    frames = []
    for label, df in staged.items():
        bid = SOURCE_BY_LABEL[label].business_id
        rows = df.filter(parse_flex_date("date").isNotNull())
        if label in ("production", "transaction"):
            system = keys.PRODUCTION if label == "production" else keys.TRANSACTION
            lookups = [("site", keys.numbered_site_nk(system, "site_id"), tables["dim_site"], "site_nk")]
            dims = ([("material", "material_id", "dim_material"), ("employee", "employee_id", "dim_employee"),
                     ("shift", "shift_id", "dim_shift")] if label == "production"
                    else [("project", "project_id", "dim_project"), ("account", "account_id", "dim_account")])
            lookups += [(dim, F.col(col).cast("string"), tables[table], col) for dim, col, table in dims]
        else:
            site = keys.hashed_site_nk("site_name", "region", "latitude", "longitude")
            nk = F.when(F.col("equipment_name").isNotNull() & F.col("model").isNotNull(),
                        keys.equipment_nk("equipment_name", "model"))
            current = tables["dim_equipment"].filter("is_current")
            lookups = [("site", site, tables["dim_site"], "site_nk"), ("equipment", nk, current, "equipment_nk")]
        probe = rows.select(F.lit(label).alias("source"), F.col(bid).alias("business_id"), "batch_id",
                            *[key.alias(f"k_{dim}") for dim, key, _, _ in lookups])
        for dim, _, table, col in lookups:
            hits = table.select(F.col(col).cast("string").alias(f"k_{dim}")).distinct() \
                .withColumn(f"hit_{dim}", F.lit(True))
            if dim in ("site", "material", "shift", "account"):
                hits = checked_broadcast(hits)
            probe = probe.join(hits, f"k_{dim}", "left")
        misses = F.array(*[F.when(F.col(f"hit_{dim}").isNull(), F.struct(
            F.lit(dim).alias("dimension"), F.col(f"k_{dim}").alias("lookup_key"))) for dim, _, _, _ in lookups])
        frames.append(probe.select("source", "business_id", "batch_id", F.explode(misses).alias("m"))
                      .filter(F.col("m").isNotNull())
                      .select("source", "business_id", "batch_id", "m.dimension", "m.lookup_key"))
    return _union(frames)


def _row_code(columns: Sequence[str]) -> Column:
    """A 128-bit code of a row's values that stands for them in comparisons; NULLs count by their place."""
    values = [*columns, F.array(*[F.col(c).isNull() for c in columns])]
    return F.struct(*[F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)])


def resend_conflicts(extracts: dict[str, DataFrame]) -> DataFrame:
    """Business ids delivered more than once, and what differs between the copies.

    Rows are reduced to their measures and a code of all values where they are read, then
    shuffled once by id.
    """
    frames = []
    for source in SOURCES:
        if source.name not in extracts:
            continue
        raw = extracts[source.name]
        compared = [c for c in raw.columns if c not in ("batch_id", "created_at", "created_by")]
        measures = sorted(MEASURES[source.label])
        watched = {"row": _row_code(compared)} | {m: F.struct(m) for m in measures}
        rows = raw.select(F.col(source.business_id).alias("business_id"), "batch_id", *[v.alias(f"_{k}") for k, v in watched.items()])
        delivered = rows.filter("business_id IS NOT NULL").repartition("business_id").groupBy("business_id", "batch_id").agg(
            F.count(F.lit(1)).alias("n"), *[f(f"_{k}").alias(f"{side}_{k}") for k in watched for side, f in (("lo", F.min), ("hi", F.max))])
        agg = delivered.groupBy("business_id").agg(
            F.sum("n").alias("copies"), F.count("batch_id").alias("deliveries"),
            F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
            *[(~F.min(f"lo_{k}").eqNullSafe(F.max(f"hi_{k}"))).alias(f"differing_{k}") for k in watched])
        frames.append(agg.filter("copies > 1").select(
            F.lit(source.label).alias("source"), "business_id", "copies", "deliveries", "first_batch", "last_batch",
            F.col("differing_row").alias("differing"),
            F.concat_ws(",", *[F.when(F.col(f"differing_{m}"), F.lit(m)) for m in measures]).alias("changed_measures")))
    return _union(frames)


def lateness(date_text: Column, batch_id: Column) -> Column:
    """Months between the delivery's month and the row's business month (NULL if no date)."""
    d = parse_flex_date(date_text)
    return delivery_month_index(batch_id) - month_index(F.year(d), F.month(d))


def late_row_report(staged: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for label, df in staged.items():
        src = SOURCE_BY_LABEL[label]
        late = df.withColumn("lateness_months", lateness(F.col("date"), F.col("batch_id")).cast("int")) \
            .filter(F.col("lateness_months") >= 1)
        frames.append(late.groupBy("batch_id", "lateness_months").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(src.business_id).alias("distinct_ids"),
            F.sum(HEADLINE[label]).cast("decimal(38,6)").alias("measure_total"),
        ).select(F.lit(label).alias("source"), "batch_id", "lateness_months", F.col("row_count").cast("bigint"),
                 F.col("distinct_ids").cast("bigint"), "measure_total"))
    return _union(frames)


def data_quality_scorecard(extracts: dict[str, DataFrame]) -> DataFrame:
    """Defect counts per (source, delivery) over the raw rows."""
    frames = []
    for source in SOURCES:
        if source.name not in extracts:
            continue
        raw = extracts[source.name]
        label = source.label
        text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
        token_cells = " + ".join(is_token_sql(c) for c in text_cols) if text_cols else "0"
        date = F.when(F.col("date").isin(*MISSING_TOKENS), None).otherwise(F.col("date"))
        parsed = parse_flex_date(date)
        invalid = F.lit(False)
        for _, col in REQUIRED_IDS[label]:
            invalid = invalid | ~keys.valid_id(col)
        missing_key = ((F.col("equipment_name").isNull() | F.col("equipment_name").isin(*MISSING_TOKENS)
                        | F.col("model").isNull() | F.col("model").isin(*MISSING_TOKENS))
                       if label == "equipment" else F.lit(False))
        late = lateness(date, F.col("batch_id")) >= 1
        main = raw.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.expr(token_cells)).alias("token_values"),
            F.count_if(date.isNull()).alias("null_dates"),
            F.count_if(date.isNotNull() & parsed.isNull()).alias("bad_dates"),
            F.count_if(invalid).alias("invalid_ids"),
            F.count_if(missing_key).alias("missing_equipment_key"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"))
        by_id = raw.select("batch_id", F.col(source.business_id).alias("id"), _row_code(raw.columns).alias("row")).groupBy(
            "batch_id", "id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("row").alias("different"))
        repeats = by_id.groupBy("batch_id").agg(F.sum(F.expr("n - different")).alias("repeated_rows"),
                                                F.sum(F.expr("if(id IS NULL, 0, n - 1)")).alias("repeated_ids"))
        out = main.join(repeats, "batch_id", "left")
        frames.append(out.select(
            F.lit(label).alias("source"), "batch_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
              ("rows", "token_values", "null_dates", "bad_dates", "invalid_ids", "missing_equipment_key",
               "repeated_rows", "repeated_ids", "late_rows")]))
    return _union(frames)


INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def source_profile(extracts: dict[str, DataFrame]) -> DataFrame:
    """Per column of each extract read as text: missing count and inferred type."""
    frames = []
    for source in SOURCES:
        if source.name not in extracts:
            continue
        raw = extracts[source.name]
        cols = raw.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            text = F.col(f"`{c}`").cast("string")
            present = text.isNotNull() & ~F.expr(f"CAST(`{c}` AS string) IN ({TOKEN_SQL_LIST})")
            aggs += [F.count_if(~present).alias(f"n{i}"), F.count_if(present).alias(f"p{i}"),
                     F.count_if(present & ~text.rlike(INTEGER_TEXT)).alias(f"ni{i}"),
                     F.count_if(present & ~text.rlike(DECIMAL_TEXT)).alias(f"nd{i}")]
        stats = raw.agg(*aggs)
        rows = []
        for i, c in enumerate(cols):
            inferred = (F.when(F.col(f"p{i}") == 0, "string").when(F.col(f"ni{i}") == 0, "integer")
                        .when(F.col(f"nd{i}") == 0, "decimal").otherwise("string"))
            rows.append(F.struct(F.lit(c.strip()).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                                 F.col("_rows").cast("bigint").alias("row_count"),
                                 F.col(f"n{i}").cast("bigint").alias("null_count"), inferred.alias("inferred_type")))
        frames.append(stats.select(F.lit(source.name).alias("source"), F.explode(F.array(*rows)).alias("r"))
                      .select("source", "r.*"))
    return _union(frames)


def print_samples(extracts: dict[str, DataFrame], n: int = 3) -> None:
    """Print the first rows of each extract, as the profiling command does."""
    for source in SOURCES:
        if source.name in extracts:
            print(f"--- {source.label} ({source.name}) sample ---")
            extracts[source.name].show(n, truncate=False, vertical=True)


def site_key_variants(equipment_staged: DataFrame) -> DataFrame:
    """Sites whose equipment rows split into several hashed site keys."""
    pre = equipment_staged.filter(F.col("site_name").isNotNull()).groupBy(
        F.lower(F.trim(F.col("site_name"))).alias("site_name_norm"),
        keys.hashed_site_nk("site_name", "region", "latitude", "longitude").alias("k"),
        F.lower(F.trim(F.col("region"))).alias("r"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
    ).agg(F.count(F.lit(1)).alias("c"))
    agg = pre.groupBy("site_name_norm").agg(
        F.count_distinct("k").alias("key_count"), F.sum("c").alias("row_count"),
        F.count_distinct("r").alias("region_count"),
        F.count_distinct(F.struct("lat", "lon")).alias("coordinate_texts"),
        F.bool_or(F.col("r").isNull()).alias("has_null_region"))
    return agg.filter(F.col("key_count") >= 2).select(
        "site_name_norm", F.col("key_count").cast("bigint"), F.col("row_count").cast("bigint"),
        F.col("region_count").cast("bigint"), F.col("coordinate_texts").cast("bigint"), "has_null_region")
