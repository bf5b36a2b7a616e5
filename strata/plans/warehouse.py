"""One warehouse load run, composed lazily from the staged extracts.

Order follows the foreign keys: calendar and type-1 dimensions, the type-2 equipment
history, then the three insert-once facts. The result is a set of DataFrames; the
store (``strata.plans.store``) writes them and makes them visible together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.operators import dimensions as dims
from strata.operators import facts
from strata.operators.history import extend_history
from strata.session import shuffle_partitions
from strata.sources.extracts import read_extracts, stage_all

DIMENSIONS = ("dim_date", "dim_site", "dim_material", "dim_employee", "dim_shift", "dim_project", "dim_account",
              "dim_equipment")
FACTS = ("fact_production", "fact_transaction", "fact_equipment_usage")
SURROGATES = {
    "dim_site": ("site_sk", "site_nk"),
    "dim_material": ("material_sk", "material_id"),
    "dim_employee": ("employee_sk", "employee_id"),
    "dim_shift": ("shift_sk", "shift_id"),
    "dim_project": ("project_sk", "project_id"),
    "dim_account": ("account_sk", "account_id"),
    "dim_equipment": ("equipment_sk", "equipment_nk"),
    "fact_production": ("production_sk", "production_id"),
    "fact_transaction": ("transaction_sk", "transaction_id"),
    "fact_equipment_usage": ("equipment_usage_sk", "equipment_usage_id"),
}
STAGING_TABLES = {"production": "stg_production", "equipment": "stg_alat_berat", "transaction": "stg_transaksi"}
# The run time used when none is given: the first instant after the last delivery month.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 1)


@dataclass
class LoadRun:
    """Tables after a run. ``new_facts`` holds only the rows this run appended."""

    tables: dict[str, DataFrame]
    new_facts: dict[str, DataFrame]
    staged: dict[str, DataFrame]
    quarantine: dict[str, DataFrame]
    high_water: dict[str, int] = field(default_factory=dict)
    skipped: bool = False
    rebuilt: frozenset[str] = frozenset()


def load_run(extracts: dict[str, DataFrame], prior: dict[str, DataFrame] | None = None,
             run_ts: dt.datetime = DEFAULT_RUN_TS, high_water: dict[str, int] | None = None,
             partitions: int | None = None, staged: dict[str, DataFrame] | None = None,
             materialize: Callable[[str, DataFrame], DataFrame] | None = None,
             standing: dict[str, DataFrame] | None = None, filled: bool = False) -> LoadRun:
    """Build every dimension and fact of one run over the given extracts.

    ``prior`` holds the warehouse tables before the run (``dim_equipment`` may hold the
    existing history); ``high_water`` the largest surrogate ever given per table, so
    keys are never reused. If every staged extract is empty the prior state is returned.
    ``materialize(name, df)`` may write a table and return it read back: staging and
    dimensions then feed the later steps from storage instead of being recomputed.
    Independent tables are planned and written concurrently, as separate Spark jobs.
    ``staged`` holds staging tables that are written already, by source label; they have rows.
    ``filled`` says that rows are known to have arrived.
    ``standing`` holds earlier staging tables of extracts that have not arrived: they take
    part in the run again, as they are.
    """
    def keep_all(plans: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        if materialize is None or not plans:
            return {name: plan() for name, plan in plans.items()}
        with ThreadPoolExecutor(max_workers=min(8, len(plans))) as pool:
            done = {name: pool.submit(lambda n, plan: materialize(n, plan()), name, plan) for name, plan in plans.items()}
            return {name: f.result() for name, f in done.items()}
    prior = dict(prior or {})
    high_water = dict(high_water or {})
    stored = dict(staged or {})
    fresh, quarantine = stage_all(extracts)
    staged = fresh | stored
    if not staged:
        return LoadRun(prior, {}, staged, quarantine, high_water, skipped=True)
    spark = next(iter(staged.values())).sparkSession
    need_max = {t: sk for t, (sk, _) in SURROGATES.items() if t not in high_water and prior.get(t) is not None}
    standing = {label: df for label, df in (standing or {}).items() if label not in staged}
    nonempty, maxima = _probe(staged | standing, prior, need_max) if need_max or not (stored or filled) else (True, {})
    if not nonempty:
        return LoadRun(prior, {}, staged, quarantine, high_water, skipped=True)
    written = keep_all({STAGING_TABLES[label]: lambda df=df: df for label, df in fresh.items() if label not in stored})
    arrived = {label: stored[label] if label in stored else written[STAGING_TABLES[label]] for label in staged}
    staged = arrived | standing
    n = partitions or shuffle_partitions(spark)
    base = {t: high_water[t] if t in high_water else maxima.get(t, 0) for t in SURROGATES}

    production, cost, equipment = staged.get("production"), staged.get("transaction"), staged.get("equipment")
    plans: dict[str, Callable[[], DataFrame]] = {
        "dim_date": lambda: dims.build_dim_date(prior.get("dim_date"), staged, n),
        "dim_site": lambda: dims.build_dim_site(prior.get("dim_site"), staged, base["dim_site"], n)}
    for rows, builders in ((production, {"dim_material": dims.build_dim_material, "dim_employee": dims.build_dim_employee,
                                         "dim_shift": dims.build_dim_shift}),
                           (cost, {"dim_project": dims.build_dim_project, "dim_account": dims.build_dim_account})):
        if rows is not None:
            plans |= {t: lambda t=t, build=build, rows=rows: build(prior.get(t), rows, base[t], n) for t, build in builders.items()}
    if equipment is not None:
        history = prior.get("dim_equipment")
        if history is None:
            history = empty_table(spark, "dim_equipment")
        plans["dim_equipment"] = lambda: extend_history(history, equipment, run_ts, base["dim_equipment"], n)
    out = keep_all(plans)
    rebuilt = frozenset(out)
    for t in DIMENSIONS:
        if t not in out:
            out[t] = prior.get(t) if prior.get(t) is not None else empty_table(spark, t)

    members = dict(out)
    loads = {"fact_production": (production, facts.load_fact_production), "fact_transaction": (cost, facts.load_fact_transaction),
             "fact_equipment_usage": (equipment, facts.load_fact_equipment_usage)}
    sized = materialize is not None and partitions != 1  # else the rows are few, or not stored yet
    new = keep_all({t: lambda t=t, load=load, rows=rows: load(prior.get(t), rows, members, base[t], facts.sorting_partitions(rows, n) if sized else n)
                    for t, (rows, load) in loads.items() if rows is not None})
    for t in FACTS:
        old = prior.get(t)
        if t in new:
            out[t] = new[t] if old is None else old.unionByName(new[t])
        else:
            out[t] = old if old is not None else empty_table(spark, t)
    return LoadRun(out, new, arrived, quarantine, {**high_water, **base}, rebuilt=rebuilt)


def _probe(staged: dict[str, DataFrame], prior: dict[str, DataFrame], need_max: dict[str, str]):
    """One small job: which staged extracts have rows, and the largest surrogate per prior table."""
    frames = [df.select(F.lit(f"rows:{label}").alias("k"), F.lit(1).cast("bigint").alias("v")).limit(1)
              for label, df in staged.items()]
    frames += [prior[t].agg(F.max(sk).cast("bigint").alias("v")).select(F.lit(f"max:{t}").alias("k"), "v")
               for t, sk in need_max.items()]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    found = {r["k"]: r["v"] for r in union.collect()}
    nonempty = any(k.startswith("rows:") for k in found)
    maxima = {k[4:]: int(v or 0) for k, v in found.items() if k.startswith("max:")}
    return nonempty, maxima


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    from strata.sources import layouts
    return spark.createDataFrame([], layouts.schema(layouts.WAREHOUSE_TABLES[name]))


def initial_state(extracts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """A warehouse whose only content is the existing equipment history."""
    versions = extracts.get("equipment_versions")
    return {} if versions is None else {"dim_equipment": versions}


def build_warehouse(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> LoadRun:
    """One full load over all rows of the extracts in ``tables_dir``, on the existing history."""
    extracts = read_extracts(spark, tables_dir)
    return load_run(extracts, initial_state(extracts), run_ts)
