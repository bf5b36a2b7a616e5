"""Committed load runs: a full load, and a delivery-by-delivery replay that resumes.

A replay loads each delivery (``batch_id``) in ascending order as its own run, stamped
at 00:00 on the first day of the month after the delivery month, and commits it through
the store. The store's latest manifest records the last committed delivery, so a restart
skips every committed delivery and goes on with the next; a stop mid-run leaves no
trace because nothing is visible before the manifest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from strata.operators.facts import ROWS_PER_PARTITION
from strata.plans.store import Manifest, WarehouseStore
from strata.plans.warehouse import DEFAULT_RUN_TS, LoadRun, load_run
from strata.session import shuffle_partitions
from strata.sources.extracts import SOURCES, stage_all


def delivery_run_time(batch_id: int) -> dt.datetime:
    """Run time of delivery b: the first instant of the month after month b (1 = Jan 2024)."""
    return dt.datetime(2024 + batch_id // 12, batch_id % 12 + 1, 1)


def seed(store: WarehouseStore, equipment_versions: DataFrame | None) -> Manifest:
    """Start an empty store whose only content is the existing equipment history."""
    previous = store.latest()
    if previous is not None:
        return previous
    tables = {} if equipment_versions is None else {"dim_equipment": equipment_versions}
    run = LoadRun(tables, {}, {}, {}, {})
    return store.commit(run, store.new_run_id(0), None, batch_id=0)


def run_and_commit(store: WarehouseStore, extracts: dict[str, DataFrame], run_ts: dt.datetime = DEFAULT_RUN_TS,
                   batch_id: int | None = None, previous: Manifest | None = None,
                   absent: Sequence[str] = (), staged: dict[str, str] | None = None,
                   rows: int | None = None) -> Manifest | None:
    """One load run on top of the store's latest state, committed as a whole.

    ``previous`` may pass the latest manifest when the caller already holds it. ``absent``
    names extracts that should have come: their previous staging tables take part again.
    ``staged`` holds paths of staging tables that the store has written ahead, by source label.
    ``rows``, if known, tells how many rows arrive: a small delivery is not dealt over more tasks than it needs.
    """
    previous = previous or store.latest()
    seq = 0 if previous is None else previous.seq + 1
    run_id = store.new_run_id(seq)
    run = load_run(extracts, store.read(previous), run_ts,
                   high_water=previous.high_water if previous else {},
                   partitions=None if rows is None else min(shuffle_partitions(store.spark), 1 + rows // ROWS_PER_PARTITION),
                   filled=bool(rows), staged=store.staged_ahead(staged or {}), materialize=store.materializer(run_id),
                   standing={s.label: df for s in SOURCES if s.name in absent
                             for label, df in store.read_staging(previous).items() if label == s.label})
    if run.skipped:
        return previous
    return store.commit(run, run_id, previous, batch_id, staged)


def _batches(extracts: dict[str, DataFrame]) -> DataFrame:
    frames = [extracts[s.name].select("batch_id") for s in SOURCES if s.name in extracts]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union


def delivery_sizes(extracts: dict[str, DataFrame]) -> dict[int, int]:
    """The delivery numbers of the extracts, ascending, with their rows (a short list)."""
    return dict(sorted(tuple(r) for r in _batches(extracts).groupBy("batch_id").count().collect()))


def replay(store: WarehouseStore, extracts: dict[str, DataFrame], stop_after: int | None = None) -> Manifest:
    """Load every delivery not yet committed, in order; ``stop_after`` ends early (for restarts).

    The extracts are staged in one pass, delivery by delivery; each run then reads its own part.
    """
    manifest = seed(store, extracts.get("equipment_versions"))
    done = store.committed_batches()
    sizes = delivery_sizes(extracts)
    pending = [b for b in sizes if b not in done][:stop_after]
    if not pending:
        return manifest
    due = {s.name: extracts[s.name].filter(F.col("batch_id").isin(pending)) for s in SOURCES if s.name in extracts}
    ahead = store.stage_deliveries(stage_all(due)[0])
    for b in pending:
        # An extract without rows in this delivery gets an empty staging table.
        empty = {s.name: extracts[s.name].limit(0) for s in SOURCES if s.name in extracts and b not in ahead[s.label]}
        staged = {label: parts[b] for label, parts in ahead.items() if b in parts}
        result = run_and_commit(store, empty, delivery_run_time(b), b, manifest, staged=staged, rows=sizes[b])
        manifest = result if result is not None else manifest
    return manifest


def load_newest(store: WarehouseStore, extracts: dict[str, DataFrame], absent: Sequence[str] = ()) -> tuple[Manifest, Manifest]:
    """Load the newest delivery of the extracts into a stored warehouse: its state before and after.

    Only the newest delivery's rows and the stored tables are read. Extracts that are
    ``absent`` or missing from ``extracts`` are skipped, not taken as empty.
    """
    before = store.latest()
    missing = [s.name for s in SOURCES if s.name in absent or s.name not in extracts]
    arrived = {s.name: extracts[s.name] for s in SOURCES if s.name not in missing}
    newest = max(r[0] for r in _batches(arrived).agg(F.max("batch_id")).collect())
    part = {name: df.filter(F.col("batch_id") == newest) for name, df in arrived.items()}
    return before, run_and_commit(store, part, delivery_run_time(newest), newest, before, missing)


def replay_counts(store: WarehouseStore) -> DataFrame:
    """Per committed delivery: fact counts and current equipment versions after its run."""
    h = store.history().filter(F.col("batch_id") >= 1).groupBy("batch_id").agg(F.min_by("record", "seq").alias("record"))

    def count(name: str):
        return F.coalesce(F.get_json_object("record", f"$.counts.{name}").cast("bigint"), F.lit(0)).alias(
            f"{name}_rows" if name.startswith("fact") else name)
    return h.select("batch_id", count("fact_production"), count("fact_transaction"), count("fact_equipment_usage"),
                    count("current_equipment"))
