"""Stored facts by business month.

Every delivery adds a part of its own, and late rows put several months into it. Compaction
rewrites the parts that mix months, or share one, into one part per month; parts that
already hold a month of their own stay. ``WarehouseStore.read`` then reads one part for a
month. The new parts show up with one manifest, so readers see old or new facts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame, functions as F

from strata.plans.store import MONTH, Manifest, WarehouseStore
from strata.plans.warehouse import FACTS


def _months_of_parts(store: WarehouseStore, manifest: Manifest) -> list[tuple[str, str, int, int]]:
    """(fact, part, month, facts) of every stored part: deliveries times months at most."""
    frames = [df.groupBy(F.lit(name).alias("name"), store.part_of_row().alias("part"), F.expr(MONTH).alias("month")).count()
              for name, df in store.read(manifest).items() if name in FACTS and manifest.tables[name]]
    if not frames:
        return []
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return [tuple(r) for r in rows.collect()]


def compact_months(store: WarehouseStore) -> DataFrame:
    """Rewrite mixed parts by month; per fact and month: facts, and parts that held them before and after.

    Running it again rewrites nothing.
    """
    latest = store.latest()
    found = _months_of_parts(store, latest)
    run_id = store.new_run_id(latest.seq + 1)
    tables, held, after = dict(latest.tables), {}, Counter()
    for name in FACTS:
        mine = [(part, month) for n, part, month, _ in found if n == name]
        months, parts = Counter(part for part, _ in mine), Counter(month for _, month in mine)
        mixed = {part for part, month in mine if months[part] > 1 or parts[month] > 1}
        stored = {path.split("/runs/")[1]: path for path in latest.tables.get(name, [])}
        if mixed:
            path = f"{store.root}/runs/{run_id}/{name}"
            rows = store.read(replace(latest, tables={name: [stored[p] for p in mixed]}))[name]
            rows.withColumn("_month", F.expr(MONTH)).hint("rebalance", "_month").write.partitionBy("_month").parquet(path)
            written = sorted({month for part, month in mine if part in mixed})
            tables[name] = [p for k, p in stored.items() if k not in mixed and k in months] + [f"{path}/_month={m}" for m in written]
            held |= {f"{path}/_month={m}": [m] for m in written}
        held |= {stored[part]: [month] for part, month in mine if part not in mixed}
        after.update({(name, month): 1 for month in parts})
    if tables != latest.tables:
        store.publish(replace(latest, seq=latest.seq + 1, run_id=run_id, tables=tables, months=held))
    before, facts = Counter(), Counter()
    for name, _, month, n in found:
        before[name, month] += 1
        facts[name, month] += n
    return store.spark.createDataFrame(
        [(name, month // 100, month % 100, n, before[name, month], after[name, month]) for (name, month), n in facts.items()],
        "table_name string, year int, month int, row_count bigint, parts_before bigint, parts_after bigint")
