"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected equally often. Documents stand in order of
size, their expected copies are summed up from the first on, one random offset is added,
and a document is taken once for each whole number that the sum crosses at it. As
neighbours have nearly the same size, the words taken miss the target by no more than
about one long document.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.common import WORD, broadcast_if_small, settle
from strata.session import shuffle_partitions

_ROW = (1 << 33) - 1  # monotonically_increasing_id holds the row within its partition in these bits


def cycle_weights(sources: Sequence[str | None], weights: Sequence[float] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights dealt in turn to the sources in order of code points, the missing source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(weights[i % len(weights)]) for i, s in enumerate(ordered)}


def share_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Split ``share`` of all sizes by weight; what exceeds ``most`` times a source's size goes to the others."""
    targets, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        offers = {s: left * weights[s] / total if total else 0.0 for s in open_}
        full = {s for s in open_ if offers[s] > most * sizes[s]}
        if not full:
            return targets | offers
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def mix_sources(docs: DataFrame, weigh: Callable[[Sequence[str | None]], dict] = cycle_weights, share: float = 1.5,
                most: float = 2.0, seed: int = 11) -> DataFrame:
    """How often each document is taken: doc_id, size, source_size, target, taken, source, copies.

    ``size`` counts words; a missing text has none. ``weigh`` gives each source's weight
    (sources are as few as the weights a caller can name). The offset comes from ``seed``
    and the source, so reruns agree. A source without words has target 0 and is not taken.
    Repeated rows are sampled each; an empty table gives no rows.
    """
    sized = settle(docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")))
    spark = docs.sparkSession
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = share_targets(sizes, weigh(list(sizes)), share, most)
    plan = F.broadcast(spark.createDataFrame(
        [(s, n, float(targets[s]), targets[s] / n if n else 0.0, random.Random(f"{seed}/{s}").random())
         for s, n in sizes.items()], "plan_source string, source_size bigint, target double, rate double, start double"))
    # One order over all partitions; a source's rows stand together in each of them.
    ordered = settle(sized.repartitionByRange(shuffle_partitions(spark), "source", "size", "doc_id")
                     .sortWithinPartitions("source", "size", "doc_id").withColumn("row", F.monotonically_increasing_id())
                     .withColumn("part", F.shiftright("row", 33)).withColumn("row", F.col("row").bitwiseAND(_ROW)))
    parts = ordered.groupBy("part", "source").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = settle(parts.select(F.col("part").alias("p"), F.col("source").alias("s"),
                                (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    rank = F.col("row") + F.col("shift")
    crossed = F.floor((rank + 1) * F.col("rate") + F.col("start")) - F.floor(rank * F.col("rate") + F.col("start"))
    return (ordered.join(broadcast_if_small(parts), F.col("part").eqNullSafe(F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
            .join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("copies", crossed.cast("bigint"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"))


def take_mixture(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` takes it, with all their columns.

    Rows that share a doc_id are all taken as often as the most-taken of them.
    """
    often = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("_taken_id")).agg(F.max("copies").alias("_copies"))
    rows = docs.join(often, F.col("doc_id").cast("bigint").eqNullSafe(F.col("_taken_id")))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(
        *(F.col(f"`{c}`") for c in docs.columns))
