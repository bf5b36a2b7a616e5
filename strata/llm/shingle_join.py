"""Similarity join of documents on their word shingles, by parity sketches.

A document is the set of its distinct five-word shingles. The shingles are dealt into
cells by hash, and each cell keeps the XOR of its shingles' hashes. Two sets that differ in
d shingles differ in at most d cells, so documents that are similar enough share equal
cells: a join on the cells finds every candidate. Each document joins within its size
band, and near a band's lower edge also in the band below. A second sketch of parity bits
bounds the difference of a candidate pair from below and discards most wrong ones; what
is left is verified on the whole sets.

Sets that are equal are joined first and count as one. Within an equal cell, members are
first compared with one of them only; after the links so found are contracted, only
members that still lie in different components are compared with each other. A group of
thousands of copies so costs a few comparisons per copy.

Larger sets keep some of their cells only, and crowded cells count less, which can miss one
pair in many thousands at the threshold. ``every_shingle`` makes each shingle a cell of its
own instead: then similar sets always meet, for one row per shingle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.common import broadcast_if_small, mix, store, text_groups, word_hashes
from strata.llm.components import components

WORDS = 5
SMALL = 64       # sets below this size use each shingle as a cell of its own
CELLS = 48       # cells kept of a larger set
BITS = 512       # parity bits of the second sketch
CROWD = 64       # members from which a cell counts as crowded
SHARED = 5       # cells that two similar larger sets share at least (all but some 1e-5 of pairs at the threshold)
FRONT = 3        # cells of two sets that are compared before their whole lists are
BAND = 31        # the last bits of a cell's code say which band it belongs to

_STEP = np.random.default_rng(7).integers(0, 2**63, 8, np.uint64) | np.uint64(1)
_SKETCH = "band int, size int, cells array<bigint>, bits array<bigint>"
_SCHEMA = f"doc_id bigint, node bigint, n_shingles bigint, sketches array<struct<{_SKETCH.replace(' int', ':int').replace(' array', ':array')}>>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of the n-word shingles of each text; a shorter text is one shingle."""
    words, first = word_hashes(data, offsets)
    long = np.zeros(0, np.uint64)
    if len(words) >= n:
        long = words[:len(words) - n + 1] * _STEP[0]
        for i in range(1, n):
            long = long + words[i:len(words) - n + 1 + i] * _STEP[i]
        long = mix(long)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= n:
            sets.append(np.unique(long[a:b - n + 1]))
        elif b > a:
            sets.append(mix((words[a:b] * _STEP[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(long[:0])
    return sets


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _nodes(sets: list[np.ndarray]) -> np.ndarray:
    """One code for each whole set."""
    sums = np.array([[s.sum(), mix(s).sum(), len(s)] for s in sets], np.uint64).reshape(-1, 3)
    return _signed(mix(sums[:, 0] + sums[:, 1] * _STEP[7] + sums[:, 2]))


def band_of(size: int) -> int:
    """0 below ``SMALL`` shingles, then one more with each doubling."""
    return max(0, (size // SMALL).bit_length())


def sketch(shingles: np.ndarray, band: int, every_shingle: bool = False) -> dict:
    """The cells and parity bits by which a set takes part in the join of a band."""
    scrambled = mix(shingles + np.uint64(band + 1))
    if band == 0 or every_shingle:
        cells, sampled = scrambled, shingles
    else:
        largest = (SMALL << band) * 4 / 3
        # One more cell than the most shingles by which two similar sets of this band differ.
        deal = scrambled % np.uint64(int(2 * largest / 7) + 1)
        chosen = deal < CELLS
        order = np.argsort(deal[chosen], kind="stable")
        cell, value = deal[chosen][order], shingles[chosen][order]
        starts = np.flatnonzero(np.diff(cell, prepend=np.uint64(CELLS)))
        cells = mix(np.bitwise_xor.reduceat(value, starts) + cell[starts] * _STEP[6] + np.uint64(band)) if len(
            starts) else value
        sampled = shingles[shingles >> np.uint64(64 - band + 3) == 0] if band > 3 else shingles
    flips = np.bincount((sampled % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    cells = (cells & ~np.uint64(BAND)) | np.uint64(band)
    return {"band": band, "size": len(shingles), "cells": _signed(cells),
            "bits": np.packbits(flips.astype(np.uint8)).view(np.int64)}


def _sketches(shingles: np.ndarray, every_shingle: bool) -> list[dict]:
    band = band_of(len(shingles))
    lower = band > 0 and 3 * len(shingles) <= 4 * (SMALL << (band - 1))
    return [sketch(shingles, b, every_shingle) for b in ([band, band - 1] if lower else [band])] if len(shingles) else []


def _describe(batches, every_shingle: bool):
    kind = pa.list_(pa.struct([("band", pa.int32()), ("size", pa.int32()),
                               ("cells", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))]))
    for batch in batches:
        for first, last, data, offsets in text_groups(batch, "text"):
            sets = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:last], pa.array(_nodes(sets)), pa.array(map(len, sets), pa.int64()),
                 pa.array([_sketches(s, every_shingle) for s in sets], kind)],
                names=["doc_id", "node", "n_shingles", "sketches"])


def _sets(batches):
    for batch in batches:
        for _, _, data, offsets in text_groups(batch, "text"):
            sets = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(_nodes(sets)), pa.array(map(_signed, sets), pa.list_(pa.int64()))],
                                             names=["node", "shingles"])


_BAND_OF_CELL = f"cast(cell & {BAND} AS int)"


def _may_be_similar(a: str, b: str, every_shingle: bool) -> str:
    """SQL: sizes and parity bits of two sketches allow a similarity of 0.75.

    Similar sets differ in at most a seventh of their summed sizes. In the upper bands the
    bits cover a sample of the shingles, whose share of the difference gets six standard
    deviations of room. Two sets that both belong to the band above are left to that band.
    """
    differ = " + ".join(f"bit_count({a}.b{i} ^ {b}.b{i})" for i in range(BITS // 64))
    most = f"(({a}.size + {b}.size) / 7.0)"
    if not every_shingle:
        most = f"({most} / shiftleft(1, greatest({a}.band - 3, 0)))"
        most = f"({most} + if({a}.band > 3, 6 * sqrt({most}) + 6, 0))"
    return (f"least({a}.size, {b}.size) < shiftleft({SMALL}, {a}.band) AND 4 * {a}.size >= 3 * {b}.size AND 4 * {b}.size >= 3 * {a}.size AND "
            f"({differ}) <= {most}")


def _first_shared(cell: str, a: str, b: str) -> str:
    """SQL: the cell is the smallest one in both sorted arrays.

    The smallest cells of both (``front``) are compared first, which settles most pairs at little cost.
    """
    fronts = ", ".join(f"front_{b}.c{i}" for i in range(FRONT))
    earlier = " OR ".join(f"front_{a}.c{i} < {cell} AND front_{a}.c{i} IN ({fronts})" for i in range(FRONT))
    return f"NOT ({earlier}) AND {cell} = array_min(array_intersect(cells_{a}, cells_{b}))"


def _verified(pairs: DataFrame, docs: DataFrame, speakers: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets have a similarity of 0.75 or more."""
    pairs = store(pairs.distinct())
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    asked = store(speakers.join(asked, "node", "left_semi").select("doc_id"))
    sets = store(docs.join(broadcast_if_small(asked), "doc_id", "left_semi").mapInArrow(
        _sets, "node bigint, shingles array<bigint>"))
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= 75 * (F.size("x") + F.size("y") - common)).select("a", "b")


def similar_documents(docs: DataFrame, every_shingle: bool = False) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every row.

    A-Z are lower-cased; words stand between ASCII white space. Two documents link when
    their shingle sets have a similarity of 0.75 or more. A text of fewer than five words is
    one shingle; one without words, or missing, links with nothing. Repeated rows link with
    each other. An empty table gives no rows; other columns are not read. ``every_shingle``
    leaves nothing to chance, at the cost of a row per shingle.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    described = store(docs.mapInArrow(partial(_describe, every_shingle=every_shingle), _SCHEMA))
    # Equal sets are one node, for which its first document speaks.
    nodes = store(described.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.min_by("sketches", "doc_id").alias("sketches")))
    speakers = nodes.select(F.col("first_doc").alias("doc_id"), "node")
    sketches = nodes.select("node", F.explode("sketches").alias("s"))

    bits = sketches.select("node", "s.band", F.struct(
        "s.band", "s.size", *(F.expr(f"coalesce(get(s.bits, {i}), 0L)").alias(f"b{i}") for i in range(BITS // 64))).alias("s"))
    cells = sketches.select("node", F.size("s.cells").alias("of"), F.explode("s.cells").alias("cell"))
    members = store(_rarest(cells.join(_hubs(cells), "cell"), every_shingle))
    links = store(_verified(_with_hubs(members, bits, every_shingle), docs, speakers))
    found = store(components(links))

    more = store(_verified(_apart(_split(members, found), bits, every_shingle), docs, speakers))
    if more.limit(1).count():
        found = store(components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)))

    grouped = (nodes.drop("sketches").join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(smallest, "component").select("node", "component_id")
    linked = described.where("n_shingles > 0").join(named, "node").select("doc_id", "n_shingles", "component_id")
    return linked.union(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _hubs(cells: DataFrame) -> DataFrame:
    """Size and one member, the hub, of every cell that has several.

    The hub is the first member in an order that differs from cell to cell, so that a group
    that shares many cells is compared with many of its members.
    """
    least = F.min(F.col("node").bitwiseXOR(F.col("cell"))).alias("least")
    return cells.groupBy("cell").agg(F.count("*").alias("n"), least).where("n > 1").select(
        "cell", "n", F.col("least").bitwiseXOR(F.col("cell")).alias("hub"))


def _rarest(members: DataFrame, every_shingle: bool) -> DataFrame:
    """The members without the cells in which no similar set needs to be met first.

    Similar sets that share at least k cells share one that is not among the k - 1 most
    common of either. Sets whose shingles are all cells share three quarters of them. Larger
    ones share ``SHARED`` at least, which is relied on in crowded cells only.
    """
    order = Window.partitionBy("node", "band").orderBy(F.desc("n"), F.desc("cell"))
    ranked = members.withColumn("band", F.expr(_BAND_OF_CELL)).withColumn("common", F.row_number().over(order))
    whole = "true" if every_shingle else "band = 0"
    return ranked.where(F.expr(f"if({whole}, 4 * common >= 3 * of, n <= {CROWD} OR common >= {SHARED})")).drop("of", "common")


def _with_hubs(members: DataFrame, bits: DataFrame, every_shingle: bool) -> DataFrame:
    """Candidate pairs of the members with the hubs of their cells."""
    stars = members.select("band", "node", "hub").where("node <> hub").distinct()
    return (stars.join(bits.withColumnRenamed("s", "sa"), ["node", "band"])
            .join(bits.select(F.col("node").alias("hub"), "band", F.col("s").alias("sb")), ["hub", "band"])
            .where(_may_be_similar("sa", "sb", every_shingle))
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")))


def _split(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members of cells that several components share, with their component and the cell's most frequent one."""
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counted = placed.groupBy("cell", "component").agg(F.count("*").alias("k"))
    split = counted.groupBy("cell").agg(F.max_by("component", F.struct("k", "component")).alias("main"), F.count("*").alias("parts"))
    return store(placed.join(split.where("parts > 1").select("cell", "main"), "cell"))


def _apart(split: DataFrame, bits: DataFrame, every_shingle: bool) -> DataFrame:
    """Candidate pairs that share a cell but lie in different components so far.

    Members of a cell's most frequent component only meet those of the others. A pair that
    shares several cells is made in the first of them only.
    """
    own = split.groupBy("node", "band").agg(F.sort_array(F.collect_set("cell")).alias("cells"))
    last = 2**63 - 1
    own = own.withColumn("front", F.struct(*(F.expr(f"coalesce(get(cells, {i}), {last}L)").alias(f"c{i}") for i in range(FRONT))))
    sides = split.join(own, ["node", "band"]).join(bits, ["node", "band"])
    one, two = (sides.select("cell", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "s", "front", "cells")), *more)
                for side, more in (("a", ("hub", "main")), ("b", ())))
    return one.where("component_a <> main AND node_a <> hub").join(two, "cell").where(
        "component_a <> component_b AND (component_b = main OR node_a < node_b) AND node_b <> hub AND "
        + _may_be_similar("s_a", "s_b", every_shingle) + " AND " + _first_shared("cell", "a", "b")).select(
        F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
