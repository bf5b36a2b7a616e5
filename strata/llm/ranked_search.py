"""Ranked lexical search of whole documents for a set of asked texts.

Documents are counted into term frequencies of the asked terms once; document frequencies
and lengths come from the whole corpus. Documents then stand in blocks, each with one list
per term in order of impact. For every asked text a block's lists are read from the top,
all in step: what was read gives each document a lower bound of its score, and what the
next unread impacts could add gives an upper bound. Reading ends when every document
that can still belong to the best has one exact score. Blocks hand on the best so far, so
later ones often end after a few reads, and only the best of each task are ranked at last.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from strata.llm.common import store

# Runs of ASCII letters and digits and of all characters beyond ASCII, as UTF-8 bytes.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Asked texts that are searched for in one pass over the documents.
ASKED_AT_ONCE = 2_000
_FIRST_READ = 256


def terms(text: str | None) -> list[bytes]:
    """The terms of a text with A-Z in lower case, repeats included."""
    return _TERM.findall((text or "").encode().lower())


def term_counts(docs: DataFrame, ids: dict[bytes, int]) -> DataFrame:
    """Per row with terms: doc_id, its number of terms, and how often it holds the given ones."""
    def count(batches):
        for batch in batches:
            doc_ids, lengths, found, times, offsets = [], [], [], [], [0]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms(text.as_py())
                if not words:
                    continue
                held = Counter(map(ids.get, words))
                held.pop(None, None)
                doc_ids.append(doc_id)
                lengths.append(len(words))
                found.extend(held)
                times.extend(held.values())
                offsets.append(len(found))
            ends = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))], names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id bigint, n bigint, terms array<int>, times array<int>")


class ImpactLists:
    """A block of documents as one list per term: its documents and their impacts, highest first."""

    def __init__(self, block: pa.RecordBatch, n_docs: int, n_terms: int):
        found, times = block.column("terms"), block.column("times")
        starts = found.offsets.to_numpy()
        term = found.flatten().to_numpy().astype(np.int64)
        tf = times.flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(block)), np.diff(starts))
        m = 25 + 75 * block.column("n").to_numpy() * n_docs // n_terms
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * m[doc])
        order = np.lexsort((-impact, term))
        self.term, self.doc, self.impact = term[order], doc[order], impact[order]
        self.size, self.ids = len(block), block.column("doc_id").to_numpy()

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        first, last = np.searchsorted(self.term, [term, term + 1])
        return self.doc[first:last], self.impact[first:last]


def best_of_block(lists: ImpactLists, asked: dict[int, int], k: int, floor: int = 1) -> list[tuple[int, int]]:
    """The documents (score, doc_id) that can be among the ``k`` best of the block, with exact scores.

    ``asked`` gives each term's weight. Documents under ``floor`` are left out; all that tie
    with the k-th are kept.
    """
    read = [(weight, *lists.of(t)) for t, weight in asked.items() if weight]
    read = [r for r in read if len(r[1])]
    if not read:
        return []
    lower = np.zeros(lists.size, np.int64)
    unseen = np.ones((len(read), lists.size), bool)
    at, step = 0, _FIRST_READ
    while True:
        following = np.zeros(len(read), np.int64)
        for i, (weight, docs, impacts) in enumerate(read):
            now = docs[at:at + step]
            lower[now] += weight * impacts[at:at + step]
            unseen[i, now] = False
            if at + step < len(docs):
                following[i] = weight * impacts[at + step]
        at, step = at + step, 2 * step
        open_lists = np.flatnonzero(following)
        upper = lower + following[open_lists] @ unseen[open_lists] if len(open_lists) else lower
        least = max(floor, int(np.partition(lower, -k)[-k]) if lists.size >= k else 0)
        able = np.flatnonzero(upper >= least)
        if (upper[able] == lower[able]).all():
            return list(zip(lower[able].tolist(), lists.ids[able].tolist()))


def _search(counted: DataFrame, items: list[tuple], n_docs: int, n_terms: int, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]):
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for block in batches:
            lists = ImpactLists(block, n_docs, n_terms)
            for i, (_, asked) in enumerate(items):
                floor = best[i][k - 1][0] if len(best[i]) >= k else 1
                best[i] = sorted(best[i] + best_of_block(lists, asked, k, floor), key=lambda x: (-x[0], x[1]))[:k]
        rows = [(i, doc_id, score) for i, found in enumerate(best) for score, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))],
                                         names=["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def _search_for(docs: DataFrame, asked: list[tuple], k: int) -> DataFrame:
    spark = docs.sparkSession
    ids: dict[bytes, int] = {}
    items = [(item_id, Counter(ids.setdefault(t, len(ids)) for t in terms(text))) for item_id, text in asked]
    counted = store(term_counts(docs, ids))
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = {r["t"]: r["df"] for r in counted.select(F.explode("terms").alias("t")).groupBy("t").agg(F.count("*").alias("df")).collect()}
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in held.items()}
    weighed = [(item_id, {t: n * weight[t] for t, n in found.items() if t in weight}) for item_id, found in items]
    named = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item bigint, item_id bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    found = _search(counted.where("doc_id IS NOT NULL"), weighed, n_docs, max(n_terms, 1), k).withColumn("rank", rank).where(F.col("rank") <= k)
    return found.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, asked: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each asked text (item_id, text): item_id, rank, doc_id, score.

    A document scores, for each term of the asked text (repeats count), the term's rarity
    times a share that grows with its frequency in the document and falls with the
    document's length. Scores are whole numbers over 0; equal ones rank by doc_id. Texts
    without terms, missing ones included, are never found and find nothing. Repeated rows
    rank each; rows without a doc_id count in the statistics only. Asked texts are taken in groups of a fixed number, one pass over the
    documents for each, so that no task holds more than one group's terms.
    """
    found, waiting = None, []

    def search() -> DataFrame:
        rows = _search_for(docs, list(waiting), k)
        return rows if found is None else found.unionByName(rows)

    for row in asked.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).toLocalIterator():
        waiting.append(tuple(row))
        if len(waiting) == ASKED_AT_ONCE:
            found, waiting = search(), []
    return search() if waiting or found is None else found
