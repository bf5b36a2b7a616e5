"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over a window of words: it hashes some positions and ignores the
others, so a window still matches after a word at an ignored position was replaced. Hashes
of all benchmark windows are joined with those of all document windows. Each hit fixes how
a document and an item lie against each other; along that alignment the words are then
compared one by one. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from strata.llm.common import broadcast_if_small, settle

# 1: the word counts, 0: it may be anything. No single replaced word spoils both masks at all
# offsets of a passage of 13 words.
MASKS = ("1110110111", "1101111011")
MIN_WORDS = 13
MISMATCH = 2  # matching words that one differing word takes back


def short_masks(n_words: int) -> tuple[str, ...]:
    """Masks for an item too short for ``MASKS`` at several offsets, each as long as the item.

    Any single replaced word leaves one of them whole; below ten words all must be equal.
    """
    if n_words < 10:
        return ("1" * n_words,)
    return tuple("".join("0" if i % 3 == k else "1" for i in range(n_words)) for k in range(3))


def word_codes(text: str) -> Column:
    """Hashes of the lower-cased runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(codes: str, masks: tuple[str, ...]) -> Column:
    """Per window start and mask, the hash of the window's masked words.

    Where a longer mask reaches beyond the last word, its hash stands for no item.
    """
    span = min(map(len, masks))
    starts = f"if(size({codes}) >= {span}, sequence(0, size({codes}) - {span}), cast(array() as array<int>))"
    hashes = ", ".join("xxhash64({}, {})".format(int("1" + mask, 2), ", ".join(f"get({codes}, i + {k})" for k, bit in enumerate(mask) if bit == "1"))
                       for mask in masks)
    return F.expr(f"transform({starts}, i -> array({hashes}))")


def _windows(rows: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    windows = rows.select(key, F.posexplode(_seeds("codes", masks)).alias("at", "seeds"))
    return windows.select(key, "at", F.explode("seeds").alias("seed"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS,
                       min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, item_id, overlap and matched_words for each document that holds benchmark text.

    ``overlap`` counts the equal words in the best stretch of aligned words, where each
    differing word takes back two equal ones. A finding has an overlap of ``min_words``, or
    four fifths of the item's words equal. Items under ten words are found word for word
    only, wherever their words stand in a row; ``item_words`` tells them apart. Rows without
    a doc_id or item_id find nothing. Rows that share a doc_id are all searched and give one
    row per item. Empty tables give no rows; other columns are not read.
    """
    items = settle(benchmark.where("item_id IS NOT NULL").select("item_id", word_codes("text").alias("codes")))
    keyed = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text"))
    texts = keyed.select("doc_id", word_codes("text").alias("codes"))
    short = {r["n"]: short_masks(r["n"]) for r in items.select(F.size("codes").alias("n")).where(
        F.col("n").between(1, MIN_WORDS - 1)).distinct().collect()}

    def found(item_windows: DataFrame, doc_masks: tuple[str, ...]) -> DataFrame:
        seeds = settle(item_windows.withColumnRenamed("at", "item_at").distinct())
        return _windows(texts, "doc_id", doc_masks).join(broadcast_if_small(seeds), "seed").select(
            "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))

    hits = found(_windows(items, "item_id", masks), masks)
    if short:
        windows = (_windows(items.where(F.size("codes") == n), "item_id", m) for n, m in short.items())
        hits = hits.unionAll(found(reduce(DataFrame.unionAll, windows), tuple(m for ms in short.values() for m in ms)))
    hits = settle(hits.distinct())
    hit_ids = settle(hits.select("doc_id").distinct())
    suspects = keyed.join(broadcast_if_small(hit_ids), "doc_id", "left_semi").select("doc_id", word_codes("text").alias("codes"))
    aligned = (hits.join(items.withColumnRenamed("codes", "item_codes"), "item_id").join(suspects, "doc_id")
               .withColumn("equal", F.expr("""
                   transform(item_codes, (w, i) -> i + shift >= 0 AND i + shift < size(codes)
                             AND w = get(codes, i + shift))""")))
    # Along the alignment: the running score, the equal words it covers, its peak, and the most equal words at a peak.
    best = F.expr(f"""aggregate(equal, struct(0 AS run, 0 AS n, 0 AS peak, 0 AS best),
        (s, e) -> CASE WHEN e THEN struct(s.run + 1 AS run, s.n + 1 AS n, greatest(s.peak, s.run + 1) AS peak,
                                          if(s.run + 1 >= s.peak, greatest(s.best, s.n + 1), s.best) AS best)
                       WHEN s.run < {MISMATCH} THEN struct(0 AS run, 0 AS n, 0 AS peak, s.best AS best)
                       ELSE struct(s.run - {MISMATCH} AS run, s.n AS n, s.peak AS peak, s.best AS best) END, s -> s.best)""")
    scored = aligned.select("doc_id", "item_id", best.alias("overlap"), F.size("item_codes").alias("item_words"),
                            F.expr("size(filter(equal, e -> e))").alias("matched_words"))
    return (scored.where((F.col("overlap") >= min_words) | (F.col("matched_words") >= F.ceil(0.8 * F.col("item_words"))))
            .groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"), F.max("matched_words").alias("matched_words"),
                                              F.first("item_words").alias("item_words")))
