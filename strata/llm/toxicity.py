"""Toxic passages by maximum-scoring segments over word log-odds.

Training counts in how many toxic and other documents each word form occurs (the word and
its first four, five and six letters, so that inflected and compounded forms count
together) and takes log-odds with a Dirichlet prior proportional to the form's overall
frequency. Forms that are surely toxic score their log-odds, every other word a small
penalty. One pass over a text then finds all its maximal-scoring segments. The best
segment of harmless text grows with the logarithm of its length (extreme-value theory), so
a logistic curve over the best segment's score and that logarithm gives the probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.common import broadcast_if_small, settle

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6)
# Words whose scores, and word forms whose counts, a task holds at once.
_CACHE = 100_000
_COUNTED = 100_000


def forms(word: str) -> set[str]:
    """The word, and its beginnings marked with a star."""
    return {word, *(word[:n] + "*" for n in _STEMS if len(word) > n)}


def segments(hits: Sequence[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, score), in linear time.

    ``hits`` are the positions and scores of scoring words; every word between costs ``gap``.
    Each segment remembers the nearest one before it that starts from a lower sum, so no
    search looks at a segment twice.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, nearest lower
    total, last = 0.0, -1
    for at, score in hits:
        before = total - gap * (at - last - 1)
        total, last = before + score, at
        first, low, lower = at, before, len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            joined, (first, _, low, _, lower) = lower, found[lower]
            del found[joined:]
        found.append((first, at, low, total, lower))
    return [(a, b, after - before) for a, b, before, after, _ in found]


class _Scores(dict):
    """Word to score, remembered between texts; 0 stands for a word that only costs the gap."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > _CACHE:
            self.clear()
        score = self[word] = max((self.lexicon.get(f, 0.0) for f in forms(word)), default=0.0)
        return score


@dataclass
class ToxicityModel:
    lexicon: dict[str, float] = field(default_factory=dict)
    gap: float = 0.1
    intercept: float = -3.0
    slope: float = 1.0        # what a point of the best segment's score adds
    length: float = 0.0       # what a longer text adds, by the logarithm of its words

    def passages(self, text: str | None, scores: _Scores | None = None) -> tuple[list[tuple[int, int, float]], int]:
        """Maximal-scoring segments of a text, and its number of words."""
        scores = scores if scores is not None else _Scores(self.lexicon)
        words = _WORD.findall((text or "").lower())
        values = list(map(scores.__getitem__, words))
        return segments([(i, v) for i, v in enumerate(values) if v], self.gap) if any(values) else [], len(words)

    def probability(self, best: float, n_words: int = 0) -> float:
        """Of a text with so many words, whose best segment scores ``best`` (0: it has none)."""
        odds = self.intercept + self.slope * best + self.length * math.log(n_words + 1)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def _form_counts(batches):
    """(form, toxic, documents) rows, handed on before they take much memory."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for i, (text, toxic) in enumerate(zip(batch.column("text"), batch.column("toxic").to_pylist()), 1):
            counts[toxic].update(set().union(*map(forms, set(_WORD.findall((text.as_py() or "").lower())))))
            if i < len(batch) and len(counts[toxic]) < _COUNTED:
                continue
            yield from _as_rows(counts)
            counts = {0: Counter(), 1: Counter()}


def _as_rows(counts: dict[int, Counter]):
    for toxic, seen in counts.items():
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), pa.array([toxic] * len(seen), pa.int32()),
                                              pa.array(seen.values(), pa.int64())], names=["form", "toxic", "n"])


def _logistic(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Intercept and slopes by Newton's method, with a weak pull towards small values."""
    design, w = np.column_stack([np.ones(len(x)), x]), np.zeros(1 + x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(len(w)), design.T @ (y - p) - 0.1 * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def train(docs: DataFrame, labels: DataFrame, gap: float = 0.1, prior: float = 100.0, sureness: float = 4.0,
          least: float = 1.0, calibration_rows: int = 20_000) -> ToxicityModel:
    """Fit a model to documents (doc_id, text) with labels (doc_id, toxic).

    Word forms are counted over all labelled documents. The lexicon holds the forms whose
    log-odds are at least ``least`` and lie ``sureness`` standard deviations over 0.
    The curve from scores to probability is fitted to at most ``calibration_rows`` labelled
    documents. Labels that are missing, or contradict each other for a document, are left
    out; without both kinds of labels the model finds nothing.
    """
    known = labels.where("toxic IN (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("_id")).agg(
        F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
    labelled = docs.select(F.col("doc_id").cast("bigint").alias("_id"), F.col("text").cast("string")).join(
        broadcast_if_small(settle(known)), "_id")
    totals = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return ToxicityModel(gap=gap)
    n1, n0 = float(totals[1]), float(totals[0])
    counted = labelled.select("text", "toxic").mapInArrow(_form_counts, "form string, toxic int, n bigint").groupBy("form").agg(
        F.sum(F.col("n") * F.col("toxic")).cast("double").alias("y1"),
        F.sum(F.col("n") * (1 - F.col("toxic"))).cast("double").alias("y0")).where("y1 > 1")
    # A Dirichlet prior worth ``prior`` documents, spread like the form in all of them.
    pseudo = F.lit(prior) * (F.col("y1") + F.col("y0")) / F.lit(n1 + n0)
    odds = lambda y, n: F.log((F.col(y) + pseudo) / F.greatest(F.lit(n + prior) - F.col(y) - pseudo, F.lit(0.5)))
    rated = counted.withColumns({"score": odds("y1", n1) - odds("y0", n0),
                                 "sd": F.sqrt(1 / (F.col("y1") + pseudo) + 1 / (F.col("y0") + pseudo))})
    sure = rated.where((F.col("score") > sureness * F.col("sd")) & (F.col("score") >= least)).select("form", "score").collect()
    if not sure:
        return ToxicityModel(gap=gap)
    model = ToxicityModel({r["form"]: r["score"] for r in sure}, gap)
    sample = labelled.orderBy(F.xxhash64("_id")).select("_id", "toxic").limit(calibration_rows)
    measured = _measured(labelled.select(F.col("_id").alias("doc_id"), "text").join(
        F.broadcast(sample.select(F.col("_id").alias("doc_id"))), "doc_id", "left_semi"), model)
    rows = measured.select("doc_id", "best", "n_words").join(known.withColumnRenamed("_id", "doc_id"), "doc_id").collect()
    model.intercept, model.slope, model.length = _logistic(np.array([(r["best"], math.log(r["n_words"] + 1)) for r in rows]),
                                                           np.array([float(r["toxic"]) for r in rows]))
    return model


def _measured(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    def measure(batches):
        scores = _Scores(model.lexicon)
        for batch in batches:
            found = [model.passages(t.as_py(), scores) for t in batch.column("text")]
            best = [max((s for _, _, s in f), default=0.0) for f, _ in found]
            n_words = [n for _, n in found]
            spans = [[{"first_word": a, "last_word": b, "score": s} for a, b, s in f] for f, _ in found]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(best, pa.float64()), pa.array(n_words, pa.int64()),
                pa.array(map(model.probability, best, n_words), pa.float64()),
                pa.array(spans, pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())])))],
                names=["doc_id", "best", "n_words", "score", "passages"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id bigint, best double, n_words bigint, score double, "
                 "passages array<struct<first_word:int,last_word:int,score:double>>")


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, held_out, score, predicted and toxic passages (in words) of every row.

    Only the text decides. An empty or missing text has no passages and gets the model's
    lowest score. Repeated rows are scored each; an empty table gives no rows.
    """
    return _measured(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
