"""How the tokens of two tokenizers line up, over a whole corpus.

Both tokenizers encode the whole text. Where a token of each begins with a space at the same
byte, the tokens before it end together, so there the text is split into windows of token
ids, each verified to spell the same bytes on both sides. A window's alignment depends on
its ids alone, so it is worked out once and remembered under them; texts mostly consist of
windows seen before. Each document keeps its aligned id pairs with their counts; the counts
over all documents then tell how usual each pair is.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.common import BROADCAST_ROWS, settle, store
from strata.llm.token_counts import byte_level

GROUP_BYTES = 1 << 20
# Links that a task's memory of windows may hold before it starts anew.
_REMEMBERED = 1_500_000


class _Vocabulary:
    """A tokenizer's ids as bytes: each token's text, its length, and whether it begins with a space."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: dict[int, bytes]):
        self.encode, self.size = encode, max(tokens) + 1
        self.tokens = [tokens.get(i, b"") for i in range(self.size)]
        self.lengths = np.array([len(t) for t in self.tokens])
        self.spaced = np.array([t[:1] == b" " for t in self.tokens])

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def byte_vocabulary(path: str) -> _Vocabulary:
    """A byte-level BPE file of the tokenizers library; it sees the text behind one space."""
    found = byte_level(path, plain=True)
    if found is None:
        raise ValueError(f"{path} is no byte-level tokenizer, so its tokens have no bytes of their own")
    encode, tokens = found
    return _Vocabulary(lambda texts: encode([" " + t for t in texts]), tokens)


@cache
def piece_vocabulary(path: str) -> _Vocabulary:
    """A sentencepiece model, which puts the space before the text itself."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = {i: bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())}
    return _Vocabulary(lambda texts: model.encode(texts, num_threads=1), tokens)


class _Windows(dict):
    """(a ids, b ids) of a window, as bytes, to its number in the lists below.

    ``texts`` holds its groups of ids, ``sizes`` its tokens on both sides, its groups, and
    whether both sides spell the same; its id pairs lie between two ``ends`` in ``links``.
    """

    def __init__(self, a: _Vocabulary, b: _Vocabulary):
        super().__init__()
        self.a, self.b = a, b
        # Every id in decimal with what may follow it: more of its side, the other side, the next group.
        self.written = [f"{i}{mark}".encode() for i in range(max(a.size, b.size)) for mark in ",|;"]
        self.written_lengths = np.array([len(w) for w in self.written])
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.texts, self.sizes, self.links, self.ends = [], array("q"), array("q"), array("q", [0])

    def learn(self, keys: list[tuple[bytes, bytes]]) -> None:
        """Align new windows, all at once: they stand end to end like one text."""
        a, b = (np.frombuffer(b"".join(side), np.int32).astype(np.int64) for side in zip(*keys))
        n_a, n_b = (np.array([len(k[side]) // 4 for k in keys]) for side in (0, 1))
        a_end, b_end = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        closes = a_end[np.cumsum(n_a) - 1]
        every = np.sort(np.concatenate([a_end, b_end]), kind="stable")  # merges the two
        twice = every[1:] == every[:-1]
        every, shared = every[np.append(True, ~twice)], every[1:][twice]
        # Two tokens overlap in the bytes up to each end of either.
        links = a[np.searchsorted(a_end, every)] * self.b.size + b[np.searchsorted(b_end, every)]
        # Within a group, a's ids are written before b's.
        a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 3 * a + (shared[a_group] == a_end)
        codes[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = 3 * b + 2 * (shared[b_group] == b_end)
        text = b"".join(map(self.written.__getitem__, codes.tolist()))
        cuts = np.cumsum(self.written_lengths[codes])[np.cumsum(n_a + n_b) - 1].tolist()
        left, right, bounds = self.a.spell(a), self.b.spell(b), [0, *closes.tolist()]
        same = np.ones(len(keys), np.int64) if left == right else np.array(
            [left[i:j] == right[i:j] for i, j in zip(bounds, bounds[1:])], np.int64)
        n_groups = np.diff(np.searchsorted(shared, closes, "right"), prepend=0)
        self.update(zip(keys, range(len(self.texts), len(self.texts) + len(keys))))
        self.texts.extend(text[i:j] for i, j in zip([0, *cuts], cuts))
        self.sizes.frombytes(np.stack([n_a, n_b, n_groups, same], 1).astype(np.int64).tobytes())
        self.ends.frombytes((len(self.links) + np.searchsorted(every, closes, "right")).astype(np.int64).tobytes())
        self.links.frombytes(links.tobytes())


def _window_keys(a: np.ndarray, b: np.ndarray, seen: _Windows) -> tuple[list[tuple[bytes, bytes]], np.ndarray]:
    """The windows of texts that stand end to end, and the byte at which each begins."""
    a_at, b_at = np.flatnonzero(seen.a.spaced[a]), np.flatnonzero(seen.b.spaced[b])
    a_begin, b_begin = ((np.cumsum(v.lengths[x]) - v.lengths[x])[at] for v, x, at in ((seen.a, a, a_at), (seen.b, b, b_at)))
    j = np.searchsorted(b_begin, a_begin)
    both = np.append(b_begin, -1)[j] == a_begin
    begin, i, j = a_begin[both], (4 * a_at[both]).tolist(), (4 * b_at[j[both]]).tolist()
    a, b = a.astype(np.int32).tobytes(), b.astype(np.int32).tobytes()
    return [(a[p:q], b[r:s]) for p, q, r, s in zip(i, [*i[1:], len(a)], j, [*j[1:], len(b)])], begin


def _aligned(doc_ids: pa.Array, texts: list[str], seen: _Windows) -> pa.RecordBatch:
    """One row per text; all texts' windows are looked up together."""
    if len(seen.links) > _REMEMBERED:
        seen.forget()
    sides = []
    for v in (seen.a, seen.b):
        ids = v.encode(texts)
        n = np.array([len(x) for x in ids])
        ids = np.concatenate([np.array(x, np.int64) for x in ids])
        owner = np.repeat(np.arange(len(texts)), n)
        sides.append((ids, owner, np.bincount(owner, v.lengths[ids], len(texts))))
    sizes = np.array([len(t.encode()) + 1 if t else 0 for t in texts])
    whole = (sizes > 0) & (sides[0][2] == sizes) & (sides[1][2] == sizes)
    keys, begin = _window_keys(*(ids[whole[owner]] for ids, owner, _ in sides), seen)
    if new := [k for k in dict.fromkeys(keys) if k not in seen]:
        seen.learn(new)
    window = np.fromiter(map(seen.__getitem__, keys), np.int64, len(keys))
    doc = np.searchsorted(np.cumsum(sizes * whole), begin, "right")
    counts = np.array(seen.sizes).reshape(-1, 4)[window]
    # Texts with a window that doesn't spell the same on both sides have no tokens.
    whole[doc[counts[:, 3] == 0]] = False
    kept = whole[doc]
    window, doc, counts = window[kept], doc[kept], counts[kept]
    first = np.searchsorted(doc, np.arange(len(texts) + 1)).tolist()
    written = list(map(seen.texts.__getitem__, window.tolist()))
    hashes = [hashlib.sha256(b"".join(written[i:j])[:-1]).hexdigest() if j > i else "" for i, j in zip(first, first[1:])]
    ends = np.array(seen.ends)
    n = ends[window + 1] - ends[window]
    at = np.arange(n.sum()) + np.repeat(ends[window] - np.cumsum(n) + n, n)
    # A link's document stands above its pair, so that one sort counts each document's pairs.
    width = seen.a.size * seen.b.size
    found, times = np.unique(np.array(seen.links)[at] + width * np.repeat(doc, n), return_counts=True)
    sums = [np.bincount(doc, x, len(texts)).astype(np.int64) for x in (*counts.T[:3], n)]
    offsets = pa.array(np.searchsorted(found, width * np.arange(len(texts) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (found % width, times)]
    return pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, sums), pa.array(hashes, pa.string()), *lists], names=[
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Per row: doc_id, n_a, n_b, n_groups, n_links, groups_sha256, and its id pairs with their counts.

    A pair is ``a * (size of the second vocabulary) + b``. Texts that are missing, empty, or
    that the second tokenizer does not give back byte for byte have no tokens: zeros, an
    empty hash and no pairs. Repeated rows are aligned each; an empty table gives no rows.
    """
    def run(batches):
        seen = _Windows(byte_vocabulary(byte_tokenizer), piece_vocabulary(piece_tokenizer))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            first = held = 0
            for last, text in enumerate(texts, 1):
                held += len(text)
                if held >= GROUP_BYTES or last == len(texts):
                    yield _aligned(batch.column("doc_id")[first:last], texts[first:last], seen)
                    first, held = last, 0

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
             "pairs array<bigint>, times array<bigint>")


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """Every aligned id pair with its links in the whole corpus, and whether it is its b id's most frequent one."""
    pairs = settle(aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x"))
                   .groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("n")))
    token = F.col("pair") % size_b
    most = pairs.groupBy(token.alias("b")).agg(F.max("n").alias("most"))
    return pairs.join(most, token == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def token_alignment(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, common_pairs: int = BROADCAST_ROWS) -> DataFrame:
    """``align_documents`` with each document's links held against the whole corpus.

    ``n_best`` counts the links whose pair is the most frequent of its b id (ties included),
    ``count_sum`` adds up the corpus-wide counts of all links' pairs. The ``common_pairs``
    most frequent pairs are copied to every executor; rarer ones are joined by shuffle.
    """
    aligned = store(align_documents(docs, byte_tokenizer, piece_tokenizer).withColumn("row", F.monotonically_increasing_id()))
    counts = settle(pair_counts(aligned, piece_vocabulary(piece_tokenizer).size))
    rarer = counts.select("n").orderBy(F.desc("n")).offset(common_pairs).limit(1).collect()
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.pairs", "x.times")
    usual = F.broadcast(counts.where(F.col("n") > rarer[0]["n"]) if rarer else counts)
    rated = links.join(usual, F.col("pairs") == F.col("pair"), "left" if rarer else "inner")
    if rarer:
        rest = rated.where("pair IS NULL").select("row", "pairs", "times").join(
            counts.where(F.col("n") <= rarer[0]["n"]), F.col("pairs") == F.col("pair"))
        rated = rated.where("pair IS NOT NULL").unionByName(rest)
    sums = rated.groupBy(F.col("row").alias("_row")).agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_best", "count_sum")]
    return aligned.drop("pairs", "times").join(sums, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256")
