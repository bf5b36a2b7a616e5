"""What the corpus operators share: settled intermediate tables, size-checked broadcasts, word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.session import checkpoint_root, scratch_path

# Rows of a few numbers that a join may copy to every executor (about 10 MB).
BROADCAST_ROWS = 250_000

# Words are what stands between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def settle(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Like ``settle``, as a compressed table of its own: for many rows whose order is free."""
    path = scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, size: str | None = None) -> DataFrame:
    """Mark a settled table of narrow rows for broadcast if it has at most ``max_rows`` rows.

    For rows of varying width, ``size`` says how many numbers one holds; four count as a row.
    A larger table is left to a shuffled join, whose skewed keys adaptive execution splits.
    """
    if size and (df.agg(F.sum(F.expr(size))).first()[0] or 0) > 4 * max_rows:
        return df
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def text_groups(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``max_bytes`` of text: first row, row after the last, bytes, row offsets.

    A longer text is a run of its own. A missing text has no bytes.
    """
    texts = batch.column(column).cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
        yield first, last, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


_RANDOM = np.random.default_rng(20240501)
_BYTE_CODES = _RANDOM.integers(0, 2**64, 256, np.uint64, endpoint=False)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept between calls up to a bounded length."""
    kept = _POWERS.get(int(base))
    if kept is None or len(kept) < n:
        size = max(n, 1 << 20)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        kept = np.multiply.accumulate(factors)
        if size <= 1 << 22:
            _POWERS[int(base)] = kept
    return kept[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit moves every output bit (splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of several texts, and each text's first word.

    ``data`` holds the texts' bytes end to end; only A-Z are lower-cased.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = _LOWER[data]
    word = ~_SPACE[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    opens[inner] = word[inner]
    closes[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)
