"""Text that repeats anywhere in the corpus, found byte by byte through suffix arrays.

A string of 200 bytes contains one gram whose hash is smallest: its anchor. Equal strings
have equal anchors, so repeats can only lie among places with the same anchor. Each stretch
of a text whose 200-byte windows share an anchor is a segment. Segments that are equal as a
whole repeat in full and are only counted. Where one anchor has different segments, these
are sent to a common task, which builds one suffix array over them and reads the repeats
off neighbouring suffixes.

The suffix array is built by two-stage sorting: only suffixes smaller than their successors
are sorted directly; a scan over the buckets of first bytes puts the others in order.
An anchor with a crowd of different segments is never gathered: their windows are counted
by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.common import mix, powers, store, text_groups
from strata.session import shuffle_partitions

LENGTH = 200
GRAM = 24
CROWD = 20_000             # different segments from which an anchor's windows are counted by hash
BLOCK = 1 << 21            # window starts handled at a time; a longer text goes in several blocks
GROUP_BYTES = 2 << 20      # segments sorted in one suffix array, whole anchors only

_P = np.uint64(0x9E3779B97F4A7C15)
_P_INVERSE = np.uint64(pow(int(_P), -1, 2**64))
_CODES = np.random.default_rng(99).integers(0, 2**64, 256, np.uint64, endpoint=False)
_LOW = np.uint64(0xFFFFFFFF)


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers(_P, len(data)), out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the strings data[start:end], from the sums over ``data``."""
    return mix((sums[ends] - sums[starts]) * powers(_P_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def segments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, first window, number of windows, anchor hash and content hash of all segments.

    ``data`` holds several texts end to end; windows do not cross from one to the next.
    """
    width = length - GRAM + 1
    for begin in range(0, max(len(data) - length + 1, 0), BLOCK):
        block = data[begin:begin + BLOCK + length - 1]
        sums, n = _sums(block), len(block) - length + 1
        grams = np.arange(len(block) - GRAM + 1)
        # The place breaks ties, so that the smallest entry names the leftmost anchor.
        smallest = (_hashes(sums, grams, grams + GRAM) & ~_LOW) | grams.astype(np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            covered += step
        anchor = (smallest[:n] & _LOW).astype(np.int64)
        text = np.searchsorted(offsets, np.arange(begin, begin + n), "right") - 1 if len(offsets) > 2 else np.zeros(n, np.int64)
        fits = np.arange(begin, begin + n) + length <= offsets[text + 1]
        new = np.ones(n, bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (fits[1:] != fits[:-1])
        first = np.flatnonzero(new)
        count = np.diff(first, append=n)
        first, count = first[fits[first]], count[fits[first]]
        at = anchor[first]
        yield (text[first], first + begin - offsets[text[first]], count, _hashes(sums, at, at + GRAM),
               _hashes(sums, first, first + count + length - 1) + (at - first).astype(np.uint64))


def suffix_order(data: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` suffixes in sorted order, each read up to the end of its segment.

    ``data`` holds segments of byte values from 1 on, each closed by a 0, ``ends`` the place
    of that 0 for every byte. ``wanted`` marks suffixes; some of their successors are sorted
    along, as their order decides that of the suffixes before them.
    """
    n = len(data)
    # A suffix is smaller than its successor if the next different byte is larger.
    step = np.zeros(n, np.int8)
    step[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1].astype(np.int16))
    step[data == 0] = 1
    changes = np.flatnonzero(step)
    smaller = step[changes[np.searchsorted(changes, np.arange(n))]] > 0
    # The next smaller suffix closes the chain that a larger one needs.
    closes = np.flatnonzero(smaller)
    needed = wanted.copy()
    last = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
    chain = np.zeros(n + 1, np.int64)
    np.add.at(chain, last, 1)
    np.add.at(chain, closes[np.searchsorted(closes, last)] + 1, -1)
    needed |= np.cumsum(chain[:-1]) > 0

    padded = np.append(data.astype(np.uint64), np.zeros(8, np.uint64))
    eight = np.zeros(n, np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | np.minimum(padded[i:n + i], np.uint64(255))
    direct = _sort_directly(data, eight, ends, np.flatnonzero(needed & smaller))

    # Bucket scan: a larger suffix stands behind its successor, in the order of the successors.
    pending: list[list[np.ndarray]] = [[] for _ in range(257)]
    done = []
    direct_from = np.searchsorted(data[direct], np.arange(258))
    induced = needed & ~smaller

    def scan(part: np.ndarray, byte: int) -> np.ndarray:
        """Put the larger suffixes before ``part`` into their buckets; return those of this bucket."""
        before = part[part > 0] - 1
        before = before[induced[before]]
        first = data[before]
        order = np.argsort(first, kind="stable")
        values, starts = np.unique(first[order], return_index=True)
        own = before[:0]
        for value, group in zip(values, np.split(before[order], starts[1:])):
            if value == byte:
                own = group
            else:
                pending[value].append(group)
        return own

    for byte in range(257):
        part = np.concatenate(pending[byte]) if pending[byte] else direct[:0]
        while len(part):
            done.append(part)
            part = scan(part, byte)
        part = direct[direct_from[byte]:direct_from[byte + 1]]
        if len(part):
            done.append(part)
            scan(part, byte)
    order = np.concatenate(done) if done else direct
    return order[wanted[order]]


def _sort_directly(data: np.ndarray, eight: np.ndarray, ends: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Sort suffixes eight bytes at a time, going on only with those still equal."""
    found = found[np.argsort(eight[found], kind="stable")]
    keys = eight[found]
    open_, depth = np.arange(len(found)), 8
    group = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
    while len(open_):
        # Places whose neighbour is in the same group and has bytes left.
        same = np.zeros(len(open_), bool)
        equal = (np.diff(group) == 0)
        same[1:] |= equal
        same[:-1] |= equal
        open_, group = open_[same], group[same]
        if not len(open_):
            break
        suffix = found[open_]
        left = ends[suffix] - suffix - depth
        key = np.where(left > 0, eight[np.minimum(suffix + depth, len(data) - 1)], np.uint64(0))
        order = np.lexsort((key, group))
        found[open_] = suffix[order]
        key, left = key[order], left[order]
        changed = (np.diff(group, prepend=group[:1]) != 0) | (np.diff(key, prepend=key[:1]) != 0)
        group = np.cumsum(changed)
        keep = left > 0
        open_, group, depth = open_[keep], group[keep], depth + 8
    return found


def repeated_windows(parts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Per segment, which of its windows also stand elsewhere among the segments."""
    sizes = np.array([len(p) for p in parts])
    stops = np.cumsum(sizes + 1) - 1
    data = np.zeros(int(stops[-1]) + 1, np.uint16)
    inside = np.ones(len(data), bool)
    inside[stops] = False
    data[inside] = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint16) + 1
    ends = np.repeat(stops, sizes + 1)
    wanted = ends - np.arange(len(data)) >= length
    order = suffix_order(data, ends, wanted)
    # Common prefixes of neighbours, eight bytes at a time, as far as they matter.
    raw = np.append(np.where(inside, data - 1, 0).astype(np.uint8), np.zeros(8, np.uint8))
    eight = np.lib.stride_tricks.sliding_window_view(raw, 8)[:len(data)].copy().view(np.uint64).ravel()
    a, b = order[:-1], order[1:]
    for depth in [*range(0, length - 7, 8), length - 8]:
        equal = eight[a + depth] == eight[b + depth]
        a, b = a[equal], b[equal]
    repeated = np.zeros(len(data), bool)
    repeated[a] = repeated[b] = True
    starts = stops - sizes
    return [repeated[s:s + n - length + 1] for s, n in zip(starts, sizes)]


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(x).astype(np.uint64).view(np.int64))


def _cut_segments(batches):
    for batch in batches:
        keys = batch.column("key")
        for first, _, data, offsets in text_groups(batch, "text"):
            for text, start, count, anchor, content in segments(data, offsets):
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(text + first)), _signed(anchor), _signed(content), pa.array((start << 8) | count)],
                    names=["key", "anchor", "content", "place"])


def _read_segments(batches):
    """The bytes of the asked segments; of crowded anchors, the hash of each window instead."""
    for batch in batches:
        for i, text in enumerate(batch.column("text").cast(pa.binary())):
            text, out = text.as_py(), []
            for ask in batch.column("asks")[i].as_py():
                start, count = ask["place"] >> 8, ask["place"] & 255
                part = text[start:start + count + LENGTH - 1]
                row = {"anchor": ask["anchor"], "key": batch.column("key")[i].as_py(), "place": ask["place"],
                       "several": ask["several"], "part": part, "windows": None}
                if ask["crowded"]:
                    at = np.arange(count)
                    row |= {"part": None, "windows": _hashes(_sums(np.frombuffer(part, np.uint8)), at, at + LENGTH).view(np.int64)}
                out.append(row)
            yield pa.RecordBatch.from_pylist(out, _SEGMENT)


_SEGMENT = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("place", pa.int64()), ("several", pa.bool_()),
                      ("part", pa.binary()), ("windows", pa.list_(pa.int64()))])
_SEGMENT_DDL = "anchor bigint, key bigint, place bigint, several boolean, part binary, windows array<bigint>"
_PLACE = pa.schema([("key", pa.int64()), ("place", pa.int64())])


def _sort_segments(batches):
    """Suffix arrays over the segments of whole anchors, which arrive sorted by anchor."""
    def found(rows):
        out = []
        for row, marks in zip(rows, repeated_windows([r["part"] for r in rows])):
            if not row["several"]:
                start = row["place"] >> 8
                out += [{"key": row["key"], "place": int((start + a) << 8 | n)} for a, n in zip(*_runs(marks))]
        return pa.RecordBatch.from_pylist(out, _PLACE)

    held, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= GROUP_BYTES and row["anchor"] != held[-1]["anchor"]:
                yield found(held)
                held, size = [], 0
            held.append(row)
            size += len(row["part"])
    if held:
        yield found(held)


def _remove(batches):
    for batch in batches:
        out = []
        for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(),
                                        batch.column("places").to_pylist()):
            text = text or b""
            kept, spans, removed, done = [], 0, 0, 0
            end = -1
            for place in sorted(places or ()):
                start, stop = place >> 8, (place >> 8) + (place & 255) + LENGTH - 1
                if start > end:
                    kept.append(text[done:start])
                    spans += 1
                    removed += stop - start
                else:
                    removed += max(0, stop - end)
                end = done = max(end, stop)
            kept.append(text[done:])
            kept = b"".join(kept)
            out.append((doc_id, len(text), removed, spans, sha256(kept).hexdigest(), kept))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, (
            *[pa.int64()] * 4, pa.string(), pa.binary()))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes of every row.

    Every byte goes that lies in a string of 200 bytes which also starts anywhere else, in the
    same text or another. Texts are taken as UTF-8 (``kept`` may end inside a character); a
    missing one is empty. Repeated rows repeat each other and go in full. An empty table gives
    no rows; other columns are not read.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    cut = texts.where(F.octet_length("text") >= LENGTH).mapInArrow(
        _cut_segments, "key bigint, anchor bigint, content bigint, place bigint")
    # One row per different segment, with one place where it stands.
    different = store(cut.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.first("key").alias("key"),
                                                           F.first("place").alias("place")))
    full = store(different.where("n > 1").select("anchor", "content"))
    whole = cut.join(full, ["anchor", "content"], "left_semi").select("key", "place")

    mixed = store(different.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"))
    asks = store(different.join(mixed, "anchor").groupBy("key").agg(F.collect_list(F.struct(
        "anchor", "place", (F.col("n") > 1).alias("several"), (F.col("kinds") > CROWD).alias("crowded"))).alias("asks")))
    read = store(texts.join(asks, "key").select("key", "text", "asks").mapInArrow(
        _read_segments, _SEGMENT_DDL))
    partial = (read.where("part IS NOT NULL").repartition(shuffle_partitions(docs.sparkSession), "anchor")
               .sortWithinPartitions("anchor").mapInArrow(_sort_segments, "key bigint, place bigint"))
    windows = read.where("part IS NULL").select("anchor", "key", "several", "place", F.posexplode("windows").alias("i", "window"))
    again = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1")
    crowded = windows.where("NOT several").join(again, ["anchor", "window"], "left_semi").select(
        "key", F.expr("shiftleft(shiftright(place, 8) + i, 8) + 1").alias("place"))

    places = store(whole.union(partial).union(crowded).groupBy("key").agg(F.collect_set("place").alias("places")))
    return texts.join(places, "key", "left").select("doc_id", "text", "places").mapInArrow(
        _remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
