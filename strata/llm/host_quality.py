"""Quality rules judged per document and per host.

Every document is measured over its whole text. Rule failures are counted per host, each
host's failure rate is shrunk towards the rate of all hosts with a beta prior fitted to
them, and a host whose rate is surely too high takes its documents with it.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.common import broadcast_if_small, settle

# A rule's name and the SQL condition, over the signals below, under which a document fails it.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
# Further rules that count against a document's host, not against the document itself.
HOST_RULES = {
    "symbol_heavy": "10 * n_symbols > word_chars",
    "repeated_lines": "20 * n_dup_lines > n_words",
    "split_letters": "word_chars < 2 * n_words",
}
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = "doc_id bigint, host string, " + ", ".join(f"{s} bigint" for s in SIGNALS)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    n = len(words)
    if n < 4:
        return 0
    ids = np.fromiter(map({}.setdefault, words, count()), np.int64, n)
    windows = ids[:-2] * n + ids[1:-1]
    if n >= 1 << 20:  # else three numbers below n fit into 64 bits
        windows = np.unique(windows, return_inverse=True)[1]
    windows = windows * n + ids[2:]
    order = np.argsort(windows, kind="stable")
    equal = np.diff(windows[order]) == 0
    repeated = np.zeros(n, bool)
    repeated[order[:-1][equal]] = repeated[order[1:][equal]] = True
    repeated[1:] |= repeated[:-1].copy()  # every window covers its first word and the next two
    covered = repeated.copy()
    covered[1:] |= repeated[:-1]
    return int(covered.sum())


def text_signals(text: str | None) -> tuple[int, ...]:
    """The signals of one text, in the order of ``SIGNALS``."""
    if not text:
        return (0,) * len(SIGNALS)
    raw = text.encode()
    words = raw.split()  # bytes split at ASCII white space only
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (len(words), len(text) - sum(map(raw.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))),
            sum(map(raw.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))),
            len(lines) - len(set(lines)), repeated_words(words))


def _measure(batches):
    for batch in batches:
        found = [text_signals(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"),
             *(pa.array(column, pa.int64()) for column in (zip(*found) if found else [[]] * len(SIGNALS)))],
            names=["doc_id", "host", *SIGNALS])


def document_signals(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the signals of every document; a missing text counts as empty."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col(host).cast("string").alias("host"),
                       F.col("text").cast("string")).mapInArrow(_measure, _SCHEMA)


def host_rates(judged: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Failure rates of each host: per rule, the shrunken rate and its standard deviation.

    The beta prior has the mean of all documents and the spread that the hosts' own rates
    show beyond chance; hosts with few documents stay close to it.
    """
    hosts = settle(judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), *(F.sum(F.col(r).cast("bigint")).alias(r) for r in rules)))
    sums = hosts.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"), F.count("*").alias("hosts"),
                     *(F.sum(r).alias(r) for r in rules),
                     *(F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"{r}_squares") for r in rules)).first()
    columns = []
    for rule in rules:
        n, k = float(sums["n"] or 1), float(sums["hosts"])
        mean = min(max((sums[rule] or 0) / n, 0.5 / n), 1 - 0.5 / n)
        chance = mean * (1 - mean)
        # Method of moments: what the squared deviations between hosts exceed sampling noise by.
        between = ((sums[f"{rule}_squares"] or 0) - n * mean * mean - (k - 1) * chance) / max(
            n - float(sums["nn"] or 0) / n, 1.0)
        strength = min(max(chance / between - 1, 1.0), 1e4) if between > 0 else 1e4
        rate = (F.col(rule) + F.lit(strength * mean)) / (F.col("n") + F.lit(strength))
        columns += [rate.alias(f"{rule}_rate"),
                    F.sqrt(rate * (1 - rate) / (F.col("n") + F.lit(strength + 1))).alias(f"{rule}_sd")]
    return hosts.select("host", F.col("n").alias("host_docs"), *columns)


def host_quality(docs: DataFrame, host: str = "source", rules: dict[str, str] | None = None,
                 host_rules: dict[str, str] | None = None, max_rate: float = 0.5, sureness: float = 3.0) -> DataFrame:
    """Signals and verdict of every document.

    ``base_failed``: the document itself fails one of ``rules``. ``host_failed``: for one of
    these or of ``host_rules``, the host's shrunken failure rate lies over ``max_rate`` by
    ``sureness`` standard deviations. ``kept``: neither. Documents without a host are judged alone. Repeated rows
    count as often as they stand there; an empty table gives no rows; other columns of
    ``docs`` are not read.
    """
    rules = RULES if rules is None else rules
    all_rules = rules | (HOST_RULES if host_rules is None else host_rules)
    judged = settle(document_signals(docs, host).withColumns({r: F.expr(c) for r, c in all_rules.items()}))
    failed = F.lit(False)
    for rule in all_rules:
        failed = failed | (F.col(f"{rule}_rate") - sureness * F.col(f"{rule}_sd") > max_rate)
    hosts = settle(host_rates(judged, all_rules).withColumn("host_failed", failed))
    base = F.greatest(*(F.col(r) for r in rules), F.lit(False), F.lit(False))
    bad = F.coalesce(F.col("host_failed"), F.lit(False))
    return judged.join(broadcast_if_small(hosts), "host", "left").select(
        "doc_id", *SIGNALS, base.alias("base_failed"), (~base & ~bad).alias("kept"), "host",
        bad.alias("host_failed"), *(f"{r}_rate" for r in all_rules))
