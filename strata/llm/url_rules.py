"""Allow and block rules for URLs, applied by a sort-merge range join.

Hosts are written backwards (``com.example.www``), so all subdomains of a rule's host stand
in one interval of the sorted order, right behind the rule. Rules and URLs are
range-partitioned and sorted together; one sweep over a partition keeps the rules whose
intervals are open on a stack and matches each URL's path against them.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.common import settle
from strata.session import shuffle_partitions

# host, path and verdict; a rule also holds for all subdomains and all longer paths.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
_KEY = r"concat(array_join(reverse(split(host, '\\.')), '\u0001'), '\u0001')"
_SCHEMA = "page_id bigint, host string, path string, rule string, verdict string"


class OpenRules:
    """The rules whose host intervals hold the current place of a sorted sweep."""

    def __init__(self):
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move(self, key: str) -> None:
        """Close the intervals that end before ``key``."""
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def open(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        self.stack[-1][1][path] = (rule, verdict)

    def match(self, path: str) -> tuple[str, str] | None:
        """The longest open rule whose path begins ``path``; of equal lengths, that of the longer host."""
        best = None
        for _, rules in self.stack:
            for length in {len(p) for p in rules}:
                found = rules.get(path[:length]) if length <= len(path) else None
                if found and (best is None or len(found[0]) >= len(best[0])):
                    best = found
        return best


def split_urls(pages: DataFrame) -> DataFrame:
    """page_id, host (A-Z lower-cased) and path of every URL; without ``://`` both are empty."""
    rest = F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    host = F.regexp_extract("rest", r"\A([^/?#]*)", 1)
    return (pages.select(F.col("page_id").cast("bigint"), F.coalesce(rest, F.lit("")).alias("rest"))
            .select("page_id", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
                    F.regexp_extract("rest", r"\A[^/?#]*([^?#]*)", 1).alias("path")))


def judge_urls(pages: DataFrame, rules: DataFrame | Iterable[tuple[str, str, str]] = RULES,
               default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row.

    ``rules`` are (host, path, verdict) rows. The longest rule that fits wins; a URL that none
    fits, also an empty or missing one, gets ``default`` and no rule. A rule given twice
    counts once, with its alphabetically last verdict. Repeated rows are judged each; an
    empty table gives no rows.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = settle(rules.select(F.expr(_KEY).alias("key"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("page_id"),
                                "host", "path", "verdict"))
    urls = split_urls(pages).select(F.expr(_KEY).alias("key"), F.lit(1).alias("kind"), "page_id", "host", "path",
                                    F.lit(default).alias("verdict"))
    order = ["key", "kind", "path", "page_id"]
    rows = settle(rules.union(urls).repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
                  .withColumn("part", F.spark_partition_id()))
    # Rules opened in an earlier partition: those of the first key's own host and its parents.
    first = rows.groupBy("part").agg(F.min("key").alias("first"))
    parents = first.select("part", F.expr(r"""explode(transform(sequence(1, size(split(first, '\u0001')) - 1),
        n -> concat(array_join(slice(split(first, '\u0001'), 1, n), '\u0001'), '\u0001')))""").alias("key"))
    before: dict[int, list] = {}
    for r in parents.join(rules, "key").orderBy("key").collect():  # as many as partitions times nested rules
        before.setdefault(r["part"], []).append((r["key"], r["path"], r["host"] + r["path"], r["verdict"]))

    def sweep(batches):
        open_rules = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if open_rules is None:
                    open_rules = OpenRules()
                    for rule in before.get(row["part"], []):
                        open_rules.open(*rule)
                if row["kind"] == 0:
                    open_rules.open(row["key"], row["path"], row["host"] + row["path"], row["verdict"])
                    continue
                open_rules.move(row["key"])
                rule, verdict = open_rules.match(row["path"]) or (None, row["verdict"])
                out.append((row["page_id"], row["host"], row["path"], rule, verdict))
            kinds = (pa.int64(), *[pa.string()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    return rows.mapInArrow(sweep, _SCHEMA)
