"""Lines that many documents repeat, found through levelled sorted runs of line hashes.

Documents come in batches. A batch's line hashes are merge-anti-joined with the runs of all
earlier batches: new hashes become a sorted run of their own, known ones are put on record
as repeats. When a level holds enough runs they are merged into one run of the next level, so
a new batch costs few joins and a growing corpus few rewrites. Runs are bucketed by hash;
no join or merge moves a stored row to another partition. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.common import broadcast_if_small, settle
from strata.session import scratch_path, shuffle_partitions

MIN_CHARS = 40
MIN_DOCS = 5
FAN_IN = 3
_NO_ID = "-9223372036854775808"
_ID = f"coalesce(cast(doc_id AS bigint), {_NO_ID})"
_VERSION = "xxhash64(text)"  # tells rows apart that share a doc_id
_LINES = r"split(coalesce(text, ''), '\n', -1)"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.expr(_ID).alias("id"), F.expr(_VERSION).alias("version"), "text")


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """id, version, line number and 128-bit key of every line that is long enough to count.

    The key ignores white space at both ends and the case of A-Z.
    """
    key = F.expr(r"""translate(btrim(line, ' \t\n\u000b\u000c\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')""")
    return (_keyed(docs).select("id", "version", F.expr(f"posexplode({_LINES})").alias("at", "line")).select("id", "version", "at", key.alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select("id", "version", "at", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2")))


class LineRuns:
    """Runs of line hashes in a shared folder, fewer than ``fan_in`` of them on a level.

    Every hash stands in one run, with the number of documents and the largest id that held
    it in the batch that brought it. Leaving the ``with`` block takes the runs out of the
    session's catalog; their files stay with the other intermediate tables.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fan_in: int = FAN_IN):
        self.spark, self.fan_in = spark, fan_in
        self.folder = folder or scratch_path(spark, "line-runs")
        self.buckets = shuffle_partitions(spark)
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []
        self.names: list[str] = []

    def __enter__(self) -> LineRuns:
        return self

    def __exit__(self, *_) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, run: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        self.names.append(name)
        run.write.bucketBy(self.buckets, "k1", "k2").sortBy("k1", "k2").option("path", f"{self.folder}/{name}").saveAsTable(name)
        return self.spark.table(name)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add the lines (see ``line_keys``) of a batch; each document comes in one batch only."""
        run = self._write(_totals(lines.groupBy("k1", "k2", "id").agg(F.lit(1).alias("n_docs")).withColumnRenamed("id", "owner")))
        if older := self.runs():
            batch, run = run, self._write(reduce(_unknown, older, run))
            self.repeats.append(_unknown(batch, run))
        self.levels[0].append(run)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fan_in:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(_totals(reduce(DataFrame.unionAll, self.levels[level]))))
                self.levels[level] = []

    def common(self, min_docs: int) -> DataFrame:
        """k1, k2 and owner of the lines that at least ``min_docs`` documents hold, over all batches."""
        found = self.runs()
        if self.repeats:
            again = settle(_totals(reduce(DataFrame.unionAll, self.repeats))).select(
                "k1", "k2", F.col("n_docs").alias("more"), F.col("owner").alias("other"))
            found = [run.join(again.hint("merge"), ["k1", "k2"], "left").select(
                "k1", "k2", (F.col("n_docs") + F.coalesce("more", F.lit(0))).alias("n_docs"),
                F.greatest("owner", "other").alias("owner")) for run in found]
        return reduce(DataFrame.unionAll, found).where(F.col("n_docs") >= min_docs).select("k1", "k2", "owner")


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("k1", "k2").agg(F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner"))


def _unknown(batch: DataFrame, run: DataFrame) -> DataFrame:
    """The hashes of ``batch`` that ``run`` does not hold."""
    return batch.join(run.hint("merge"), ["k1", "k2"], "left_anti")


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = 4) -> DataFrame:
    """doc_id, n_lines, n_dropped and the text without the lines that many documents repeat.

    Lines whose key has ``min_chars`` code points and stands in ``min_docs`` documents stay
    only in the largest doc_id that holds them. The other lines stay as they are. A missing or
    empty text is one empty line. Rows without a doc_id count as one document below all
    others; rows that share a doc_id count as one document and are cleaned each. An empty
    table gives no rows. Only ``text`` changes; all other columns of ``docs`` are returned,
    followed by ``_n_lines`` and ``_n_dropped``.
    """
    lines = settle(line_keys(docs, min_chars))
    with LineRuns(docs.sparkSession) as runs:
        for batch in range(batches):
            runs.add(lines.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch))
        common = settle(runs.common(min_docs))
    gone = lines.join(broadcast_if_small(common), ["k1", "k2"]).where("id <> owner")
    dropped = settle(gone.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(
        F.array_sort(F.collect_set("at")).alias("_at")))
    # Between two dropped lines stands a slice of kept ones.
    kept = F.expr("""flatten(transform(concat(array(-1), _at), (d, i) ->
        slice(_lines, d + 2, get(concat(_at, array(size(_lines))), i) - d - 1)))""")
    joined = docs.join(broadcast_if_small(dropped, size="4 + size(_at)"), F.expr(f"{_ID} = _id AND {_VERSION} = _version"), "left").withColumn(
        "_lines", F.expr(_LINES))
    text = F.when(F.col("_at").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns),
                         F.size("_lines").cast("bigint").alias("_n_lines"),
                         F.coalesce(F.size("_at"), F.lit(0)).cast("bigint").alias("_n_dropped"))
