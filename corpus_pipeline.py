"""From raw documents to a training mixture, in stages.

Each stage takes the documents that the stage before kept and returns documents with the
same columns; the last returns them as often as the mixture takes them. ``run`` writes
every stage's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm import decontamination, line_dedup, shingle_join, source_mixing, toxicity
from strata.llm.common import store


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with a doc_id that also tells rows apart that share one or have none."""
    return docs.withColumn("doc_id", F.xxhash64("doc_id", "text"))


def _without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose doc_id after ``_by_row`` is not among ``rows``."""
    gone = rows.select(F.col("doc_id").alias("_gone_id")).distinct()
    return docs.join(gone, F.xxhash64("doc_id", "text") == F.col("_gone_id"), "left_anti")


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``ids``, with their own columns only."""
    gone = ids.select(F.col("doc_id").alias("_gone_id")).distinct()
    return docs.join(gone, F.col("doc_id").cast("bigint") == F.col("_gone_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds toxic.

    Documents with a missing or empty text are kept.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = toxicity.score_toxicity(_by_row(docs), toxicity.train(docs, labels))
    return _without_rows(docs, store(scores.where("predicted = 1").select("doc_id")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents share from all but one of them.

    Documents are kept, also those of which nothing is left but an empty text.
    """
    return line_dedup.drop_common_lines(docs).drop("_n_lines", "_n_dropped")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Rows that share a doc_id with the one kept stay with it.
    """
    groups = shingle_join.similar_documents(docs)
    return _without(docs, store(groups.where("doc_id <> component_id").select("doc_id")))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark, or a short item word for word."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without_rows(docs, store(decontamination.benchmark_overlaps(_by_row(docs), benchmark).select("doc_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return source_mixing.take_mixture(docs, source_mixing.mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
