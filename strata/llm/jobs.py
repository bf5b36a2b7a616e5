"""Ready-to-run corpus jobs: each takes a session and a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn,
role, text) as ``<name>.parquet``. Every job covers its whole table and returns one row per document, page or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm import (chat_format, decontamination, host_quality, line_dedup, personal_data, ranked_search, repeated_text,
                        shingle_join, source_mixing, token_counts, tokenizer_alignment, toxicity, url_rules)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality signals of every document, and whether it and its source are good enough to keep."""
    return host_quality.host_quality(_table(spark, tables_dir, "documents"))


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document; the tokenizer file defaults to one in $TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), tokenizer)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mixture of all sources with given weights."""
    return source_mixing.mix_sources(_table(spark, tables_dir, "documents"))


def group_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.similar_documents(_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(~toxicity.held_out())
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels))


def find_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold text of which benchmark items, also with some words replaced."""
    return decontamination.benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them go as common lines, and a hash of what stays."""
    cleaned = line_dedup.drop_common_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, plain and disguised, with its places."""
    return personal_data.find_personal_data(_table(spark, tables_dir, "documents"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The allow or block rule that decides on each page's URL."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"))


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 200 bytes of any text, and a hash of what stays."""
    return repeated_text.remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.ranked_search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def align_tokenizers(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return tokenizer_alignment.token_alignment(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                               os.path.join(folder, "piece_bpe_32k.model"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Every conversation of a table with one row per turn, as a training text, read back for its digest."""
    gathered = chat_format.gather_turns(conversations, "conv_id", "turn", "role", "text")
    return chat_format.chat_digest(chat_format.format_turns(chat_format.read_turns(gathered)), "conv_id")
