"""Keyed row operations shared by the dimension and fact loads.

``pick_one_per_key`` keeps one row per key by a total order, so the choice is
repeatable. It runs as a ranked window with limit 1, which Spark executes with a partial
per-partition limit before the shuffle: a key that holds a third of all rows still sends
at most one row per input partition across the network.

``assign_surrogates`` gives new rows unique integer keys above a high-water mark without
a single-partition window: rows are hash-partitioned on their natural key into a fixed
number of partitions and sorted by it, so each row's position (partition, offset) is the
same on every evaluation, including task retries after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def deal(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Hash-partition rows on their keys; a single partition is read together instead of shuffled."""
    return df.coalesce(1) if partitions == 1 else df.repartition(partitions, *keys)


def pick_one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row by ``order`` (which must be total to be repeatable)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def tie_break(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULLs last, over the given columns: the library's rule for open choices."""
    return [F.col(c).asc_nulls_last() for c in columns]


def number_rows(keyed_rows: DataFrame, key_cols: Sequence[str], sk_col: str, base: int) -> DataFrame:
    """Add ``sk_col`` above ``base`` to rows already hash-partitioned on ``key_cols``.

    The rows must be unique on ``key_cols`` and come from an explicit
    ``deal(df, n, *key_cols)`` so each partition's content is fixed; sorting by the
    key then fixes each row's offset, which makes the numbering repeatable.
    """
    ordered = keyed_rows.sortWithinPartitions(*key_cols)
    return ordered.withColumn(sk_col, F.lit(base + 1) + F.monotonically_increasing_id())


def assign_surrogates(new_rows: DataFrame, key_cols: Sequence[str], sk_col: str, base: int,
                      partitions: int) -> DataFrame:
    """Add ``sk_col`` to rows that are unique on ``key_cols``: values above ``base``.

    Values are unique and repeatable for the same input but not dense; no order is
    implied. ``partitions`` must stay fixed for the plan (it fixes each row's position).
    """
    return number_rows(deal(new_rows, partitions, *key_cols), key_cols, sk_col, base)
