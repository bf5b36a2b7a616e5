"""A spending ledger whose closed months never change.

Every delivery is booked in its own month. Where it changes what a transaction costs, the
difference is one entry, whatever month the transaction belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from strata.functions.dates import delivery_month_index, month_index
from strata.operators.facts import TRANSACTION_TIE, transaction_candidates
from strata.operators.keyed import pick_one_per_key, tie_break
from strata.session import path_exists


def ledger_entries(cost: DataFrame) -> DataFrame:
    """One row per transaction and delivery that changes its amount; a missing cost counts as 0.

    'correction' if an earlier delivery had a loadable row of the transaction, else 'late' if
    its business month precedes the booked one, else 'current'. If rows of a transaction
    differ within a delivery, the smallest values count (NULLs last).
    """
    picked = pick_one_per_key(transaction_candidates(cost), ["transaction_id", "batch_id"], tie_break(TRANSACTION_TIE))
    w = Window.partitionBy("transaction_id").orderBy("batch_id")
    now = F.coalesce("actual_cost", F.lit(0)).cast("decimal(18,6)")
    rows = picked.withColumns({"_now": now, "_again": F.lag("batch_id").over(w).isNotNull()}).withColumn(
        "amount", (F.col("_now") - F.coalesce(F.lag("_now").over(w), F.lit(0).cast("decimal(18,6)"))).cast("decimal(19,6)"))
    booked, business = delivery_month_index(F.col("batch_id")) - 1, month_index(F.year("full_date"), F.month("full_date") - 1)
    kind = F.when(F.col("_again"), "correction").when(business < booked, "late").otherwise("current")
    return rows.filter("amount <> 0").select(
        "transaction_id", "batch_id", F.floor(booked / 12).cast("int").alias("booked_year"), (booked % 12 + 1).cast("int").alias("booked_month"),
        F.year("full_date").alias("business_year"), F.month("full_date").alias("business_month"), kind.alias("kind"), "amount")


def book(entries: DataFrame, ledger: str) -> DataFrame:
    """Append the entries of deliveries newer than the last booked one to a stored ledger, and read it.

    Booked entries are never written again.
    """
    spark = entries.sparkSession
    last = spark.read.parquet(ledger).agg(F.max("batch_id")).first()[0] if path_exists(spark, f"{ledger}/_SUCCESS") else None
    new = entries if last is None else entries.filter(F.col("batch_id") > last)
    new.write.mode("append").parquet(ledger)
    return spark.read.schema(entries.schema).parquet(ledger)
