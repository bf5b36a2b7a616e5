"""Surrogate key report: every keyed row of the warehouse with its natural key as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

NATURAL = {
    "dim_site": ("site_sk", "site_nk"), "dim_material": ("material_sk", "material_id"),
    "dim_employee": ("employee_sk", "employee_id"), "dim_shift": ("shift_sk", "shift_id"),
    "dim_project": ("project_sk", "project_id"), "dim_account": ("account_sk", "account_id"),
    "fact_production": ("production_sk", "production_id"), "fact_transaction": ("transaction_sk", "transaction_id"),
    "fact_equipment_usage": ("equipment_usage_sk", "equipment_usage_id"),
}


def surrogate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, natural_key, surrogate).

    Equipment versions are keyed by nk, start time and a number, as one run can open several
    versions of a unit at once; they are numbered in the order they were opened.
    """
    frames = [tables[t].select(F.lit(t).alias("table_name"), F.col(nk).cast("string").alias("natural_key"),
                               F.col(sk).alias("surrogate")) for t, (sk, nk) in NATURAL.items()]
    eq = tables["dim_equipment"]
    opened = Window.partitionBy("equipment_nk", "effective_from").orderBy("equipment_sk")
    frames.append(eq.select(
        F.lit("dim_equipment").alias("table_name"),
        F.concat(F.col("equipment_nk"), F.lit("#"),
                 F.date_format(F.col("effective_from"), "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("#"),
                 F.row_number().over(opened).cast("string")).alias("natural_key"),
        F.col("equipment_sk").alias("surrogate")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
