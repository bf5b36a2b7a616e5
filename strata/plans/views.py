"""Publishing the dashboard's semantic views.

The five views are temporary views of the session over the warehouse DataFrames.
Replacing a view swaps its definition in one step, so a reader sees the old or the new
definition, never a mix. Obsolete dashboard views are dropped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.operators import kpi, marts

VIEW_NAMES = ("vw_dashboard_production_monthly", "vw_dashboard_equipment_monthly", "vw_dashboard_financial_monthly",
              "vw_dashboard_kpi_monthly", "vw_equipment_daily")


def drop_obsolete_views(spark: SparkSession) -> None:
    for t in spark.catalog.listTables():
        if t.isTemporary and "tableau" in t.name.lower():
            spark.catalog.dropTempView(t.name)


def publish_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    drop_obsolete_views(spark)
    equipment = marts.mart_equipment(tables)
    views = {
        "vw_dashboard_production_monthly": marts.mart_production(tables),
        "vw_dashboard_equipment_monthly": equipment,
        "vw_dashboard_financial_monthly": marts.mart_financial(tables),
        "vw_dashboard_kpi_monthly": kpi.kpi_monthly(tables),
        "vw_equipment_daily": marts.equipment_daily(equipment),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def view_status(spark: SparkSession, served: list[str]) -> DataFrame:
    """Per served or required view: is it missing, stale, unknown, empty or current? Changes no view.

    Names are compared without regard to case. The first status that applies counts: a
    required view that is not served is missing; one named after the former dashboard tool
    is stale; one that nobody requires is unknown.
    """
    names = {n.lower(): n for n in served}
    filled = [spark.table(n).limit(1).select(F.lit(low).alias("filled")) for low, n in names.items()]
    rows = filled[0] if filled else spark.createDataFrame([], "filled string")
    for f in filled[1:]:
        rows = rows.unionByName(f)
    listed = spark.createDataFrame([(n, n in names, n in VIEW_NAMES) for n in sorted({*names, *VIEW_NAMES})],
                                   "view_name string, served boolean, required boolean")
    status = (F.when(~F.col("served"), "missing").when(F.col("view_name").contains("tableau"), "stale")
              .when(~F.col("required"), "unknown").when(F.col("filled").isNull(), "empty").otherwise("current"))
    return listed.join(rows, F.col("view_name") == F.col("filled"), "left").select("view_name", status.alias("status"))


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    frames = [spark.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
