"""strata: a star-schema warehouse and KPI engine for mining operations, built on Spark.

The library loads three raw operational extracts (production records, heavy-equipment
usage and cost transactions) into a star schema with type-1 dimensions, a type-2
equipment history and insert-once facts, then derives row-level marts, a monthly KPI
cube by region, dashboard slices and rule-based findings, audits and data-quality
checks. Every step is a DataFrame transformation that Spark plans and distributes.
"""

__all__ = ["session"]
