"""Ratios with the three divide-by-zero policies the dashboard uses.

Row-level views give NULL, headline cards give 0, and every ratio is returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as double; NULL when den is NULL or 0 (or num is NULL).

    Both sides become doubles first: dividing wide decimals would keep only six
    fractional digits.
    """
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        F.try_divide(num.cast("double"), den.cast("double")))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as double; 0 when den is 0 or NULL."""
    return F.coalesce(ratio_or_null(num, den), F.lit(0.0))


def utilization(op: Column, down: Column) -> Column:
    """op / (op + down); NULL if either is NULL or the sum is 0."""
    return ratio_or_null(op, op + down)
