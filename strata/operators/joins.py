"""Join helpers for dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest dimension, in rows, that a lookup copies to every executor.
BROADCAST_ROW_LIMIT = 500_000


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast after counting it; a larger one joins by shuffle.

    Sites and calendar days have no fixed bound (hashed site keys grow with spelling
    variants, dates with the years covered), so their size is checked per use. The
    count runs on the narrow projection the join needs.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim
