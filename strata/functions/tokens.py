"""Missing-value tokens: text that a CSV reader of the source treats as an absent value."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text values that mean "no value" in the raw extracts (the common CSV missing-value spellings).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


TOKEN_SQL_LIST = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def null_tokens_sql(name: str) -> str:
    """SQL text of ``null_tokens`` for a column name (one expression, cheap to plan)."""
    return f"CASE WHEN `{name}` IN ({TOKEN_SQL_LIST}) THEN NULL ELSE `{name}` END"


def is_token_sql(name: str) -> str:
    """SQL text: 1 when the column holds a missing-value token, else 0."""
    return f"CASE WHEN `{name}` IN ({TOKEN_SQL_LIST}) THEN 1 ELSE 0 END"


def is_token(c: Column) -> Column:
    """True when the text is exactly one of the missing-value tokens (NULL stays NULL)."""
    return c.isin(*MISSING_TOKENS)


def null_tokens(c: Column) -> Column:
    """Turn a missing-value token into NULL and keep every other text byte for byte."""
    return F.when(is_token(c), F.lit(None).cast("string")).otherwise(c)
