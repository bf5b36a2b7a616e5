"""Date text parsing and calendar attributes.

Source dates arrive as text in several spellings. Only two are accepted once surrounding
spaces are removed: eight digits read as yyyymmdd and dddd-dd-dd read as yyyy-mm-dd.
Everything else (slashes, day-first order, a trailing newline, tokens, impossible
calendar dates such as 2024-02-30) gives NULL. ``\\z`` anchors the end of the text, so a
trailing newline never slips through as Java's ``$`` would allow.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

EIGHT_DIGITS = r"^[0-9]{8}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_flex_date_sql(name: str) -> str:
    """SQL text of ``parse_flex_date`` for a column name."""
    t = f"trim(`{name}`)"
    # SQL string literals consume one level of backslashes, so the \z anchor is doubled.
    eight, iso = EIGHT_DIGITS.replace("\\", "\\\\"), ISO_DATE.replace("\\", "\\\\")
    return (f"CASE WHEN {t} RLIKE '{eight}' THEN try_to_date({t}, 'yyyyMMdd') "
            f"WHEN {t} RLIKE '{iso}' THEN try_to_date({t}, 'yyyy-MM-dd') END")


def parse_flex_date(c: Column | str) -> Column:
    """Text → date by the two accepted spellings, else NULL.

    Given a column name, the expression is built as one SQL expression, which keeps
    plan construction cheap when it is used many times.
    """
    if isinstance(c, str):
        return F.expr(parse_flex_date_sql(c))
    t = F.trim(c)
    return (
        F.when(t.rlike(EIGHT_DIGITS), F.try_to_date(t, "yyyyMMdd"))
        .when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
    )



def date_key(d: Column) -> Column:
    """yyyymmdd as an int, computed from the date parts (no string round trip)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_attributes(d: Column) -> list[Column]:
    """Calendar columns of dim_date for a date column."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, for month arithmetic: year*12 + month."""
    return year * 12 + month


def delivery_month_index(batch_id: Column) -> Column:
    """Delivery b covers month b counted from January 2024 (1 = Jan 2024, 24 = Dec 2025)."""
    return F.lit(2024 * 12) + batch_id


def period(year: Column, month: Column) -> Column:
    """'YYYY-MM' with a zero-padded month (NULL if a part is NULL)."""
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def period_label(month_name: Column, year: Column) -> Column:
    """'March 2024' style label (NULL if a part is NULL)."""
    return F.concat(month_name, F.lit(" "), year.cast("string"))


def normalize_time_of_day(c: Column) -> Column:
    """Trimmed 'H:MM', 'HH:MM' or 'HH:MM:SS' → 'HH:mm:ss' text; other text gives NULL."""
    t = F.trim(c)
    hm = F.regexp_extract(t, r"^([0-9]{1,2}):([0-5][0-9])(:([0-5][0-9]))?\z", 0)
    hours = F.regexp_extract(t, r"^([0-9]{1,2}):", 1)
    minutes = F.regexp_extract(t, r"^[0-9]{1,2}:([0-9]{2})", 1)
    seconds = F.regexp_extract(t, r"^[0-9]{1,2}:[0-9]{2}:([0-9]{2})\z", 1)
    ok = (hm != "") & (hours.cast("int") < 24)
    return F.when(
        c.isNotNull() & ok,
        F.concat(F.lpad(hours, 2, "0"), F.lit(":"), minutes, F.lit(":"),
                 F.when(seconds == "", F.lit("00")).otherwise(seconds)),
    )
