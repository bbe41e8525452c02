"""Parsing and arithmetic for ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions.notations import STRICT_FORMATS, FormatPatterns

# Inclusive range of valid years.
FIRST_YEAR, LAST_YEAR = 1678, 2261


def parse_timestamp(text: Column, formats: FormatPatterns = STRICT_FORMATS) -> Column:
    """Parse a trimmed ISO or month-first date with an optional time; anything else is null.

    The format is detected per value, since one export can mix both. The regex validates the
    format and the cast rejects invalid dates and times, such as 30 February.
    """
    year_and_rest = F.substring_index(text, "/", -1)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_first = F.overlay(year_and_rest, F.concat(F.lit("-"), month_and_day), 5, 0)
    iso = F.when(text.contains("/"), year_first).otherwise(text)
    in_range = (year_and_rest >= str(FIRST_YEAR)) & (year_and_rest < str(LAST_YEAR + 1))
    return F.when(text.rlike(formats.date) & in_range, iso.try_cast("timestamp_ntz"))


def elapsed_days(start: str, end: str) -> Column:
    """Count 24-hour days between two columns, rounding down: 74 hours gives 3, -1 hour gives -1.

    Subtracting whole seconds is by far the cheapest method, and is sufficient unless the result
    is within a second of a whole number of days. Only then is the exact interval computed.
    """
    start, end = (f"CAST(`{name}` AS timestamp_ntz)" for name in (start, end))
    seconds = f"(to_unix_timestamp({end}) - to_unix_timestamp({start}))"
    nearest_day = f"floor({seconds} / 86400 + 0.5D)"
    return F.expr(
        f"""CASE WHEN pmod({seconds} + 1, 86400) > 2 THEN floor({seconds} / 86400)
        ELSE {nearest_day} - int({end} - {start} < make_dt_interval(int({nearest_day}))) END"""
    )


def month_number(year: str = "order_year", month: str = "order_month") -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.expr(f"int({year} * 12 + {month} - 1)")


def month_number_of(timestamp_col: str) -> Column:
    """Return the ``month_number`` of a date or timestamp column."""
    return month_number(f"year({timestamp_col})", f"month({timestamp_col})")


def period_label(month_num: Column) -> Column:
    """Format a ``month_number`` as ``YYYY-MM``."""
    first_day = F.make_date(
        F.floor(month_num / 12), F.pmod(month_num, F.lit(12)) + 1, F.lit(1)
    )
    return F.date_format(first_day, "yyyy-MM")
