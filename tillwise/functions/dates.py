"""Date arithmetic and parsing. All results are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Regex for each supported date pattern token.
_DATE_TOKEN_REGEXES = {
    "yyyy": r"(?!0000)\d{4}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}


def start_of_day(day: date) -> Column:
    """Return the start of `day` in shop local time as a literal that allows predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def shift_months(day: date, months: int) -> date:
    """Shift `day` by `months` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def as_date(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def month_start(timestamp_col: str) -> Column:
    return F.trunc(as_date(timestamp_col), "month")


def month_label(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def week_end(timestamp_col: str) -> Column:
    """Return the Sunday that ends the Monday-to-Sunday week."""
    return F.date_add(as_date(timestamp_col), 6 - F.weekday(as_date(timestamp_col)))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return elapsed seconds in shop local time; `timestamp_diff` would apply daylight saving."""
    return (end - start).cast("long")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods elapsed, so 23:00 to 01:00 is 0."""
    return F.call_function("div", elapsed_seconds(start, end), F.lit(SECONDS_PER_DAY))


def parse_date(text: Column, pattern: str) -> Column:
    """Parse `text` with a Spark date pattern, returning null for other formats or invalid dates.

    Each failed parse incurs a Java exception, so values are prefiltered by regex where possible.
    """
    parsed = F.try_to_date(text, pattern)
    regex = _date_pattern_to_regex(pattern)
    return F.when(text.rlike(regex), parsed) if regex else parsed


def parse_date_with_fallbacks(text: Column, patterns: Sequence[str]) -> Column:
    """Parse `text` with the first pattern that yields a valid date."""
    return F.coalesce(*(parse_date(text, pattern) for pattern in patterns))


def _date_pattern_to_regex(pattern: str) -> str | None:
    tokens = [match.group() for match in re.finditer(r"(.)\1*", pattern)]
    if any(
        token not in _DATE_TOKEN_REGEXES and token.strip(" ,./-") for token in tokens
    ):
        return None
    return (
        r"\A"
        + "".join(_DATE_TOKEN_REGEXES.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
