"""Lenient date parsing that ignores separator style, weekdays, ordinal suffixes and times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.dates import parse_date

# Formats to try after normalizing separators to single spaces. The legacy system writes the month
# before the day, so day-first is used only when month-first fails to parse.
CANDIDATE_FORMATS = (
    "yyyy M d",
    "M d yyyy",
    "d M yyyy",
    "MMM d yyyy",
    "MMMM d yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "yyyy MMM d",
    "yyyy MMMM d",
)

# Regex replacements, applied in order, that reduce date text to its year, month and day fields.
_NORMALIZATION_RULES = (
    (r"(?i)(?:T|\s(?:at\s)?)\d\d?:\d\d.*", ""),
    (
        r"(?i)\b(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*|\b(?:of|the)\b|(?<=\d)(?:st|nd|rd|th)\b",
        " ",
    ),
    (r"(?U)[\s,./_-]+|(?<=\d)(?=[A-Za-z])|(?<=[A-Za-z])(?=\d)", " "),
    (r"\b(\d{4})(\d\d)(\d\d)\b", "$1 $2 $3"),
    (r"(?i)\bsept\b", "Sep"),
)


def normalize_date_text(text: Column) -> Column:
    for pattern, replacement in _NORMALIZATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def parse_date_candidates(normalized_text: Column) -> dict[str, Column]:
    """Parse the output of `normalize_date_text` with each candidate format, most likely first."""
    return {fmt: parse_date(normalized_text, fmt) for fmt in CANDIDATE_FORMATS}
