"""Unicode-aware text cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for missing values in external exports.
NULL_TOKENS = ("", "n/a", "N/A", "NA", "NULL", "null", "None", "NaN", "nan")

# The characters with Unicode's White_Space property.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"
_TITLE_CASE_TOKEN_PATTERN = r"\p{L}+|\P{L}+"


def null_if_missing(value: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of `null_tokens` with null."""
    return F.when(~value.isin(*null_tokens), value) if null_tokens else value


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` leaves tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def normalize_key(text: Column | str) -> Column:
    """Strip and lowercase text for comparisons that ignore case and surrounding whitespace."""
    return F.lower(strip(text))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters, so `o'NEIL-smith` becomes `O'Neil-Smith`."""
    tokens = F.regexp_extract_all(text, F.lit(_TITLE_CASE_TOKEN_PATTERN), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")
