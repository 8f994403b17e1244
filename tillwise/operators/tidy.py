"""Row-level cleaning transformations. None of them requires a shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import parse_date_with_fallbacks
from tillwise.functions.text import (
    NULL_TOKENS,
    normalize_key,
    null_if_missing,
    strip,
    title_case,
)


def normalize_headers(
    df: DataFrame, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Trim whitespace from column names, then rename those in `mapping`."""
    stripped = [name.strip() for name in df.columns]
    return df.toDF(*((mapping or {}).get(name, name) for name in stripped))


def nullify_placeholders(
    df: DataFrame, cols: Sequence[str], null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace values that exactly match one of `null_tokens` with null."""
    return df.withColumns(
        {name: null_if_missing(F.col(name), null_tokens) for name in cols}
    )


def drop_blank_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which all of `cols` are null."""
    return df.na.drop(how="all", subset=list(cols or df.columns))


def is_denylisted(denylists: Mapping[str, Sequence[str]]) -> Column:
    """Check if any column has a denylisted value, ignoring case and padding. Nulls never match."""
    matches = (normalize_key(name).isin(*values) for name, values in denylists.items())
    return F.coalesce(reduce(or_, matches), F.lit(False))


def drop_junk_rows(df: DataFrame, denylists: Mapping[str, Sequence[str]]) -> DataFrame:
    """Drop rows with a denylisted value. `denylists` maps each column to lowercase values."""
    return df.filter(~is_denylisted(denylists))


def normalize_text(
    df: DataFrame, trim_cols: Sequence[str] = (), title_cols: Sequence[str] = ()
) -> DataFrame:
    """Trim both column sets, title-case `title_cols`, and nullify literal `nan` in `trim_cols`."""
    trimmed = {name: F.nullif(strip(name), F.lit("nan")) for name in trim_cols}
    title_cased = {name: title_case(strip(name)) for name in title_cols}
    return df.withColumns(trimmed | title_cased)


def standardize_dates(
    df: DataFrame, col: str, formats: Sequence[str], into: str | None = None
) -> DataFrame:
    """Parse mixed-format date strings using the first matching format, or null if none matches."""
    into = into or col
    return df.withColumn(into, strip(col)).withColumn(
        into, parse_date_with_fallbacks(F.col(into), formats)
    )


def filter_valid_range(
    df: DataFrame, col: str, lower: float = 1, upper: float = 5
) -> DataFrame:
    """Keep rows with `col` in [`lower`, `upper`]. Others, and nulls, are dropped, not clamped."""
    return df.filter(F.col(col).between(lower, upper))


def fill_missing(df: DataFrame, defaults: Mapping[str, str | float]) -> DataFrame:
    """Fill nulls with per-column defaults. Blank strings are left unchanged."""
    return df.na.fill(dict(defaults))


def flag_missing(
    df: DataFrame,
    missing: Mapping[str, str] | None = None,
    present: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add is-null (`missing`) and is-not-null (`present`) flags, given as `{flag: column}`."""
    return df.withColumns(
        {flag: F.col(name).isNull() for flag, name in (missing or {}).items()}
        | {flag: F.col(name).isNotNull() for flag, name in (present or {}).items()}
    )


def cast_to_double(df: DataFrame, *cols: str) -> DataFrame:
    """Cast exact decimal columns to double for reporting."""
    return df.withColumns({name: F.col(name).cast("double") for name in cols})
