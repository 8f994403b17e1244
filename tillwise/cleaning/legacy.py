"""Cleaning and deduplication of the legacy customer export to one row per person."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning import loose_dates
from tillwise.operators import dedup, tidy
from tillwise.sources.csv_files import scan_csv
from tillwise.sources.schemas import LEGACY_HEADERS, SCHEMAS
from tillwise.sources.scratch import materialize

RAW_COLUMNS = tuple(LEGACY_HEADERS.values())

# Date formats used by the legacy system.
DATE_FORMATS = ("yyyy-M-d", "d-MMM-yyyy", "MMMM d, yyyy", "M/d/yyyy")

# Names and emails that identify a test account.
JUNK_VALUES = {
    "customer_name": ("test account", "test", "n/a", ""),
    "email_addr": ("test@test.com", "test@test.example"),
}

VALUE_COLUMNS = ("name", "email", "signup_date", "city", "marketing_segment")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export as a `legacy_customers` table. Fails if a header is missing."""
    return scan_csv(spark, path, SCHEMAS["legacy_customers"], headers=LEGACY_HEADERS)


def standardize(
    legacy: DataFrame, keep: Sequence[str] = (), rescue_dates: bool = False
) -> DataFrame:
    """Trim text, capitalize names and parse signup dates, passing through the `keep` columns.

    `date_unreadable` distinguishes dates that match no known format from missing dates. With
    `rescue_dates`, unparseable dates are retried leniently and `date_rescued` flags the successes.
    """
    is_unparseable = F.col("signup_dt").isNotNull() & F.col("signup_date").isNull()
    df = (
        tidy.nullify_placeholders(legacy, RAW_COLUMNS)
        .withColumnsRenamed(
            {"customer_name": "name", "email_addr": "email", "home_city": "city"}
        )
        .transform(
            tidy.normalize_text, ["email", "city", "marketing_segment"], ["name"]
        )
        .transform(
            tidy.standardize_dates, "signup_dt", DATE_FORMATS, into="signup_date"
        )
        .withColumn("date_unreadable", is_unparseable)
    )
    if rescue_dates:
        df = _with_rescued_dates(df)
        keep = ["date_rescued", *keep]
    return df.select("row_id", *VALUE_COLUMNS, "date_unreadable", *keep)


def _with_rescued_dates(df: DataFrame) -> DataFrame:
    is_unparseable = F.col("date_unreadable")
    fallback_date = F.when(
        is_unparseable,
        F.coalesce(*loose_dates.parse_date_candidates(F.col("_fields")).values()),
    )
    return (
        df.withColumn(
            "_fields",
            loose_dates.normalize_date_text(F.when(is_unparseable, F.col("signup_dt"))),
        )
        .withColumn("signup_date", F.coalesce("signup_date", fallback_date))
        .withColumn("date_rescued", is_unparseable & F.isnotnull("signup_date"))
    )


def get_valid_records(legacy: DataFrame, rescue_dates: bool = False) -> DataFrame:
    """Return standardized records, excluding blank rows and test accounts."""
    return (
        tidy.nullify_placeholders(legacy, RAW_COLUMNS)
        .transform(tidy.drop_blank_rows, RAW_COLUMNS)
        .transform(tidy.drop_junk_rows, JUNK_VALUES)
        .transform(standardize, rescue_dates=rescue_dates)
        .drop("date_unreadable")
    )


def clean_legacy_customers(legacy: DataFrame, rescue_dates: bool = False) -> DataFrame:
    """Deduplicate valid records by email, then by name and city, keeping the latest record.

    With `rescue_dates`, leniently parsed dates are ranked like any other date and flagged in an
    additional `date_rescued` column.
    """
    name_city_key = dedup.normalized_grouping_key(["name", "city"], VALUE_COLUMNS)
    return (
        get_valid_records(legacy, rescue_dates)
        .transform(dedup.dedup_keep_latest, "email", "signup_date", "row_id")
        .transform(
            dedup.keep_best,
            name_city_key,
            dedup.recency_priority("signup_date", "row_id"),
        )
    )


def flag_invalid_records(legacy: DataFrame, rescue_dates: bool = False) -> DataFrame:
    """Standardize all rows and set `outcome` to `blank`, `junk`, or null for valid records."""
    outcome = F.when(F.coalesce(*RAW_COLUMNS).isNull(), "blank").when(
        tidy.is_denylisted(JUNK_VALUES), "junk"
    )
    flagged = tidy.nullify_placeholders(legacy, RAW_COLUMNS).withColumn(
        "outcome", outcome
    )
    return standardize(flagged, ["outcome"], rescue_dates).select(
        "row_id", *VALUE_COLUMNS, "outcome"
    )


def get_row_outcomes(legacy: DataFrame) -> DataFrame:
    """Return each input row's `outcome` under the rules of `clean_legacy_customers`.

    A duplicate's `replaced_by` is the row that superseded it, even if a later pass drops that row.
    """
    df = flag_invalid_records(legacy).withColumn(
        "replaced_by", F.lit(None).cast("bigint")
    )
    dedup_keys = {
        "email_duplicate": dedup.grouping_key("email", "row_id"),
        "name_city_duplicate": dedup.normalized_grouping_key(
            ["name", "city"], VALUE_COLUMNS
        ),
    }
    for outcome, dedup_key in dedup_keys.items():
        df = _mark_duplicates(materialize(df, "legacy"), dedup_key, outcome)
    return df.select("row_id", "outcome", "replaced_by").fillna({"outcome": "kept"})


def _mark_duplicates(df: DataFrame, dedup_key: Column, outcome: str) -> DataFrame:
    """Among rows without an outcome, assign `outcome` to all but the latest per `dedup_key`."""
    is_candidate = F.col("outcome").isNull()
    priority = dedup.recency_priority("signup_date", "row_id")
    candidates = dedup.with_best_id(
        df.filter(is_candidate), dedup_key, priority, "row_id", "winner"
    )
    is_duplicate = F.col("winner") != F.col("row_id")
    flagged = candidates.withColumns(
        {
            "outcome": F.when(is_duplicate, outcome),
            "replaced_by": F.when(is_duplicate, F.col("winner")),
        }
    )
    return flagged.drop("winner").unionByName(df.filter(~is_candidate))
