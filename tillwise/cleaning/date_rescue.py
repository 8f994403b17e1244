"""Fallback parsing for signup dates that match none of the legacy system's formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.cleaning import loose_dates
from tillwise.cleaning.legacy import standardize


def rescue_dates(legacy: DataFrame) -> DataFrame:
    """Return one row per unparseable signup date, with the result of lenient parsing, if any.

    Times, weekdays, ordinal suffixes and separator differences are ignored. Years must have four
    digits and invalid dates stay null, since a wrong date is worse than a missing one. `ambiguous`
    flags text that parses to different dates in month-first and day-first order.
    """
    candidates = loose_dates.parse_date_candidates(F.col("fields"))
    matched_formats = [
        F.when(parsed.isNotNull(), fmt) for fmt, parsed in candidates.items()
    ]
    is_ambiguous = candidates["M d yyyy"] != candidates["d M yyyy"]
    return (
        standardize(legacy, keep=["signup_dt"])
        .filter("date_unreadable")
        .withColumn("fields", loose_dates.normalize_date_text(F.col("signup_dt")))
        .select(
            "row_id",
            F.col("signup_dt").alias("signup_text"),
            F.coalesce(*candidates.values()).alias("signup_date"),
            F.coalesce(*matched_formats).alias("field_order"),
            F.coalesce(is_ambiguous, F.lit(False)).alias("ambiguous"),
        )
    )
