"""Streaming jobs for product ratings and supplier stock levels."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.cleaning.deliveries import get_accepted_rows, parse_deliveries
from tillwise.functions.money import safe_divide, total
from tillwise.functions.ratings import has_valid_rating
from tillwise.operators.sizing import input_bytes
from tillwise.reports.standard import MIN_REVIEWS_TO_RANK
from tillwise.sources.partitions import hash_partition
from tillwise.sources.scratch import materialize, drop_materialized
from tillwise.streaming.runtime import StreamJob

_LOW_STOCK_SCHEMA = (
    "product_id bigint, file_date date, stock_units bigint, "
    "recommended_reorder_point bigint, shortfall bigint"
)


def product_ratings_job(reviews: DataFrame, folder: str) -> StreamJob:
    """Build a job that updates product ratings. Invalid reviews go to `<folder>/quarantine`."""
    job = StreamJob(reviews.sparkSession, folder)
    is_valid = has_valid_rating()
    job.append("quarantine", reviews.filter(~is_valid))
    rating_stats = (
        reviews.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            F.count_if(is_valid).alias("review_count"),
            F.count_if(~is_valid).alias("rejected_count"),
            safe_divide(total("rating", is_valid), F.count_if(is_valid)).alias(
                "avg_rating"
            ),
            (F.count_if(is_valid) >= MIN_REVIEWS_TO_RANK).alias("rankable"),
        )
    )
    job.upsert(rating_stats, ["product_id"], hash_partition("product_id"))
    return job


def low_stock_job(
    drops: DataFrame, reorder_points: Callable[[], DataFrame], folder: str
) -> StreamJob:
    """Build a job that tracks products whose latest reported stock is below their reorder point.

    Each micro-batch calls `reorder_points` and re-evaluates every product. Reorder points are
    recomputed only when their input files change.
    """
    job, cached_points, cached_version = (
        StreamJob(drops.sparkSession, folder),
        None,
        None,
    )
    latest_stock = (
        get_accepted_rows(parse_deliveries(drops))
        .dropna(subset="stock_units")
        .groupBy("product_id")
        .agg(F.max(F.struct("file_date", "line_id", "stock_units")).alias("latest"))
        .select("product_id", "latest.file_date", "latest.stock_units")
    )

    def find_low_stock(stock_df: DataFrame) -> DataFrame:
        nonlocal cached_points, cached_version
        current_points = reorder_points().select(
            "product_id", "recommended_reorder_point"
        )
        version = (set(current_points.inputFiles()), input_bytes(current_points))
        if version != cached_version:
            stale_points, cached_points, cached_version = (
                cached_points,
                materialize(current_points, "points"),
                version,
            )
            if stale_points is not None:
                drop_materialized(stale_points)
        shortfall = F.col("recommended_reorder_point") - F.col("stock_units")
        shortfall_df = stock_df.join(cached_points, "product_id").withColumn(
            "shortfall", shortfall
        )
        return shortfall_df.filter(F.col("shortfall") > 0)

    job.rebuild(latest_stock, find_low_stock, _LOW_STOCK_SCHEMA)
    return job
