"""Cleaning rules for the operational tables.

Only duplicate or clearly invalid rows are dropped. Missing or suspect values are labeled or
flagged, never imputed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.cleaning.catalog import enrich_with_catalog
from tillwise.functions.lists import is_in_list
from tillwise.functions.money import as_double, is_return, line_amount
from tillwise.functions.ratings import MAX_RATING, MIN_RATING
from tillwise.operators.dedup import dedup_keep_first, distinct_rows, flag_repeats
from tillwise.operators.quantiles import flag_iqr_outliers
from tillwise.operators.skew import hot_keys
from tillwise.operators.tidy import fill_missing, filter_valid_range, flag_missing
from tillwise.revenue.sales import find_skewed_order_ids, drop_null_order_ids

# Order lines that match on all of these columns are duplicates.
LINE_DEDUP_KEYS = ("order_id", "product_id", "quantity", "unit_price", "discount")

CUSTOMER_FILL_VALUES = {"city": "Unknown", "gender": "Not specified"}


def deduplicate_order_lines(items: DataFrame) -> DataFrame:
    """Keep the first occurrence of each order line, with all its columns."""
    clustered = not hot_keys(items, "order_id")
    return dedup_keep_first(items, LINE_DEDUP_KEYS, "order_item_id", clustered)


def flag_duplicate_lines(items: DataFrame, into: str) -> DataFrame:
    """Flag lines that duplicate an earlier line, using a single shuffle on `order_id`.

    Only lines with a skewed order ID bypass that shuffle. They are matched to their first
    occurrence with a join whose skewed partitions can be split.
    """
    skewed_ids = hot_keys(items, "order_id")
    is_skewed = is_in_list("order_id", [key for key in skewed_ids if key is not None])
    is_skewed = F.when(F.isnull("order_id"), None in skewed_ids).otherwise(is_skewed)
    flag = partial(
        flag_repeats, keys=LINE_DEDUP_KEYS, order_by="order_item_id", into=into
    )
    if not skewed_ids:
        return flag(items, clustered=True)
    return flag(items.filter(~is_skewed), clustered=True).unionByName(
        flag(items.filter(is_skewed))
    )


def distinct_lines(items: DataFrame) -> DataFrame:
    """Return distinct order lines by dedup key, without reading or shuffling `order_item_id`."""
    return distinct_rows(items, LINE_DEDUP_KEYS, not hot_keys(items, "order_id"))


def transform_per_order(
    items: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the per-order transformation `func` to distinct lines with a non-null order ID.

    Deduplication and `func` share a single shuffle on `order_id`. Only lines of skewed orders
    bypass it, and they are partially aggregated before any shuffle.
    """
    lines = drop_null_order_ids(items)
    skewed_ids = find_skewed_order_ids(items)
    is_skewed = is_in_list("order_id", skewed_ids)
    result = func(
        distinct_rows(lines.filter(~is_skewed), LINE_DEDUP_KEYS, clustered=True)
    )
    if skewed_ids:
        result = result.unionByName(
            func(distinct_rows(lines.filter(is_skewed), LINE_DEDUP_KEYS))
        )
    return result


def enrich_lines(items: DataFrame) -> DataFrame:
    """Add `is_return` and the signed `line_amount`."""
    return items.withColumns(
        {"is_return": is_return(), "line_amount": as_double(line_amount())}
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    return enrich_lines(deduplicate_order_lines(items))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Drop ratings outside 1 to 5, since clamping would fabricate a rating, and add `has_text`."""
    valid_reviews = filter_valid_range(reviews, "rating", MIN_RATING, MAX_RATING)
    return flag_missing(valid_reviews, present={"has_text": "review_text"})


def clean_customers(customers: DataFrame) -> DataFrame:
    """Label missing cities and genders. Missing ages are only flagged, to avoid biasing means."""
    return flag_missing(
        fill_missing(customers, CUSTOMER_FILL_VALUES), missing={"age_missing": "age"}
    )


def clean_products(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flag list price outliers and enrich products with supplier catalog data.

    Flagged products are kept because order lines still reference them.
    """
    flagged = flag_iqr_outliers(products, "unit_price", into="price_outlier")
    return enrich_with_catalog(flagged, catalog)
