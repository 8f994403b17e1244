"""Classify reviews by whether they follow a verified purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import elapsed_days
from tillwise.operators.asof import asof_join
from tillwise.operators.dedup import flag_repeats
from tillwise.sources.scratch import materialize

# Reviews that match on these columns are duplicate submissions.
_REVIEW_DEDUP_KEY = ("buyer_and_product", "rating", "text_digest", "review_date")


def verify_reviews(reviews: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each review's `status` and the latest matching purchase as of the review date.

    Purchases match on customer and product. The first applicable status is used: `uncheckable`
    if the customer, product or date is null, `repeat` if it duplicates a review with a lower ID,
    `verified` if a purchase matches, otherwise `unverified`. Ties on purchase time go to the
    highest `order_id`, even if that purchase was returned.
    """
    join_key = F.concat("customer_id", F.lit(":"), "product_id").alias(
        "buyer_and_product"
    )
    text_hash = F.sha2("review_text", 256).alias("text_digest")
    # Avoid shuffling review text, and materialize both join inputs because they are read again.
    projected_df = reviews.select(
        "review_id", "product_id", "rating", "review_date", join_key, text_hash
    )
    flagged_df = flag_repeats(
        materialize(projected_df, "reviews"),
        _REVIEW_DEDUP_KEY,
        "review_id",
        "is_repeat",
    )
    joined_df = asof_join(
        materialize(flagged_df.drop("text_digest"), "submissions"),
        materialize(
            sales.select(join_key, "order_date", "order_id").dropna(), "purchases"
        ),
        "buyer_and_product",
        "review_date",
        "order_date",
    )
    status = (
        F.when(F.isnull("buyer_and_product") | F.isnull("review_date"), "uncheckable")
        .when(F.col("is_repeat"), "repeat")
        .when(F.isnotnull("order_id"), "verified")
        .otherwise("unverified")
    )
    days_after = elapsed_days(F.col("order_date"), F.col("review_date")).alias(
        "days_after"
    )
    return joined_df.select(
        "review_id",
        "product_id",
        "rating",
        status.alias("status"),
        "order_id",
        days_after,
    )
