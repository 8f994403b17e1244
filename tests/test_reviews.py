"""Tests for review verification and complaint phrases. All reviews are synthetic."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.compare import assert_rows
from tillwise.reviews.complaints import complaint_phrases, phrases
from tillwise.reviews.verification import verify_reviews

SALES_SCHEMA = (
    "order_id bigint, customer_id bigint, product_id bigint, order_date timestamp_ntz"
)
NOON = datetime(2024, 3, 9, 12)


def test_review_matches_latest_purchase_as_of_review_time(frame):
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    sales = [
        (1, 1, 11, NOON - 900 * day),
        (2, 1, 11, NOON),
        (3, 1, 11, NOON),
        (4, 11, 1, None),
    ]
    cases = [
        ((11, 1, 5, None, NOON), "verified", 3, 0),
        ((11, 1, 5, None, NOON), "repeat", 3, 0),
        ((11, 1, 5, "", NOON), "verified", 3, 0),
        ((11, 1, 5, None, NOON - second), "verified", 1, 899),
        ((11, 1, 5, None, NOON + day), "verified", 3, 1),
        ((11, 1, 5, None, NOON - 901 * day), "unverified", None, None),
        ((1, 11, 5, None, NOON), "unverified", None, None),
        *[((11, None, 5, None, NOON), "uncheckable", None, None)] * 2,
        ((11, 1, 5, None, None), "uncheckable", None, None),
    ]
    reviews = frame("reviews", [(id, *review) for id, (review, *_) in enumerate(cases)])
    actual = verify_reviews(reviews, frame(SALES_SCHEMA, sales)).drop(
        "product_id", "rating"
    )
    assert_rows(actual, [(id, *expected) for id, (_, *expected) in enumerate(cases)])


def test_reviews_match_correct_purchases_with_skewed_join_key(frame):
    timestamps = [NOON + timedelta(minutes=7 * n) for n in range(10_000)]
    sales = frame(
        SALES_SCHEMA, [(n, 1, 1, ts) for n, ts in enumerate(timestamps) if n % 100 == 0]
    )
    reviews = frame(
        "reviews", [(n, 1, 1, 5, None, ts) for n, ts in enumerate(timestamps)]
    )
    actual = verify_reviews(reviews, sales).select("review_id", "order_id")
    assert_rows(actual, [(n, n - n % 100) for n in range(10_000)])


def test_phrases_span_only_whitespace_separated_words(frame):
    cases = {
        "Doesn't\u00a0FIT\n well-ish": [
            "doesn't fit",
            "doesn't fit well-ish",
            "fit well-ish",
        ],
        "too small, 2 sizes--très petit' ok": ["too small", "très petit"],
        "again and "
        * 50_000: ["again and", "again and again", "and again", "and again and"],
        "a-" * 100_000: [],
        "": [],
    }
    actual = frame("text string", list(cases)).select(
        F.sort_array(phrases(F.col("text")))
    )
    assert [ngrams for (ngrams,) in actual.collect()] == list(cases.values())


def test_drops_subphrase_of_equally_frequent_longer_phrase(frame):
    texts = [(1, "zip broke soon. nice colour")] * 3 + [(2, "zip broke. nice colour")]
    texts += [(5, "nice colour"), (1, None)]
    reviews = frame(
        "reviews", [(id, 7, None, *text, None) for id, text in enumerate(texts)]
    )
    expected = [(7, 1, "zip broke", 4, 0, 1.0), (7, 2, "zip broke soon", 3, 0, 0.75)]
    assert_rows(complaint_phrases(reviews), expected)
