"""Extract the phrases that distinguish a product's bad reviews from its other reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import zero_if_null, safe_divide
from tillwise.operators.pairing import find_large_groups
from tillwise.operators.ranking import top_k_per_group
from tillwise.operators.sizing import tasks_to_hold
from tillwise.operators.skew import lookup
from tillwise.sources.schemas import quoted
from tillwise.sources.scratch import materialize

_WORD_PATTERN = r"\p{L}++(?:['-]\p{L}++)*+"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}++"
# A clause is a sequence of words separated only by whitespace. Phrases never span clauses.
_CLAUSE_PATTERN = f"{_WORD_PATTERN}(?:{_WHITESPACE_PATTERN}{_WORD_PATTERN})*+"
_REVIEWS_PER_LANE = 10_000
# Keep partitions small: each word yields two phrases, each a row in the aggregation hash table.
_REVIEW_BYTES_PER_TASK = 2 * 1024**2


def phrases(text: Column) -> Column:
    """Return the distinct bigrams and trigrams in `text`, lowercased and single-spaced."""

    def extract_clause_phrases(words: Column) -> Column:
        def build_ngrams(*offsets: int) -> Column:
            def ngram_at(word: Column, index: Column) -> Column:
                return F.concat(
                    word,
                    *(F.concat(F.lit(" "), F.get(words, index + n)) for n in offsets),
                )

            return F.transform(words, ngram_at)

        return F.array_compact(F.concat(build_ngrams(1), build_ngrams(1, 2)))

    clauses = F.regexp_extract_all(text, F.lit(_CLAUSE_PATTERN), 0)
    words_by_clause = F.transform(
        clauses, lambda clause: F.split(F.lower(clause), _WHITESPACE_PATTERN)
    )
    return F.array_distinct(
        F.flatten(F.transform(words_by_clause, extract_clause_phrases))
    )


def complaint_phrases(
    reviews: DataFrame, k: int = 5, max_bad_rating: int = 2, min_bad_reviews: int = 3
) -> DataFrame:
    """Return each product's top `k` phrases by `gap`: share of bad reviews minus share of others.

    Reviews with null text are ignored. A phrase must appear in at least `min_bad_reviews` bad
    reviews and have a positive gap. It is dropped if a longer phrase containing it has the same
    bad and other review counts.
    """
    is_bad = F.col("rating") <= max_bad_rating
    text_reviews = reviews.dropna(subset=["product_id", "review_text"])
    totals = text_reviews.groupBy("product_id").agg(
        F.count_if(is_bad).alias("all_bad"), F.count_if(~is_bad).alias("all_other")
    )
    frequent = materialize(
        _frequent_phrases(text_reviews, is_bad, min_bad_reviews), "phrases"
    )
    bigrams = F.array(*(F.substring_index("phrase", " ", count) for count in (2, -2)))
    redundant = frequent.withColumn(
        "phrase", F.explode(F.array_except(bigrams, F.array("phrase")))
    )
    gap = safe_divide("bad_reviews", "all_bad") - zero_if_null(
        safe_divide("other_reviews", "all_other")
    )
    candidates = (
        lookup(
            frequent.join(redundant, frequent.columns, "left_anti"),
            totals,
            "product_id",
        )
        .withColumn("gap", gap)
        .filter(F.col("gap") > 0)
    )
    sort_order = [F.round("gap", 9).desc(), "phrase"]
    return top_k_per_group(
        candidates, ["product_id"], k, sort_order, "phrase_rank"
    ).select(
        "product_id", "phrase_rank", "phrase", "bad_reviews", "other_reviews", "gap"
    )


def _frequent_phrases(
    reviews: DataFrame, is_bad: Column, min_bad_reviews: int
) -> DataFrame:
    """Count bad and other reviews per product for phrases in `min_bad_reviews` or more bad reviews.

    Reviews are repartitioned before their phrases are exploded, so rare phrases are filtered out
    without being shuffled. Products with many reviews are salted, and their partial counts summed.
    """
    group_sizes = materialize(
        find_large_groups(reviews, "product_id", "size", _REVIEWS_PER_LANE), "reviewed"
    )
    row_hash = F.hash(*map(quoted, reviews.columns)).alias("dice")
    texts = reviews.select(
        "product_id", "review_text", is_bad.alias("is_bad"), row_hash
    )
    salt = F.pmod("dice", F.ceil(F.col("size") / _REVIEWS_PER_LANE))
    num_partitions = tasks_to_hold(reviews, _REVIEW_BYTES_PER_TASK)
    is_frequent = F.col("bad_reviews") >= min_bad_reviews
    return (
        lookup(texts, group_sizes, "product_id", "left")
        .select("product_id", salt.alias("lane"), "is_bad", "review_text")
        .repartition(num_partitions, "product_id", "lane")
        .withColumn("phrase", F.explode(phrases(F.col("review_text"))))
        .groupBy("product_id", "lane", "phrase")
        .agg(
            F.expr("count_if(is_bad) AS bad_reviews"),
            F.expr("count_if(NOT is_bad) AS others"),
        )
        .filter(is_frequent | F.isnotnull("lane"))
        .groupBy("product_id", "phrase")
        .agg(
            F.sum("bad_reviews").alias("bad_reviews"),
            F.sum("others").alias("other_reviews"),
        )
        .filter(is_frequent)
    )
