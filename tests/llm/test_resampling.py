import hashlib
import math
import random
import re
import zlib
from collections import Counter

import duckdb
import pytest

from tests.compare import assert_rows
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tillwise import plain_sql
from tillwise.llm import queries
from tillwise.llm.resampling import (
    HashedNgrams,
    draw,
    importance_weights,
    filter_sampled,
)

WEIGHTS_SCHEMA = "doc_id long, n_words long, n_features long, weight long"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_weights(
    rows: list[tuple], target: list[str | None], ngrams: HashedNgrams
) -> list[tuple]:
    def extract_features(text: str | None) -> list[int]:
        words = split_words(text)
        return [
            zlib.crc32(b" ".join(words[i : i + n])) % ngrams.buckets
            for n in range(ngrams.shortest, ngrams.longest + 1)
            for i in range(len(words) - n + 1)
        ]

    source_counts = Counter(
        bucket for _, text in rows for bucket in extract_features(text)
    )
    target_counts = Counter(
        bucket for text in target for bucket in extract_features(text)
    )
    source_total = source_counts.total() + ngrams.buckets
    target_total = target_counts.total() + ngrams.buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * source_total / ((n + 1) * target_total)
            )
        )
        for bucket, n in source_counts.items()
    }
    doc_log_ratios = [
        [log_ratios[bucket] for bucket in extract_features(text)] for _, text in rows
    ]
    return [
        (
            doc_id,
            len(split_words(text)),
            len(ratios),
            sum(ratios) // max(len(ratios), 1),
        )
        for (doc_id, text), ratios in zip(rows, doc_log_ratios)
    ]


def reference_gumbel_noise(seed: int, doc_id: int) -> int:
    hash_value = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


@pytest.mark.parametrize(
    "grams", [HashedNgrams(1, 1), HashedNgrams(1, 3, 97), HashedNgrams(2, 2, 1)]
)
def test_weights_match_reference_on_edge_cases(frame, grams):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "--A_b[c]`d{e}~\x7f@9:0/--", generate_text(rng, 100_000)]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    target = [None, "", "Two WORDS again", generate_text(rng, 300, 40)]
    docs = frame(
        f"{DOCS_SCHEMA}, id int, counts int, weight int",
        [(*row, 1, 2, 3) for row in rows],
    )
    actual = importance_weights(docs, frame("text string", target), grams)
    assert_rows(actual, reference_weights(rows, target, grams))


@pytest.mark.parametrize(("share", "count"), [(0, 0), (0.009, 0), (0.29, 29), (1, 100)])
def test_samples_highest_scores_and_breaks_ties_by_lowest_id(frame, share, count):
    # The weights cancel out the Gumbel noise, leaving only three distinct scores.
    rows = [
        (doc_id, 19 + (doc_id < 100), 5, doc_id % 3 - reference_gumbel_noise(7, doc_id))
        for doc_id in range(130)
    ]
    ranked_ids = sorted(range(100), key=lambda doc_id: (-(doc_id % 3), doc_id))[:count]
    ranks = {doc_id: rank for rank, doc_id in enumerate(ranked_ids, start=1)}
    ranked = draw(frame(WEIGHTS_SCHEMA, rows), share, min_words=20, seed=7)
    assert_rows(ranked, [(*row, row[0] % 3, ranks.get(row[0])) for row in rows])


def test_ranks_duplicate_rows_and_null_ids(frame):
    rows = [(1, 9, 9, 50_000), (1, 9, 9, 50_000), (None, 9, 9, 0), (2, 9, 9, -50_000)]
    ranked = draw(frame(WEIGHTS_SCHEMA, rows), 0.75)
    assert_rows(ranked.select("doc_id", "rank"), [(1, 1), (1, 2), (None, 3), (2, None)])


def test_sampling_favours_documents_similar_to_target(frame):
    rng = random.Random(2)
    docs = frame(
        DOCS_SCHEMA,
        [
            (doc_id, generate_text(rng, 50, 30 if doc_id % 10 == 0 else 5000))
            for doc_id in range(1000)
        ],
    )
    target = frame("text string", [generate_text(rng, 1000, 30) for _ in range(50)])
    sampled = filter_sampled(
        docs, draw(importance_weights(docs, target, HashedNgrams()), 0.05)
    ).collect()
    assert len(sampled) == 50 and sum(row.doc_id % 10 == 0 for row in sampled) >= 35


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_weights_handle_empty_input(frame, rows):
    weights = importance_weights(
        frame(DOCS_SCHEMA, rows), frame("text string", []), HashedNgrams()
    )
    assert_rows(
        draw(weights, 0.5).drop("score", "rank"),
        reference_weights(rows, [], HashedNgrams()),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(plain_sql.statement("benchmark_like_sample")).fetchall()
    actual = queries.benchmark_like_sample(spark, sample_dir)
    assert {dtype for _, dtype in actual.dtypes} == {"bigint"}
    assert_rows(actual, expected)
