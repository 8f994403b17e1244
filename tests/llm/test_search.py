import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tillwise import plain_sql
from tillwise.llm import queries
from tillwise.llm.search import ImpactIndex, quantise, top_k_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(query_rows: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, n + 1, vec_id, -neg_score)
            for n, (neg_score, vec_id) in enumerate(sorted(scored)[:k])
        ]
    return results


@settings(deadline=None, max_examples=150)
@given(
    st.integers(),
    st.integers(1, 200),
    st.integers(0, 12),
    st.sampled_from([1, 90, 10**8]),
)
def test_index_search_matches_brute_force(seed, n_vectors, dim, max_abs):
    rng = np.random.default_rng(abs(seed))
    vectors, query_vectors = (
        rng.integers(-max_abs, max_abs + 1, (n_rows, dim)) for n_rows in (n_vectors, 6)
    )
    _, indices, scores = ImpactIndex(vectors).search(query_vectors, 3)
    expected_indices = np.argsort(-(query_vectors @ vectors.T), kind="stable")[:, :3]
    assert indices.tolist() == expected_indices.ravel().tolist()
    assert (
        scores.tolist()
        == np.take_along_axis(query_vectors @ vectors.T, expected_indices, 1)
        .ravel()
        .tolist()
    )


def test_early_termination_skips_low_impact_postings():
    vectors = np.floor(np.random.default_rng(1).normal(0, 32, (4000, 64))).astype(
        np.int64
    )
    index = ImpactIndex(vectors)
    index.search(vectors[:50], 5)
    assert index.postings_read < 0.9 * 50 * index.postings


def test_sharded_search_matches_reference_with_ties_and_edge_cases(frame):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-99, 99) for _ in range(8)]) for vec_id in range(-20, 200)
    ]
    rows += [(vec_id, [60] * 8) for vec_id in range(200, 300)]
    rows += [(300, [0] * 8), (310, []), (320, [500, -500]), (330, [1] * 12)]
    rows += [(360, [2**53 + 1] * 8), (361, [-(2**40), 2**40])]
    ignored_rows = [(None, [99] * 8), (340, None), (350, [99, None]), rows[0]]
    vectors_df = frame(
        f"{VECTORS_SCHEMA}, score string",
        [(*row, "clash") for row in rows + ignored_rows],
    )
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    actual = top_k_inner_products(
        queries_df, vectors_df, 4, shard_rows=90, block_rows=15
    )
    assert_rows(
        actual, reference_top_k([row for row in rows if row[0] % 10 == 0], rows, 4)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(frame, count):
    rows = [(vec_id, [vec_id - 1, 2]) for vec_id in range(count)]
    vectors_df = frame(VECTORS_SCHEMA, rows)
    assert_rows(
        top_k_inner_products(vectors_df, vectors_df), reference_top_k(rows, rows, 5)
    )


def test_quantise_returns_null_for_non_finite_vectors(frame):
    rows = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    actual = frame("v array<float>", rows).select(quantise(F.col("v"), 256)).collect()
    assert [vector for (vector,) in actual] == [[128, -1], None, None, None, None]


def run_top_k_search(frame, vectors: dict[int, list[float]], k: int = 5):
    embeddings = frame("vec_id long, v array<float>", list(vectors.items()))
    vectors_df = embeddings.select("vec_id", quantise(F.col("v"), 256).alias("vector"))
    return top_k_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k)


@pytest.mark.parametrize(
    ("vectors", "k"),
    [
        ({0: [1, 0], 1: [2e7, 0], 2: [0.5, 0], 50: [0, 2e7]}, 5),
        (
            {
                0: [2.0**120, 2.0**120, 1],
                1: [2.0**99, -(2.0**99), 3],
                2: [0, 0, 2],
                3: [-1],
            },
            2,
        ),
    ],
)
def test_scores_are_exact_for_finite_vectors_of_any_magnitude(frame, vectors, k):
    rows = [
        (vec_id, [int(256 * x) for x in vector]) for vec_id, vector in vectors.items()
    ]
    expected = reference_top_k([row for row in rows if row[0] % 50 == 0], rows, k)
    assert_rows(run_top_k_search(frame, vectors, k), expected)


def test_raises_when_top_score_overflows_long(frame):
    with pytest.raises(Exception, match="query 0 overflows"):
        run_top_k_search(frame, {0: [2e7], 1: [2e7], 2: [1]}).collect()


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(plain_sql.statement("nearest_embeddings")).fetchall()
    assert_rows(queries.nearest_embeddings(spark, sample_dir), expected)
