import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows, run_sql
from tillwise.cleaning.shop import CleanedShop
from tillwise.operators.sizing import SHUFFLE_PARTITIONS
from tillwise.recommend import baskets, queries, shortlist, similarity
from tillwise.recommend.interactions import interaction_matrix
from tillwise.recommend.learned import learned_recommendations
from tillwise.recommend.neighbours import recommend_from_neighbours

INTERACTIONS_SCHEMA = "customer_id bigint, product_id bigint, quantity bigint"


def reference_cosine_similarities(rows) -> dict[tuple[int, int], tuple[float, int]]:
    """Brute-force the cosine similarity and shared customer count per ordered product pair."""
    vectors = defaultdict(dict)
    for customer, product, quantity in rows:
        vectors[product][customer] = quantity
    return {
        (a, b): (
            sum(u[c] * v[c] for c in shared)
            / math.hypot(*u.values())
            / math.hypot(*v.values()),
            len(shared),
        )
        for a, u in vectors.items()
        for b, v in vectors.items()
        if a != b and (shared := u.keys() & v.keys())
    }


def reference_nearest_neighbours(rows, k: int) -> list[tuple]:
    candidates = defaultdict(list)
    for (a, b), (cosine, shared_count) in reference_cosine_similarities(rows).items():
        candidates[a].append((-round(cosine, 9), b, cosine, shared_count))
    return [
        (a, rank, *neighbour[1:])
        for a in candidates
        for rank, neighbour in enumerate(sorted(candidates[a])[:k], start=1)
    ]


class TestShortlist:
    @pytest.fixture
    def owned(self, frame):
        return frame(
            INTERACTIONS_SCHEMA,
            [(1, 10, 1), (1, 20, 1), (2, 10, 1), (2, 30, 2), (3, 40, 1)],
        )

    def test_excludes_purchased_products_and_keeps_zero_scores(self, owned, frame):
        similarities_df = shortlist.item_cosine_similarity(owned)
        recommendations_df = shortlist.recommend_items(
            owned, similarities_df, customers=frame("customer_id bigint", [1])
        )
        assert_rows(recommendations_df, [(1, 1, 30, math.sqrt(0.5)), (1, 2, 40, 0.0)])

    @pytest.mark.parametrize(
        ("length", "settings"),
        [
            (2_000, {}),
            (
                40,
                {
                    SHUFFLE_PARTITIONS: "1",
                    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
                },
            ),
        ],
    )
    def test_matches_brute_force_with_large_shortlist_or_small_batches(
        self, frame, configured, length, settings
    ):
        rng = np.random.default_rng(1)
        split_index = length * 11 // 20
        units = rng.integers(1, 5, (300, length)) * (
            rng.random((300, length)) < 20 / length
        )
        units[0, :split_index] = units[1, split_index:] = 1
        rows = [(*map(int, cell), int(units[cell])) for cell in zip(*units.nonzero())]
        vectors = units / np.linalg.norm(units, axis=0)
        scores = np.where(units > 0, -1, units @ (vectors.T @ vectors))
        expected = [
            (customer, rank, int(product), float(scores[customer, product]))
            for customer, top_k in enumerate(
                np.argsort(-scores.round(9), kind="stable")[:, :3]
            )
            for rank, product in enumerate(top_k, start=1)
        ]
        with configured(settings):
            recommendations_df = shortlist.recommend_best_sellers(
                frame(INTERACTIONS_SCHEMA, rows), length
            )
            assert_rows(recommendations_df, expected)

    def test_scorer_buffers_at_most_two_input_batches(self):
        id_columns = ["tile", "customer_id", "product_id", "other_product_id"]
        schema = pa.schema(
            [*((name, pa.int64()) for name in id_columns), ("weight", pa.float64())]
        )
        rows_read = rows_emitted = 0

        def generate_large_group():
            nonlocal rows_read
            yield pa.record_batch(
                [[0, 0], [None, None], [1, 2], [1, 2], [1.0, 1.0]], schema
            )
            while rows_read < 50_000:
                rows_read += 100
                arrays = [
                    [0] * 100,
                    range(rows_read, rows_read + 100),
                    [1] * 100,
                    [None] * 100,
                    [1.0] * 100,
                ]
                yield pa.record_batch(arrays, schema)

        for output_batch in shortlist._make_top_k_scorer(3)(generate_large_group()):
            assert rows_read - rows_emitted <= 2 * 100 + 1
            rows_emitted += len(output_batch)
        assert rows_emitted == 50_000

    def test_multi_block_basket_yields_each_pair_once(self, frame):
        interactions_df = frame(INTERACTIONS_SCHEMA, [(1, n, 1) for n in range(600)])
        similarities_df = shortlist.item_cosine_similarity(interactions_df)
        assert_rows(similarities_df.groupBy("similarity").count(), [(1.0, 600 * 600)])


class TestBulkBuyers:
    """Exercise the bulk-buyer code path on small baskets by lowering the basket limit."""

    @pytest.fixture(scope="class")
    @staticmethod
    def rows():
        rng = random.Random(5)
        # One customer buys every product, so products with no other buyer tie on similarity.
        purchases = [(0, product, rng.choice([1, 2, 9])) for product in range(120)]
        for customer, size in enumerate(
            [70, 65, 30, 18, 17, 12, 9, *[4, 3, 2, 1] * 12], start=1
        ):
            purchases += [
                (customer, p, rng.choice([1, 1, 3]))
                for p in rng.sample(range(20, 100), size)
            ]
        return purchases

    @pytest.mark.parametrize("basket_limit", [2, 15, 500])
    def test_nearest_neighbours_match_brute_force(self, frame, rows, basket_limit):
        actual_df = similarity.nearest_neighbours(
            frame(INTERACTIONS_SCHEMA, rows), 4, basket_limit
        )
        assert_rows(actual_df, reference_nearest_neighbours(rows, 4))

    @pytest.mark.parametrize(("least", "min_shared"), [(0.3, 3), (0.8, 1)])
    def test_similar_pairs_match_brute_force(self, frame, rows, least, min_shared):
        expected = [
            (a, b, cosine)
            for (a, b), (cosine, shared_count) in reference_cosine_similarities(
                rows
            ).items()
            if a < b and round(cosine, 9) >= least and shared_count >= min_shared
        ]
        actual_df = similarity.similar_pairs(
            frame(INTERACTIONS_SCHEMA, rows), least, min_shared, basket_limit=15
        )
        assert_rows(actual_df, expected)

    @pytest.mark.parametrize("basket_limit", [15, 500])
    def test_earlier_and_current_neighbours_match_brute_force(
        self, frame, rows, basket_limit
    ):
        flagged_rows = [(*row, n % 3 > 0) for n, row in enumerate(rows)]
        interactions_df = frame(f"{INTERACTIONS_SCHEMA}, earlier boolean", flagged_rows)
        earlier_df, current_df = similarity.nearest_neighbours_earlier_and_current(
            interactions_df, 4, basket_limit
        )
        assert_rows(
            earlier_df,
            reference_nearest_neighbours(
                [row[:3] for row in flagged_rows if row[3]], 4
            ),
        )
        assert_rows(current_df, reference_nearest_neighbours(rows, 4))

    def test_approx_similar_pairs_meet_recall_and_error_bounds(
        self, frame, rows, monkeypatch
    ):
        monkeypatch.delattr(baskets, "ordinary_terms")
        exact = {
            (a, b): cosine
            for (a, b), (cosine, _) in reference_cosine_similarities(rows).items()
            if a < b
        }
        approx_rows = similarity.approx_similar_pairs(
            frame(INTERACTIONS_SCHEMA, rows)
        ).collect()
        actual = {(a, b): cosine for a, b, cosine in approx_rows}
        relevant_pairs = {pair for pair, cosine in exact.items() if cosine >= 0.6}
        assert len(relevant_pairs & actual.keys()) >= 0.97 * len(relevant_pairs) > 500
        assert len(actual) == len(approx_rows) and all(
            0.5 <= value <= 1 for value in actual.values()
        )
        assert actual == pytest.approx(
            {pair: exact[pair] for pair in actual}, abs=0.0901
        )

    def test_full_catalogue_buyer_generates_few_candidate_pairs_per_product(
        self, spark, monkeypatch
    ):
        products_df = spark.range(20_000)
        reseller_df = products_df.selectExpr(
            "-1L AS customer_id", "id AS product_id", "5 + id % 7 AS quantity"
        )
        retail_df = products_df.filter("id % 2 = 0").selectExpr(
            "id div 6", "id", "1 + id % 5"
        )
        original_measured_terms = baskets.measured_terms
        candidate_dfs = []

        def spy_measured_terms(pairs, entries):
            candidate_dfs.append(pairs)
            return original_measured_terms(pairs, entries)

        monkeypatch.setattr(baskets, "measured_terms", spy_measured_terms)
        assert (
            similarity.nearest_neighbours(reseller_df.union(retail_df)).count()
            == 10 * 20_000
        )
        assert sum(df.count() for df in candidate_dfs) < 15 * 20_000


@pytest.mark.parametrize("max_error", [0, 0.09])
def test_approx_similar_pairs_meet_recall_and_error_bounds_on_sample(
    spark, sample_dir, max_error
):
    statement = """-- uses: product_cosines
        SELECT product_id, other_product_id, similarity FROM product_cosines
        WHERE product_id < other_product_id AND similarity > 0.39"""
    exact = {(a, b): cosine for a, b, cosine in run_sql(sample_dir, statement)}
    interactions_df = interaction_matrix(
        CleanedShop(spark, sample_dir).sales, top_items=None
    )
    approx_rows = similarity.approx_similar_pairs(
        interactions_df, 0.4, max_error
    ).collect()
    actual = {(a, b): cosine for a, b, cosine in approx_rows}
    relevant_pairs = {pair for pair, cosine in exact.items() if cosine >= 0.5}
    assert len(relevant_pairs) >= 10
    assert len(relevant_pairs & actual.keys()) >= 0.97 * len(relevant_pairs)
    assert actual == pytest.approx(
        {pair: exact[pair] for pair in actual}, abs=max_error + 1e-7
    )


class TestShuffles:
    @pytest.fixture(scope="class")
    @staticmethod
    def rows():
        rng = random.Random(7)
        return [
            (c, p, rng.randint(1, 9))
            for c in range(150)
            for p in rng.sample(range(600), 60)
        ]

    def test_nearest_neighbours_avoids_shuffling_all_pairs(
        self, frame, rows, shuffled_rows
    ):
        interactions_df = frame(INTERACTIONS_SCHEMA, rows)
        expected = reference_nearest_neighbours(rows, 3)
        shuffled_count = shuffled_rows(
            lambda: assert_rows(
                similarity.nearest_neighbours(interactions_df, 3), expected
            )
        )
        assert shuffled_count < len(reference_cosine_similarities(rows)) / 4

    def test_neighbours_are_exact_for_large_integers_and_multi_block_baskets(
        self, frame, rows
    ):
        large_int_rows = [
            (0, 2**40, 200),
            (1, 2**40, 3),
            (1, -(2**40), 2**31),
            (2, 2**31, 128),
        ]
        rows = [
            *rows[:600],
            *large_int_rows,
            *((-1, product, 1 + product % 4) for product in range(600)),
        ]
        assert_rows(
            similarity.nearest_neighbours(frame(INTERACTIONS_SCHEMA, rows), 3),
            reference_nearest_neighbours(rows, 3),
        )

    def test_scores_are_aggregated_without_shuffling_each_term(
        self, frame, rows, shuffled_rows
    ):
        neighbour_rows = [
            (p, (p + 7 * n) % 600, 1 / n) for p in range(600) for n in range(1, 11)
        ]
        purchases = {row[:2] for row in rows}
        scores = defaultdict(Counter)
        for customer, product, quantity in rows:
            for _, neighbour, cosine in neighbour_rows[
                10 * product : 10 * product + 10
            ]:
                if (customer, neighbour) not in purchases:
                    scores[customer][neighbour] += cosine * quantity
        expected = [
            (customer, rank, product, product_scores[product])
            for customer, product_scores in scores.items()
            for rank, product in enumerate(
                sorted(product_scores, key=lambda p: (-round(product_scores[p], 9), p))[
                    :3
                ],
                1,
            )
        ]
        interactions_df = frame(INTERACTIONS_SCHEMA, rows)
        neighbours_df = frame(
            "product_id bigint, other_product_id bigint, similarity double",
            neighbour_rows,
        )
        shuffled_count = shuffled_rows(
            lambda: assert_rows(
                recommend_from_neighbours(interactions_df, neighbours_df), expected
            )
        )
        assert shuffled_count < 2 * len(rows)

    def test_learned_recommendations_have_bounded_shuffle_writes(
        self, frame, rows, stages_of
    ):
        sales_rows = [(c, p, datetime(2024, month, 1)) for c, p, month in rows]
        sales_df = frame(
            "customer_id bigint, product_id bigint, order_date timestamp_ntz",
            sales_rows,
        )
        dimension_dfs = sales_df.select("customer_id"), sales_df.select("product_id")
        stages = stages_of(
            lambda: learned_recommendations(sales_df, *dimension_dfs).collect()
        )
        assert max(stage.shuffleWriteRecords() for stage in stages) < 6 * len(rows)


class TestLearnedRecommendations:
    def test_output_is_complete_and_beats_popularity_baseline_on_holdout(
        self, spark, sample_dir
    ):
        statement = """-- uses: dated_sales
            SELECT customer_id, product_id, min(order_date) < '2024-10-01' FROM dated_sales
            SEMI JOIN customers USING (customer_id) SEMI JOIN products USING (product_id)
            GROUP BY 1, 2"""
        history = defaultdict(set)
        holdout = defaultdict(set)
        recommendations = defaultdict(list)
        for customer, product, is_history in run_sql(sample_dir, statement):
            (history if is_history else holdout)[customer].add(product)
        for row in sorted(queries.learned_recommendations(spark, sample_dir).collect()):
            recommendations[row.customer_id].append(row)
        buyer_counts = Counter(
            product for products in history.values() for product in products
        )
        popular = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline = {
            c: set([p for p in popular if p not in history[c]][:10]) for c in history
        }
        learned = {
            c: {row.product_id for row in rows} for c, rows in recommendations.items()
        }

        def count_hits(recommended: dict[int, set]) -> int:
            return sum(
                bool(recommended[customer] & holdout[customer]) for customer in history
            )

        assert recommendations.keys() == history.keys()
        for customer, rows in recommendations.items():
            assert [row.pick for row in rows] == list(range(1, 11))
            assert (
                len((learned[customer] & buyer_counts.keys()) - history[customer]) == 10
            )
            assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        assert count_hits(learned) > count_hits(baseline)
        assert len(set().union(*learned.values())) > 2 * len(
            set().union(*baseline.values())
        )

    def test_short_history_recommends_all_unpurchased_candidates(self, frame):
        history_date = datetime(2024, 9, 30)
        holdout_date = datetime(2024, 10, 1)
        purchases = [
            (1, 10, history_date),
            (1, 20, history_date),
            (2, 10, history_date),
            (3, 30, history_date),
            (3, 40, holdout_date),
        ]
        sales_df = frame(
            "customer_id bigint, product_id bigint, order_date timestamp_ntz", purchases
        )
        recommendations_df = learned_recommendations(
            sales_df, sales_df.select("customer_id"), sales_df.select("product_id")
        )
        assert_rows(
            recommendations_df.drop("score"),
            [(1, 1, 30), (2, 1, 20), (2, 2, 30), (3, 1, 10), (3, 2, 20)],
        )
