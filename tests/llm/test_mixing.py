import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import table_rows
from tillwise.llm import queries
from tillwise.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, share: float = 1.0) -> dict:
    capped = {}
    while True:
        budget = share * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        targets = {
            s: budget * weights[s] / (total_weight or 1)
            for s in sizes
            if s not in capped
        }
        newly_capped = {s: 3 * sizes[s] for s in targets if targets[s] > 3 * sizes[s]}
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(rows: list, weights: dict, share: float = 1.0) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        size = row["size"] or 0
        sizes[row.source] += size
        sampled_sizes[row.source] += size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], size)
    targets = reference_targets(sizes, weights, share)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.copies <= 3
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max_doc_sizes[s] / 2 + 0.5 for s in sizes
    )


def test_mix_meets_capped_targets_and_is_monotonic_in_share(frame):
    rng = random.Random(1)
    sources = (
        ["hot"] * 9000
        + ["mid"] * 1200
        + ["small"] * 900
        + ["tiny", "unweighted", None] * 30
    )
    rows = [
        (doc_id, source, rng.randrange(60)) for doc_id, source in enumerate(sources)
    ]
    rows += [(None, "mid", 5), (-1, "mid", None), (-2, "wordless", 0)]
    weights = {
        "hot": 1.0,
        "mid": 1.0,
        "small": 3.0,
        "tiny": 3.0,
        None: 2.0,
        "wordless": 1.0,
    }
    docs = frame(DOC_SIZES_SCHEMA, rows)
    weights_df = frame(WEIGHTS_SCHEMA, [*weights.items(), ("hot", None)])
    copies = []
    for share in (0.3, 1.0):
        mixed_rows = mix_sources(docs, weights_df, F.col("size"), share).collect()
        assert len(mixed_rows) == len(rows)
        assert_meets_targets(mixed_rows, weights | {"unweighted": 0}, share)
        copies.append({row.doc_id: row.copies for row in mixed_rows})
    assert all(copies[0][doc_id] <= copies[1][doc_id] for doc_id in copies[0])
    repartitioned_rows = mix_sources(
        docs.repartition(3), weights_df, F.col("size")
    ).collect()
    assert {row.doc_id: row.copies for row in repartitioned_rows} == copies[1]


@pytest.mark.parametrize("share", [0.4, 1.7])
def test_sampled_rows_match_hash_sort_reference(frame, share):
    rng = random.Random(2)
    weights = {"hot": 1.0, "mid": 2.0, None: 3.0}
    sources = rng.choices(list(weights), [20, 8, 1], k=6000)
    rows = [
        (doc_id, source, rng.randrange(1, 60)) for doc_id, source in enumerate(sources)
    ]
    hash_seed = xxhash.xxh64_intdigest(struct.pack("<i", 7), 42)
    rows.sort(
        key=lambda row: xxhash.xxh64_intdigest(struct.pack("<q", row[0]), hash_seed)
    )
    sizes = {
        source: sum(size for _, src, size in rows if src == source)
        for source in weights
    }
    expected = {}
    for source, target in reference_targets(sizes, weights, share).items():
        passes, remaining = divmod(int(target + 0.5), sizes[source])
        for doc_id, _, size in (row for row in rows if row[1] == source):
            expected[doc_id], remaining = (
                passes + (2 * remaining >= size),
                remaining - size,
            )
    docs = frame(DOC_SIZES_SCHEMA, sorted(rows))
    weights_df = frame(WEIGHTS_SCHEMA, list(weights.items()))
    mixed_df = mix_sources(docs, weights_df, F.col("size"), share, seed=7)
    assert {row.doc_id: row.copies for row in mixed_df.collect()} == expected


def test_handles_duplicate_rows_and_column_name_collisions(frame):
    docs = frame(
        f"{DOC_SIZES_SCHEMA}, hash string, copies string",
        [(1, "a", 4, "kept", "stale")] * 2,
    )
    mixed_df = mix_sources(
        docs, frame(WEIGHTS_SCHEMA, [("a", 1.0)]), F.col("size"), share=9
    )
    assert (
        list(map(tuple, explode_copies(mixed_df).collect()))
        == [(1, "a", 4, "kept", 3, 8, 24.0)] * 6
    )


def test_empty_input_returns_no_rows(frame):
    docs = frame(DOC_SIZES_SCHEMA, [])
    assert (
        mix_sources(docs, assign_cyclic_weights(docs, [1]), F.col("size")).collect()
        == []
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(frame):
    sources = ["B", "a", "\uffff", "🙂", None]
    weights = dict(
        assign_cyclic_weights(frame("source string", sources * 2), [1, 2, 3]).collect()
    )
    assert weights == dict(zip(sources, [1, 2, 3, 1, 2]))


def test_query_includes_every_document_and_meets_targets(spark, sample_dir):
    docs = table_rows(sample_dir, "documents")
    weights = {
        source: 1 + n % 3
        for n, source in enumerate(sorted({d["source"] for d in docs}))
    }
    mixed_rows = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row["size"] for row in mixed_rows} == {
        doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs
    }
    assert all(row.taken == row.copies * row["size"] for row in mixed_rows)
    assert_meets_targets(mixed_rows, weights)
