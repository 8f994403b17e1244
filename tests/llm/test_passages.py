import hashlib
import os.path
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    load_texts_by_id,
)
from tillwise.llm import parcels, queries
from tillwise.llm.anchors import find_candidate_passages
from tillwise.llm.passages import remove_repeated_passages
from tillwise.llm.suffix_arrays import (
    build_lcp_array,
    compute_merge_order,
    build_suffix_array,
)

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 255]), max_size=150).map(bytes)


def reference_results(rows: list[tuple], window: int) -> list[tuple]:
    encoded_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for sort_id, data in sorted(encoded_docs):
        for pos in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[pos : pos + window], sort_id)
    results = []
    for (doc_id, _), (sort_id, data) in zip(rows, encoded_docs):
        mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if min_id_by_window[data[pos : pos + window]] < sort_id:
                mask[pos : pos + window] = b"x" * window
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(data), [m.span() for m in re.finditer(b"x+", mask)], deduped)
        )
    return sorted(results, key=repr)


def collect_sorted_results(df) -> list[tuple]:
    rows = [
        (doc_id, size, list(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in df.collect()
    ]
    return sorted(rows, key=repr)


@settings(deadline=None, max_examples=300)
@given(small_alphabet_bytes, st.integers(1, 3), st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, depth):
    text = pattern * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos : pos + depth]
    )
    suffixes = [text[pos : pos + depth] for pos in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(min_size=2, max_size=2)).map(sorted), max_size=9))
def test_merging_sorted_runs_matches_full_sort(sorted_runs):
    strings = [string for run in sorted_runs for string in run]
    order = compute_merge_order(
        np.array(strings, "S2"), np.array(list(map(len, sorted_runs)), int)
    )
    assert [strings[index] for index in order] == sorted(strings)


@pytest.mark.parametrize(
    ("window", "sizes"),
    [
        (50, {"chunk_bytes": 1 << 20}),
        (50, {"chunk_bytes": 8000, "shard_bytes": 3000}),
        (7, {"chunk_bytes": 30000, "shard_bytes": 9000}),
        (50, {"chunk_bytes": 5000, "fan_out": 3, "lane_copies": 20}),
        (
            7,
            {"chunk_bytes": 30000, "shard_bytes": 9000, "fan_out": 2, "lane_copies": 1},
        ),
    ],
)
def test_matches_brute_force_regardless_of_sharding(frame, window, sizes):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 9)
    long_text = generate_text(rng, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[5000:] + long_text[:4000],
    ]
    texts += [
        f"{generate_text(rng, 3, 2)} {boilerplate} {generate_text(rng, 30, 40)}"
        for _ in range(300)
    ]
    rows = list(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))
    rows += [
        rows[24],
        (None, long_text[:200]),
        (None, "only here " * 9),
        (rows[0][0], boilerplate),
    ]
    deduped_df = remove_repeated_passages(frame(DOCS_SCHEMA, rows), window, **sizes)
    assert collect_sorted_results(deduped_df) == reference_results(rows, window)
    assert "ReusedExchange" in get_physical_plan(
        deduped_df
    ) and "rangepartitioning" not in get_physical_plan(deduped_df)


@pytest.mark.parametrize("groups", [30, 300])
def test_all_to_all_shuffle_row_count_is_linear_in_group_count(spark, groups):
    dtype = np.dtype([("sender", "<u4"), ("to", "<u4")])

    def emit_to_all_groups(rows) -> np.ndarray:
        return np.array(
            [(rows["id"][0].as_py(), dest) for dest in range(groups)], dtype
        )

    blocks = parcels.pack_shuffle_blocks(
        spark.range(groups).groupBy("id"), emit_to_all_groups, dtype, "to", groups, 7
    )
    blocks = blocks.toArrow()
    records = parcels.unpack(blocks, dtype)
    assert (
        len(blocks) <= 7 * groups
        and len(np.unique(records)) == len(records) == groups**2
    )
    block_sizes = [len(field) // 4 for field in blocks["to"].to_pylist()]
    assert np.array_equal(
        np.repeat(blocks["stop"].to_numpy(), block_sizes), records["to"]
    )


def test_high_frequency_passage_is_split_into_balanced_buckets(frame):
    passage = generate_text(random.Random(2), 30).encode()
    chunked_df = frame(
        "chunk long, doc long, body binary", [(n % 8, n, passage) for n in range(400)]
    )
    counts_df = (
        find_candidate_passages(chunked_df, 50, 8, fan_out=8, lane_copies=100)
        .groupBy("home")
        .count()
    )
    assert [
        bucket < 0 and 70 < count < 130 for bucket, count in counts_df.collect()
    ] == [True] * 4


def test_match_requires_full_window_within_one_document(frame):
    text = "".join(map(chr, range(33, 127)))
    rows = [(1, text[:49]), (2, text[49:]), (3, text), (4, text[1:51]), (5, text[:49])]
    deduped_df = remove_repeated_passages(frame(DOCS_SCHEMA, rows))
    removed_spans = {
        doc_id: spans for doc_id, _, spans, _ in collect_sorted_results(deduped_df)
    }
    assert removed_spans == {1: [], 2: [], 3: [], 4: [(0, 50)], 5: []}


@pytest.mark.parametrize("rows", [[], [(1, None, 7, "x")]])
def test_handles_empty_input_null_text_and_column_name_collisions(frame, rows):
    docs = frame(f"{DOCS_SCHEMA}, chunk int, kept string", rows)
    assert collect_sorted_results(remove_repeated_passages(docs)) == [
        (1, 0, [], b"")
    ] * len(rows)


def test_query_counts_and_digests_match_brute_force(spark, tiny_dir):
    expected = {
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_results(
            list(load_texts_by_id(tiny_dir).items()), 50
        )
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, tiny_dir).collect()))
        == expected
    )
