import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.compare import assert_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    load_texts_by_id,
)
from tillwise.llm import queries
from tillwise.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    simhash_components,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2 and labels[
            left
        ] != labels[right]:
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(2, 1), (2, 10_000), (1, 1), (3, 100), (0, 256)]
)
def test_edges_match_brute_force_with_skewed_buckets(frame, distance, bucket_limit):
    rng = random.Random(distance)
    base_hash = rng.getrandbits(64)
    variable_bits = [0, 25, 50, 11, 36, 61, 5, 30, 63]
    fingerprints = {
        base_hash ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.5)
        for _ in range(700)
    }
    fingerprints |= {
        base_hash ^ sum(1 << bit for bit in rng.sample(range(64), 2))
        for _ in range(300)
    }
    fingerprints = list(fingerprints | {rng.getrandbits(64) for _ in range(100)})
    nodes = frame(
        "node long, fingerprint long", list(enumerate(map(signed, fingerprints)))
    )
    edges = find_hamming_edges(nodes, distance, bucket_limit).collect()
    actual = sorted(tuple(sorted(edge)) for edge in edges)
    pairs = combinations(range(len(fingerprints)), 2)
    assert actual == [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]


def test_components_are_transitive_and_handle_edge_cases(frame):
    rng = random.Random(1)
    words = generate_text(rng, 600).split()
    texts = EDGE_CASE_TEXTS * 2
    for _ in range(40):
        words[rng.randrange(600)] = generate_text(rng, 1)
        texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    labels = reference_components(fingerprints)
    rows += [rows[5], (None, texts[-1])]
    docs = frame(
        f"{DOCS_SCHEMA}, fingerprint string", [(*row, "clash") for row in rows]
    )
    expected = [
        (doc_id, signed(reference_simhash(text)), labels.get(doc_id))
        for doc_id, text in rows
    ]
    assert_rows(simhash_components(docs), expected)
    assert len(set(labels.values())) < len(set(fingerprints.values()))


def test_keeps_one_row_per_component(frame):
    rows = [(doc_id, "The same text", doc_id) for doc_id in range(3, 300)] + [
        (2, "the SAME\ttext", 0)
    ] * 2
    rows += [
        (1, None, 0),
        (400, "", 0),
        (401, "another text", 0),
        (None, "another text", 0),
    ]
    deduped = drop_near_duplicates(frame(f"{DOCS_SCHEMA}, component_id int", rows))
    assert_rows(deduped, [rows[-5], rows[-4], rows[-2], rows[-1]])


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_of_repeated_ids_is_order_independent(frame, step):
    rows = [
        (1, "b b", "x"),
        (1, "a a", "z"),
        (1, "a a", "y"),
        (2, "b b", "x"),
        (3, "c c", "x"),
    ]
    deduped = drop_near_duplicates(
        frame(f"{DOCS_SCHEMA}, row string", rows[::step]).coalesce(1)
    )
    assert_rows(deduped, [rows[2], rows[4]])


def test_small_duplicate_set_avoids_shuffling_texts(spark, tiny_dir):
    deduped = drop_near_duplicates(queries.read_table(spark, tiny_dir, "documents"))
    assert "Exchange hashpartitioning" not in get_physical_plan(deduped)


def test_empty_input_returns_no_components(frame):
    assert simhash_components(frame(DOCS_SCHEMA, [])).collect() == []


def test_query_matches_reference(spark, tiny_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in load_texts_by_id(tiny_dir).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in reference_components(fingerprints).items()
    ]
    assert_rows(queries.near_duplicate_groups(spark, tiny_dir), expected)
