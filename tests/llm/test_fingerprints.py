import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tillwise.llm import queries
from tillwise.llm.fingerprints import (
    signature_similarity,
    hash_kmer_occurrences,
    order_minhash,
    signature_to_hex,
)


def splitmix64(value: int) -> int:
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_kmer_hashes(text: str | None, k: int) -> list[int]:
    """Hash each k-mer together with its occurrence index, in text order."""
    data = (text or "").encode().ljust(k, b"\xff")
    counts = Counter()
    hashes = []
    for pos in range(len(data) - k + 1):
        state = 0
        for offset in range(0, k, 8):
            state ^= int.from_bytes(
                data[pos : pos + k][offset : offset + 8].rjust(8, b"\0"), "little"
            )
            state = (state ^ state >> 32) * 0xBF58476D1CE4E5B9 % 2**64
        hashes.append(splitmix64(counts[state >> 32] << 32 | state >> 32))
        counts[state >> 32] += 1
    return hashes


def reference_fingerprint(
    text: str | None, k: int, tuple_size: int, slots: int
) -> list[int]:
    """For each slot, sort all k-mers and hash the first `tuple_size` of them in text order."""
    kmers = reference_kmer_hashes(text, k)
    signature = []
    for slot in range(slots):

        def sort_key(pos: int) -> tuple[int, int]:
            stride = (kmers[pos] & 0xFFFFFFFF) >> 16 | 1
            return (slot - kmers[pos]) * pow(stride, -1, slots) % slots, kmers[pos]

        digest = 0
        for pos in sorted(sorted(range(len(kmers)), key=sort_key)[:tuple_size]):
            digest = splitmix64(digest ^ kmers[pos])
        signature.append((digest + 2**31) % 2**32 - 2**31)
    return signature


def compute_similarities(frame, pairs: list[tuple[str, str]], **options) -> list[float]:
    left, right = (order_minhash(F.col(name), **options) for name in ("one", "other"))
    scores_df = frame("one string, other string", pairs).select(
        signature_similarity(left, right)
    )
    return [value for (value,) in scores_df.collect()]


@pytest.mark.parametrize(
    ("k", "tuple_size", "slots"), [(8, 2, 16), (3, 3, 8), (11, 1, 4)]
)
def test_signatures_match_per_slot_sort_reference(frame, k, tuple_size, slots):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 200), EDGE_CASE_TEXTS[5]]
    docs = frame(DOCS_SCHEMA, [(None, text) for text in texts]).coalesce(2)
    signatures_df = docs.select("text", order_minhash(docs.text, k, tuple_size, slots))
    for text, signature in signatures_df.collect():
        assert signature == reference_fingerprint(text, k, tuple_size, slots)


def test_chunked_processing_matches_full_text_signature(frame):
    texts = [generate_text(random.Random(4), 80_000, vocabulary=300), "ab" * 140_000]
    docs = frame("text string", texts)
    for text, signature in docs.select(
        "text", order_minhash(docs.text, 8, 3, 2)
    ).collect():
        assert signature == reference_fingerprint(text, 8, 3, 2)


def test_repeated_kmers_get_distinct_hashes_within_each_text():
    row_indices, _, hashes = hash_kmer_occurrences(pa.array(["aaaaa", "aaa"]), 2)
    long_hashes = set(hashes[row_indices == 0])
    short_hashes = set(hashes[row_indices == 1])
    assert (
        len(long_hashes) == 4 and len(short_hashes) == 2 and short_hashes < long_hashes
    )


def test_similarity_decreases_with_edit_rate(frame):
    rng = random.Random(2)
    text = generate_text(rng, 800)
    edits = [
        "".join("#" if rng.random() < rate else c for c in text)
        for rate in (0, 0.005, 0.03)
    ]
    pairs = [(text, other) for other in [*edits, generate_text(rng, 800)]]
    identical, light_edit, heavy_edit, unrelated = compute_similarities(frame, pairs)
    assert 1 == identical > light_edit > heavy_edit > 0.1 > unrelated


def test_kmer_tuples_detect_reordering_that_single_kmers_miss(frame):
    rng = random.Random(3)
    lines = [generate_text(rng, 100) for _ in range(10)]
    pair = [("\n".join(lines), "\n".join(reversed(lines)))]
    assert compute_similarities(frame, pair, tuple_size=1)[0] > 0.9
    assert compute_similarities(frame, pair, tuple_size=2)[0] < 0.35


def test_similarity_handles_null_text_and_empty_input(frame):
    assert compute_similarities(frame, [(None, ""), ("", "a"), ("a", "b")]) == [1, 0, 0]
    assert compute_similarities(frame, []) == []


def test_signature_is_encoded_as_fixed_width_hex(spark):
    assert (
        spark.range(1).select(signature_to_hex(F.lit([10, -1]))).first()[0]
        == "0000000affffffff"
    )


def test_query_scores_edited_text_above_unrelated_text(frame):
    text, other = (generate_text(random.Random(seed), 400) for seed in (5, 6))
    rows = [(1, text, text[:1500] + other[:1500], other), (None, None, None, "")]
    versions_df = frame(f"{DOCS_SCHEMA}, edited string, next string", rows)
    edited, empty = queries.compute_edit_similarity(versions_df).collect()
    assert edited.n_chars == len(text) and 1 > edited.near_edited > edited.near_next
    assert edited.edited_sha256 == hashlib.sha256(rows[0][2].encode()).hexdigest()
    assert empty.fingerprint == empty.edited_fingerprint and empty.near_next == 1
