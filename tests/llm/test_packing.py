import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, load_texts_by_id
from tillwise.llm import queries
from tillwise.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_best_fit,
)
from tillwise.llm.pretokens import resolve_tokenizer_path

PIECES_SCHEMA = "doc_id long, start long, length long"


def reference_best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted bin loads from best-fit decreasing, placing one chunk at a time."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def get_validated_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def reference_pieces(rows, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    chunks = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunks[
                doc_id, start, len(ids), ids[start : start + capacity].tobytes()
            ] += 1
    return chunks


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 40))
def test_histogram_plan_matches_sequential_best_fit(data, capacity):
    lengths = sorted(
        data.draw(st.lists(st.integers(1, capacity), max_size=120)), reverse=True
    )
    placements = {}
    for step in plan_best_fit(Counter(lengths), capacity):
        for index in range(step.sequences * step.each):
            sequence, slot = divmod(index, step.each)
            placement = (
                step.first_sequence + sequence,
                step.offset + slot * step.length,
                step.length,
            )
            placements[step.first_rank + index] = placement
    assert [placements[rank + 1][2] for rank in range(len(placements))] == lengths
    assert get_validated_loads(list(placements.values())) == reference_best_fit_loads(
        lengths, capacity
    )


def test_edge_case_documents_round_trip_through_sequences(frame):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "no id"),
        (99, "a " * 63),
    ]
    docs = frame(f"{DOCS_SCHEMA}, length string", [(*row, "clash") for row in rows])
    packed_df = pack_pieces(
        chunk_documents(docs, resolve_tokenizer_path(queries.TOKENIZER), 2, 64), 64
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 64).collect()
    }

    def read_token_bytes(chunk) -> bytes:
        return bytes(
            sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length]
        )

    actual = Counter(
        (c.doc_id, c.start, c.doc_tokens, read_token_bytes(c)) for c in chunks
    )
    assert actual == reference_pieces(rows, 64)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(frame):
    rows = [(n, 0, n, bytes(4 * n)) for n in (3, 4, 8)]
    packed_df = frame("sequence_id long, offset long, length long, ids binary", rows)
    sequences = sorted(assemble_sequences(packed_df, 7, 8).collect())
    padded = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert padded == [[0, 0, 0, 7, 7, 7, 7, 7], [0] * 4, [0] * 8]


def test_packing_skewed_lengths_is_independent_of_partitioning(frame):
    rows = [(i, 0, 3 if i % 3 else 1 + i % 10, "clash", i) for i in range(900)]
    chunks_df = frame(f"{PIECES_SCHEMA}, offset string, serial long", rows)
    baseline, repartitioned = (
        sorted(pack_pieces(chunks_df.repartition(n), 10).collect()) for n in (1, 5)
    )
    assert baseline == repartitioned and all(
        row.serial == row.doc_id for row in baseline
    )
    loads = get_validated_loads(
        [(row.sequence_id, row.offset, row.length) for row in baseline]
    )
    assert loads == reference_best_fit_loads([row[2] for row in rows], 10)


def test_empty_input_returns_no_rows(frame):
    assert (
        pack_pieces(queries.build_document_chunks(frame(DOCS_SCHEMA, []))).collect()
        == []
    )


def test_rejects_oversized_and_null_length_chunks(frame):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(frame(PIECES_SCHEMA, [(1, 0, 11), (2, 0, None), (3, 0, 10)]), 10)


def test_query_packs_every_token_once_using_best_fit(spark, sample_dir):
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens)
        for doc_id, start, doc_tokens, ids in reference_pieces(
            load_texts_by_id(sample_dir).items(), 4096
        )
    )
    loads = get_validated_loads([(c.sequence_id, c.offset, c.length) for c in chunks])
    assert loads == reference_best_fit_loads([chunk.length for chunk in chunks], 4096)
    assert sum(loads) > 0.99 * 4096 * len(loads)
