from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    load_texts_by_id,
)
from tillwise.llm import queries
from tillwise.llm.pretokens import CachedEncoder, resolve_tokenizer_path
from tillwise.llm.token_counts import count_tokens

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"  \n\t\r\x0b\x1f\x85\xa0\u2003\u3000\u0301'sAΣİé1!.,)<«…",
    "'ll",
    "<|endoftext|>",
]
FRAGMENTS += [
    " J\u030c",
    "\nJam",
    " Éclair",
    " 漢字",
    " İzmir",
    " ΟΔΟΣ",
    " 𐐷a",
    "<|ENDOFTEXT|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> CachedEncoder:
    return CachedEncoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_token_count(name: str, text: str | None) -> int:
    return len(library(name).encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text())
def test_pretokenization_preserves_token_ids(name, text):
    assert encoder(name).agrees_with_tokenizer(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_batched_texts_are_tokenized_independently(name):
    texts = ["end\n\n", "Next", " ", "word"]
    expected = library(name).encode_batch(texts, add_special_tokens=False)
    assert encoder(name).encode(pa.array(texts))[0].tolist() == [
        i for e in expected for i in e.ids
    ]


@pytest.mark.parametrize(
    ("name", "table_size"),
    [(TOKENIZER_FILES[0], 1000), (TOKENIZER_FILES[0], 0), (TOKENIZER_FILES[1], 5)],
)
def test_counts_match_reference_for_every_lookup_tier(frame, name, table_size):
    prefixes = ["abcdefghijklmnopqrs"[:length] for length in range(19)]
    similar_words = " ".join(
        prefix + suffix for prefix in prefixes for suffix in ("", "\0", "q")
    )
    rows = [(None, text, "stale") for text in [*EDGE_CASE_TEXTS, similar_words] * 2]
    docs = frame(f"{DOCS_SCHEMA}, n_tokens string", rows)
    actual = count_tokens(docs, resolve_tokenizer_path(name), table_size=table_size)
    assert_rows(
        actual, [(None, text, reference_token_count(name, text)) for _, text, _ in rows]
    )
    assert "Exchange" not in get_physical_plan(actual)


def test_empty_input_returns_no_counts(frame):
    assert (
        count_tokens(
            frame(DOCS_SCHEMA, []), resolve_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


def test_rejects_tokenizer_that_merges_across_whitespace(frame, tmp_path):
    tokenizer = Tokenizer(library(TOKENIZER_FILES[1]).model)
    tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="white space"):
        count_tokens(frame(DOCS_SCHEMA, []), str(tmp_path / "unsplit.json"))


def test_query_counts_tokens_for_every_document(spark, sample_dir):
    texts = load_texts_by_id(sample_dir)
    counts = {
        doc_id: reference_token_count(queries.TOKENIZER, text)
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert_rows(queries.document_token_counts(spark, sample_dir), expected)
