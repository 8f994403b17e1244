import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
)
from tests.llm.plain_runs import reference_report, reference_runs, split_words
from tillwise.llm import periodic_runs, queries
from tillwise.llm.periodic_runs import collapse_runs

nested_repeats = st.recursive(
    st.lists(st.sampled_from("abc"), max_size=8),
    lambda children: st.builds(
        lambda prefix, unit, repeats, suffix: (prefix + unit * repeats + suffix)[:400],
        *(children, children, st.integers(1, 14), children),
    ),
)


def search(texts: list[str], min_words: int = 12) -> list[tuple]:
    results = periodic_runs._find_runs_in_batch(
        pa.array(texts, pa.string()), min_words
    ).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in results
    ]


def fibonacci_word(length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


@settings(deadline=None, max_examples=400)
@given(st.lists(nested_repeats, min_size=1, max_size=3), st.sampled_from([2, 3, 7, 12]))
def test_runs_match_brute_force(documents, min_words):
    texts = [" ".join(words) for words in documents]
    assert search(texts, min_words) == [
        reference_runs(split_words(text), min_words) for text in texts
    ]


def cut_in_place(text: str) -> str:
    runs, _ = reference_runs(split_words(text))
    dropped = {
        pos
        for start, size, period in runs
        for pos in range(start + period, start + size)
    }
    tokens = re.findall(r"\s*\S+|\s+", text, re.ASCII)
    return "".join(token for pos, token in enumerate(tokens) if pos not in dropped)


@settings(deadline=None, max_examples=200)
@given(st.lists(nested_repeats, min_size=1, max_size=3), st.integers())
def test_keep_layout_removes_only_repeats_and_their_leading_whitespace(documents, seed):
    rng = random.Random(seed)
    separators = [" ", "\n\n", "\t\v", "\f\r"]
    spaced = (
        "".join(f"{rng.choice(separators)}{word}é\x1c" for word in words)
        for words in documents
    )
    texts = [rng.choice([text, text[1:], f"{text} \n"]) for text in spaced]
    results = periodic_runs._find_runs_in_batch(
        pa.array(["before", *texts])[1:], 12, keep_layout=True
    )
    assert results.field("collapsed").to_pylist() == list(map(cut_in_place, texts))


def test_keep_layout_leaves_text_without_runs_unchanged(frame):
    repetitive_text = "Title\n\n" + "  buy it now\n" * 9 + "\nThe end\n"
    texts = [*EDGE_CASE_TEXTS, repetitive_text]
    results = collapse_runs(
        frame(DOCS_SCHEMA, list(enumerate(texts))), keep_layout=True
    ).collect()
    assert [row.collapsed for row in results] == [
        cut_in_place(text or "") for text in texts
    ]
    assert all(row.collapsed == (row.text or "") for row in results if not row.runs)
    assert results[-1].collapsed == "Title\n\n  buy it now\n\nThe end\n"


def test_detects_runs_with_nested_periods(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_SEED_ENDS_AT_ONCE", 5)
    texts = [
        " ".join((unit * 40)[:end] * 2)
        for unit in ("ab", "aab", "abcd")
        for end in range(80)
    ]
    texts += [fibonacci_word(1500), "a " * 200 + "b " + "a " * 200 + "b " + "a " * 150]
    assert search(texts) == [reference_runs(split_words(text)) for text in texts]


def test_run_requires_twelve_words_and_two_full_periods():
    unit = "a b c d e f g "
    results = search(
        ["x " * 11, "x " * 12, (unit * 2)[:-2], unit * 2, "x X " * 3 + "x " * 6]
    )
    assert [runs for runs, _ in results] == [[], [(0, 12, 1)], [], [(0, 14, 7)], []]


@pytest.mark.parametrize("period", [1, 2, 1000, 150_000])
def test_extend_call_count_is_bounded_for_long_runs(monkeypatch, period):
    extend, calls = periodic_runs._extend, []
    monkeypatch.setattr(
        periodic_runs, "_extend", lambda *args: calls.append(1) or extend(*args)
    )
    unit = " ".join(map(str, range(period)))
    text = f"before {f'{unit} ' * (300_000 // period)}after"
    assert search([text]) == [([(1, 300_000, period)], f"before {unit} after")]
    assert len(calls) < 15


def test_preserves_edge_case_and_duplicate_rows_without_shuffle(frame):
    line = generate_text(random.Random(1), 30)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{line}\n{line}\t{line}",
        "é\u00a0 🙂\x1c " * 9,
        line,
        line,
    ]
    rows = [*enumerate(texts), (None, "ha " * 20), (None, "ha " * 20)]
    docs = frame(
        f"{DOCS_SCHEMA}, runs int, row int, found int",
        [(*row, 1, 2, 3) for row in rows],
    )
    result_df = collapse_runs(docs)
    actual = [
        (r.doc_id, r.row, list(map(tuple, r.runs)), r.collapsed)
        for r in result_df.collect()
    ]
    assert actual == [
        (doc_id, 2, *reference_runs(split_words(text))) for doc_id, text in rows
    ]
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("search(") == 1
    )


def test_report_selects_earliest_longest_run(frame):
    texts = [*EDGE_CASE_TEXTS, "a " * 12 + "b c " * 7 + "d " * 14, fibonacci_word(300)]
    report_df = queries.summarise_periodic_runs(
        frame(DOCS_SCHEMA, list(enumerate(texts)))
    )
    assert_rows(
        report_df,
        [
            (doc_id, *reference_report(split_words(text)))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert report_df.collect()[-2][1:6] == (3, 12, 14, 2, 7000)
    assert report_df.first()[1:] == (
        0,
        *[None] * 4,
        *[hashlib.sha256().hexdigest()] * 2,
    )


def test_empty_input_returns_no_rows(frame):
    assert collapse_runs(frame(DOCS_SCHEMA, [])).collect() == []
