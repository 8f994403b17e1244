"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    load_texts_by_id,
)
from tillwise.llm import bit_filter, pii, queries
from tillwise.llm.pii import compute_disclosure_scores, find_entities, sanitise


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    weighted = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(match)))
    )
    return 16 <= len(extract_digits(match)) <= 19 and sum(weighted) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_sanitise(texts: list[str], context_words: int) -> list[list[tuple]]:
    """Return each text's (start, end, kind, replacement) spans from brute-force term and pair counts."""

    def tokenize(text: str) -> list[tuple[int, int, str]]:
        matches = regex.finditer(r"[\p{L}\p{N}\p{M}]+", text)
        return [
            (*match.span(), match[0].lower().replace("ς", "σ")) for match in matches
        ]

    def generalise(term: str) -> str:
        return f"{term[: min(len(term) // 2, 3)]}*"

    def extract_terms(tokens: list[tuple]) -> set[str]:
        return {form for *_, term in tokens for form in (term, generalise(term))}

    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    words_by_doc = []
    for text in texts:
        masked, contexts = list(text), {}
        for _, start, end in reference_spans(text):
            masked[start:end] = " " * (end - start)
        words_by_doc.append(words := tokenize("".join(masked)))
        for kind, start, end in reference_spans(text):
            match, pos = text[start:end].lower(), sum(word[0] < start for word in words)
            entity = kind, (
                match if kind in ("email", "ip") else str(extract_digits(match))
            )
            contexts.setdefault(entity, set()).update(
                extract_terms(words[max(pos - context_words, 0) : pos + context_words])
            )
        term_counts.update(extract_terms(words + tokenize(text)))
        entity_counts.update(contexts.keys())
        pair_counts.update(
            (entity, term) for entity in contexts for term in contexts[entity]
        )
    risky_terms = {
        term
        for (entity, term), count in pair_counts.items()
        if 1
        - math.log(term_counts[term] / count)
        / math.log(len(texts) / entity_counts[entity])
        > 0.9
    }
    replacements = {
        term: "[TERM]" if generalise(term) in risky_terms else generalise(term)
        for term in risky_terms
    }
    return [
        sorted(
            [
                (start, end, kind, f"[{kind.upper()}]")
                for kind, start, end in reference_spans(text)
            ]
            + [
                (start, end, "term", replacements[term])
                for start, end, term in words
                if term in replacements
            ]
        )
        for text, words in zip(texts, words_by_doc)
    ]


def rewritten(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for start, end, _, replacement in spans:
        parts = [*parts, text[offset:start], replacement]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


@pytest.mark.parametrize(
    ("stretch_length", "common_share"), [(1 << 17, 0), (60, 0.002), (1, 1)]
)
def test_spans_match_reference_for_any_chunk_size(
    frame, monkeypatch, stretch_length, common_share
):
    monkeypatch.setattr(pii, "_COMMON_SHARE", common_share)
    rng = random.Random(3)
    entities = ["q@example.org", "10.0.0.7", "+1 (555) 010-0199", "4111 1111 1111 1111"]
    separators = [
        *"    ,.\n-",
        "; ;;, , ,,",
        " ΟΔΟΣ.Α ",
        " 𐐷𐐷🙂İz ",
        " +1 192.168.10.1,",
    ]

    def generate_document() -> str:
        doc_entities = [*entities, f"p{rng.randrange(30)}@example.org"]
        fragments = [
            generate_text(rng, 1, rng.choice([20, 5000])) for _ in range(30)
        ] + rng.choices(doc_entities, k=4)
        return "".join(
            fragment + rng.choice(separators)
            for fragment in rng.sample(fragments, rng.randrange(34))
        )

    texts = [generate_document() for _ in range(150)]
    texts += [*texts[:20], *filter(None, EDGE_CASE_TEXTS[:11])]
    docs = frame(DOCS_SCHEMA, list(enumerate(texts)))
    actual = sorted(
        sanitise(docs, context_words=3, stretch_length=stretch_length).collect()
    )
    expected = reference_sanitise(texts, 3)
    assert [list(map(tuple, row.pii_spans)) for row in actual] == expected
    assert [row.text for row in actual] == list(map(rewritten, texts, expected))
    assert sum(span[2] == "term" for spans in expected for span in spans) > 50


def get_shuffle_write_metrics(spark) -> tuple[int, int]:
    """Return the total shuffle records and bytes written by the current job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    job_ids = tracker.getJobIdsForGroup(
        spark.sparkContext.getLocalProperty("spark.jobGroup.id")
    )
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )


@pytest.mark.parametrize("filter_words", [1 << 20, 1])
def test_most_words_and_texts_are_not_shuffled(
    spark, frame, configured, monkeypatch, filter_words
):
    monkeypatch.setattr(bit_filter, "_MOST_WORDS", filter_words)
    rng = random.Random(4)
    texts = [generate_text(rng, 500, 300) for _ in range(1000)]
    texts[0] += "".join(f" Quintero{n} q{n}@example.org" for n in range(100))
    docs = frame(DOCS_SCHEMA, list(enumerate(texts)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"sanitise-{filter_words}")
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sum(len(row.pii_spans) for row in sanitise(docs).collect()) == 200
    shuffle_records, shuffle_bytes = get_shuffle_write_metrics(spark)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0 < shuffle_records < 500_000 / 20 and shuffle_bytes < sum(map(len, texts)) / 8
    )


def test_entities_match_reference_on_adversarial_text(frame):
    rng = random.Random(1)
    fragments = [
        *"@@..  -+_(é🙂\n",
        "a@b.cd",
        "1.2.3.4",
        "0255",
        "256",
        "+1 555",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    actual = frame("text string", texts).select("text", find_entities(F.col("text")))
    for text, spans in actual.collect():
        assert sorted((s.kind, s.start, s.end) for s in spans) == sorted(
            reference_spans(text)
        )


def test_handles_long_runs_and_many_matches(frame):
    texts = ["a" * 300_000 + "@", "1 " * 200_000, "7" * 300_000, "a@b" + ".c" * 100_000]
    docs = frame(DOCS_SCHEMA, list(enumerate([*texts, "é 10.0.0.1 " * 20_000])))
    sanitised = [row.text for row in sanitise(docs).orderBy("doc_id").collect()]
    assert sanitised == [*texts[:3], "[EMAIL]", "* [IP] " * 20_000]


@pytest.fixture(scope="module")
def letters(frame):
    """Documents where two rare terms co-occur with one email. "Quintero" shares a prefix with a common word."""
    rng = random.Random(2)
    request = "write to Quintero of Zyxwood at q@example.org now"
    texts = [f"{generate_text(rng, 8, 20)} {request}" for _ in range(6)]
    texts += [
        "ask 🙂 QUINTERO",
        "\ufeffcall +1 192.168.10.1\ufeff now",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"write to a quieter {generate_text(rng, 8, 20)} of mine at home now"
        for _ in range(200)
    ]
    rows = [*enumerate(texts), (None, "mail z@example.org"), (8, texts[8])]
    return frame(
        f"{DOCS_SCHEMA}, base int, pii_spans int", [(*row, 1, 2) for row in rows]
    )


def test_generalises_or_redacts_risky_terms_and_preserves_clean_texts(letters):
    before = letters.collect()
    after = sanitise(letters).collect()
    texts = {row.doc_id: row.text for row in before}
    sanitised = {row.doc_id: row for row in after}
    assert len(after) == len(before) and all(row.base == 1 for row in after)
    for doc_id in range(6):
        prefix = texts[doc_id].partition("Quintero")[0]
        assert sanitised[doc_id].text == f"{prefix}qui* of [TERM] at [EMAIL] now"
        matches = [
            texts[doc_id][span.start : span.end] for span in sanitised[doc_id].pii_spans
        ]
        assert matches == ["Quintero", "Zyxwood", "q@example.org"]
    assert sanitised[6].text == "ask 🙂 qui*"
    # "call" and "mail" occur nowhere else, so each could re-identify its entity.
    assert sanitised[7].text == "\ufeffca* [PHONE][IP]\ufeff now"
    assert sanitised[None].text == "ma* [EMAIL]"
    for doc_id in texts.keys() - {*range(8), None}:
        assert (sanitised[doc_id].text, sanitised[doc_id].pii_spans) == (
            texts[doc_id],
            [],
        )


def test_sanitises_all_risky_terms_in_long_text(frame):
    people = range(20_000)
    directory = " ".join(f"Name{n:05} İzmir{n:05} p{n}@example.org;" for n in people)
    docs = frame(
        DOCS_SCHEMA,
        [(1, directory), (2, directory), *((n, "namely") for n in range(3, 50))],
    )
    sanitised = sanitise(docs, context_words=2).filter("doc_id = 1").first().text
    assert sanitised == " ".join("nam* [TERM] [EMAIL];" for _ in people)


def test_masking_can_include_texts_without_entities(letters):
    assert (
        sanitise(letters, everywhere=True).filter("doc_id = 6").first().text
        == "ask 🙂 qui*"
    )


def test_masking_can_be_limited_to_texts_with_entities(letters):
    sanitised = {
        row.doc_id: row.text for row in sanitise(letters, everywhere=False).collect()
    }
    assert (
        sanitised[0].endswith("qui* of [TERM] at [EMAIL] now")
        and sanitised[6] == "ask 🙂 QUINTERO"
    )


def test_query_masks_risky_terms_in_texts_without_entities(spark, letters, tmp_path):
    letters.write.parquet(str(tmp_path / "documents.parquet"))
    row = queries.personal_data_spans(spark, str(tmp_path)).filter("doc_id = 6").first()
    assert (row.spans, row.sanitised_text) == ("term:6:14", "ask 🙂 qui*")


@pytest.mark.parametrize("order", [1, -1])
def test_context_window_spans_ten_words_excluding_entities(frame, order):
    lines = [
        ["Beyond", "Quintero", f"10.0.0.{n}", *["and"] * 9, "q@example.org"]
        for n in range(6)
    ]
    texts = [" ".join(line[::order]) for line in lines] + ["this and that"] * 50
    sanitised = (
        sanitise(frame(DOCS_SCHEMA, list(enumerate(texts))))
        .filter("doc_id < 6")
        .collect()
    )
    expected = ["Beyond", "[TERM]", "[IP]", *["and"] * 9, "[EMAIL]"]
    assert [row.text for row in sanitised] == [" ".join(expected[::order])] * 6


def test_context_includes_word_directly_adjacent_to_entity(frame):
    texts = ["Quintero10.0.1.1", *(f"host10.0.0.{n}" for n in range(20))]
    sanitised = (
        sanitise(frame(DOCS_SCHEMA, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    assert [row.text for row in sanitised] == ["[TERM][IP]", *["host[IP]"] * 20]


def test_disclosure_score_is_pmi_over_information_content(frame):
    counts = [("c", None, 3), ("c", "t", 2), ("c", "once", 1)]
    mentions = frame("entity string, term string, together long", counts)
    terms = frame("term string, with_term long", [("t", 5), ("once", 1)])
    scored = compute_disclosure_scores(mentions, terms, documents=100, min_support=2)
    ((entity, term, score),) = scored.collect()
    pmi = math.log((2 / 100) / (3 / 100 * 5 / 100))
    assert (entity, term, score) == ("c", "t", pytest.approx(pmi / -math.log(3 / 100)))


def test_25_mb_text_fits_in_small_heap(tmp_path):
    rng = random.Random(5)
    page = f"{generate_text(rng, 20_000)}. Write to Quintero at q@example.org or 10.0.0.7,\n"
    texts = [
        page * (25_000_000 // len(page)),
        *(generate_text(rng, 20_000) for _ in range(5)),
    ]
    pq.write_table(
        pa.table({"doc_id": range(6), "text": texts}), tmp_path / "documents.parquet"
    )
    script = f"""
from tillwise.llm.queries import personal_data_spans
from tillwise.session import build_session
settings = {{"spark.driver.memory": "1800m", "spark.sql.shuffle.partitions": "4"}}
found = personal_data_spans(build_session("long", "local[4]", settings), {str(tmp_path)!r})
found.write.parquet({str(tmp_path / "found")!r})
"""
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[2]
    )
    longest_doc = pq.read_table(tmp_path / "found").sort_by("doc_id").to_pylist()[0]
    assert longest_doc["n_email"] == longest_doc["n_ip"] == texts[0].count("Quintero")
    assert "Quintero" not in longest_doc["sanitised_text"]
    assert f"ip:{len(texts[0]) - 10}:{len(texts[0]) - 2}" in longest_doc["spans"]


def test_empty_input_returns_no_rows(frame):
    assert sanitise(frame(DOCS_SCHEMA, [])).collect() == []


def test_query_lists_base_spans_first(spark, sample_dir):
    texts = load_texts_by_id(sample_dir)
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert re.fullmatch(rf"{serialised_spans}(,term:\d+:\d+)*", row.spans)
