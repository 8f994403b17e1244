import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    table_rows,
    load_texts_by_id,
)
from tillwise.llm import queries, toxicity
from tillwise.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def collect_scores(frame, model, texts: list[str | None]) -> list[float]:
    return [
        s
        for (s,) in frame("text string", texts)
        .select(model.score(F.col("text")))
        .collect()
    ]


@cache
def bucket_of(gram: str) -> int:
    state = (ord(gram[0]) * 0x9E3779B1 + ord(gram[1])) * 0x9E3779B1 % 2**32
    for character in gram[2:]:
        state = (state ^ state >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
    return state >> 10


def plain_counts(text: str | None) -> dict[int, int]:
    words = [
        f" {word} "
        for word in re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    ]
    ngrams = (
        w[i : i + n] for w in words for n in range(3, 10) for i in range(len(w) - n + 1)
    )
    return {
        bucket: min(count, 3)
        for bucket, count in Counter(map(bucket_of, ngrams)).items()
    }


def reference_fit(
    texts: list[str], labels: list[int]
) -> tuple[dict[int, float], float]:
    """Compute log-count ratios, then fit a dense logistic regression by projected gradient descent."""
    vectors = list(map(plain_counts, texts))
    counts = [Counter(), Counter()]
    ratios = {}
    for vector, label in zip(vectors, labels):
        counts[label].update(vector)
    toxic_prior = (counts[1].total() + 1) / (counts[0].total() + counts[1].total() + 2)
    for bucket in sorted(counts[1]):
        observed = np.array([class_counts[bucket] for class_counts in counts])
        priors = np.array([1 - toxic_prior, toxic_prior])
        g_statistic = (
            2 * observed @ np.log(np.maximum(observed, 1) / (observed.sum() * priors))
        )
        (ratio,) = np.diff(np.log1p(observed / priors))
        if g_statistic >= 15 and ratio > 2.5:
            ratios[bucket] = ratio
    features = np.array(
        [[vector.get(b, 0) * r for b, r in ratios.items()] for vector in vectors]
    )
    weights, intercept, step_size = (
        np.zeros(len(ratios)),
        0.0,
        2 / np.linalg.norm(features, 2) ** 2,
    )
    for _ in range(100_000):
        errors = 1 / (1 + np.exp(-features @ weights - intercept)) - labels
        weights = np.maximum(weights - step_size * (errors @ features + 5 * weights), 0)
        intercept -= 2 * errors.mean()
    return {b: r * weight for (b, r), weight in zip(ratios.items(), weights)}, intercept


@pytest.fixture(scope="module")
def training(frame):
    """Documents and labels where one text in five has words with the synthetic toxic stem "grack"."""
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        words = generate_text(rng, rng.randrange(10, 200)).split()
        words += [
            f"grack{rng.choice(['s', 'er', 'ing'])}"
            for _ in range(3 * (doc_id % 5 == 0))
        ]
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    rows += [*enumerate(EDGE_CASE_TEXTS, 1001), (None, "no id"), rows[0]]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (1001 + n, 0) for n in range(12)
    ]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (5000, 1)]
    return frame(
        f"{DOCS_SCHEMA}, label string", [(*row, "clash") for row in rows]
    ), frame(LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_flags_toxic_stem_with_unseen_suffixes_but_not_clean_texts(frame, model):
    rng = random.Random(2)
    clean = [
        generate_text(rng, n_words) for n_words in (1, 20, 200, 20_000)
    ] + EDGE_CASE_TEXTS
    toxic = [f"{generate_text(rng, 40)} GRACKLY, grackish grackful!"]
    toxic += [f"{generate_text(rng, 9000)} {'gracks ' * 60}"]
    assert (
        max(collect_scores(frame, model, clean))
        < 0.5
        < min(collect_scores(frame, model, toxic))
    )


def test_score_depends_only_on_text(frame, model):
    scores = collect_scores(frame, model, [None, "", "grack", "x" * 100_000, "grack"])
    assert (
        scores[0] == scores[1]
        and scores[2] == scores[4]
        and all(0 <= s <= 1 for s in scores)
    )


def test_clean_padding_does_not_lower_score(frame, model):
    toxic_text = "gracks and gracking"
    padding = generate_text(random.Random(4), 30_000)
    toxic_score, padded_score, clean_score = collect_scores(
        frame, model, [toxic_text, f"{padding} {toxic_text} {padding}", padding]
    )
    assert clean_score < 0.5 < toxic_score <= padded_score


def test_ngram_counts_are_capped_at_three_even_in_long_words(frame):
    uniform_model = ToxicityModel(
        np.arange(1 << 22), np.full(1 << 22, 2.0**-20, np.float32), 0.0
    )
    word = "".join(random.Random(5).choices("abcdé", k=270_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *(word[:length] for length in (9, 131_070, 131_071, 131_072, 270_000)),
    ]
    margins = np.array([sum(plain_counts(text).values()) for text in texts]) * 2.0**-20
    scored = (
        frame("text string", texts)
        .coalesce(1)
        .select(uniform_model.score(F.col("text")))
    )
    assert [s for (s,) in scored.collect()] == pytest.approx(
        1 / (1 + np.exp(-margins)), abs=1e-12
    )


def test_fitted_model_matches_reference(frame):
    rng = random.Random(6)
    labels = [int(doc_id % 4 == 0) for doc_id in range(160)]
    toxic_words = [
        rng.choices(["gracks", "zonker"], k=rng.randrange(5) * label)
        for label in labels
    ]
    texts = [" ".join([generate_text(rng, 30), *words]) for words in toxic_words]
    fitted = fit_toxicity(
        frame(DOCS_SCHEMA, [*enumerate(texts)]),
        frame(LABELS_SCHEMA, [*enumerate(labels)]),
    )
    weights, intercept = reference_fit(texts, labels)
    assert dict(zip(fitted.buckets, fitted.weights)) == pytest.approx(
        weights, abs=0.005
    )
    assert weights and fitted.intercept == pytest.approx(intercept, abs=0.02)


def test_training_does_not_truncate_long_texts(frame):
    padding = generate_text(random.Random(3), 50_000, vocabulary=50)
    rows = [
        (doc_id, padding + " gracks gracker gracking" * 30 * (doc_id % 2))
        for doc_id in range(12)
    ]
    labels = frame(LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(12)])
    clean_score, toxic_score = collect_scores(
        frame, fit_toxicity(frame(DOCS_SCHEMA, rows), labels), [padding, rows[1][1]]
    )
    assert clean_score < 0.5 < toxic_score


def test_model_is_independent_of_partitioning_and_batch_size(
    training, model, configured, monkeypatch
):
    monkeypatch.setattr(toxicity, "_BYTES_PER_TASK", 50_000)
    monkeypatch.setattr(toxicity, "_ENTRIES_PER_TASK", 100)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "26"}):
        refitted = fit_toxicity(*(df.repartition(3) for df in training))
    assert (
        np.array_equal(refitted.weights, model.weights)
        and refitted.intercept == model.intercept
    )


def test_drop_toxic_preserves_clean_rows(frame, model):
    rows = [
        (1, None, 0.9),
        (None, "fine", 0.9),
        (None, "fine", 0.9),
        (2, "gracks gracker", 0.0),
    ]
    filtered = drop_toxic(frame(f"{DOCS_SCHEMA}, score double", rows), model)
    assert list(map(tuple, filtered.collect())) == rows[:3]


def test_score_falls_back_to_prior_when_a_class_is_missing(frame, training):
    untrained_model = fit_toxicity(frame(DOCS_SCHEMA, []), frame(LABELS_SCHEMA, []))
    assert collect_scores(frame, untrained_model, ["grack"]) == [pytest.approx(0.25)]
    docs, labels = training
    clean_only_model = fit_toxicity(
        docs, labels.filter("doc_id % 5 > 0 AND toxic = 0"), max_examples=9
    )
    assert collect_scores(frame, clean_only_model, ["grack"]) == [pytest.approx(0.025)]


def test_training_on_empty_texts_gives_constant_score(frame):
    fitted = fit_toxicity(
        frame(DOCS_SCHEMA, [(1, None), (2, "")]), frame(LABELS_SCHEMA, [(1, 0), (2, 1)])
    )
    assert (
        collect_scores(frame, fitted, ["grack", None])
        == [pytest.approx(0.5, abs=0.01)] * 2
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table_rows(sample_dir, "labels")}
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    predictions_and_labels = [
        (r.predicted, labels[r.doc_id])
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    assert len(scored) == len(table_rows(sample_dir, "documents"))
    assert (
        np.mean([predicted for predicted, toxic in predictions_and_labels if toxic])
        >= 0.8
    )
    assert (
        np.mean([predicted for predicted, toxic in predictions_and_labels if not toxic])
        <= 0.03
    )


def test_held_out_recall_and_false_positive_rate_on_long_texts(
    spark, frame, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    model = queries.toxicity_model(spark, data_dir)
    texts = load_texts_by_id(data_dir)
    held_out = (
        queries.read_table(spark, data_dir, "labels")
        .filter(queries.is_held_out())
        .collect()
    )
    clean, toxic = (
        [texts[r.doc_id] for r in held_out if r.toxic == label] for label in (0, 1)
    )
    joined = " ".join(clean)
    long_texts = [joined[i : i + 50_000] for i in range(0, len(joined), 50_000)]
    padded = [
        f"{text} {long_texts[n % len(long_texts)]}" for n, text in enumerate(toxic)
    ]

    def compute_flag_rate(samples: list[str]) -> float:
        return np.mean(np.array(collect_scores(frame, model, samples)) >= 0.5)

    assert min(compute_flag_rate(toxic), compute_flag_rate(padded)) >= 0.9
    assert compute_flag_rate(clean) <= 0.005 and compute_flag_rate(long_texts) <= 0.06
