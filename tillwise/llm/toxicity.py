"""A toxicity classifier using character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). N-grams of 3 to 9 characters
are extracted within lower-cased words, including the word boundaries, so a stem is recognised even
with suffixes not seen in training.

N-gram counts are capped at three per text when computing ratios, training and scoring, so that
repetition counts as evidence but length alone does not. Weights are non-negative and there is no
length normalisation, so adding benign text cannot offset toxic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    OccurrenceCounter,
    flatten,
    limit_arrow_batch_size,
    concat_ranges,
    runs,
    slice_by_bytes,
)
from tillwise.llm.columns import text_or_empty
from tillwise.llm.descent import minimise
from tillwise.sources.scratch import materialize, scratch_scope

_NGRAM_LENGTHS = range(3, 10)
_HASH_BITS = 22
_BUCKETS = 1 << _HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))
# Word characters are ASCII letters and digits, plus all non-ASCII characters.
_IS_WORD_CHAR = np.array(
    [chr(code_point).isalnum() for code_point in range(128)] + [True]
)

_NGRAM_BATCH_BYTES = 1 << 16
_STARTS_PER_BATCH = 1 << 17
_WORD_BATCH_BYTES = 2 << 20
_BYTES_PER_TASK = 8 << 20
_ENTRIES_PER_TASK = 1 << 20
_SATURATION = 3
# G-test critical value for p = 0.0001, assuming independent counts.
_MIN_EVIDENCE = 15
# Features must be at least 12x as frequent in toxic texts, so long clean texts match few of them.
_MIN_RATIO = 2.5
# Sums use fixed-point arithmetic so that results are independent of order and grouping.
_FIXED_POINT_STEP = 2.0**-28


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model on hashed n-grams. Each weight includes its n-gram's log-count ratio."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is treated as empty text."""

        @F.arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(_BUCKETS, np.float32)
            weights[self.buckets] = self.weights
            is_feature = weights != 0
            for batch in batches:
                margins = np.full(len(batch), self.intercept)
                for rows, buckets, counts in _feature_counts(batch, is_feature):
                    margins += np.bincount(rows, counts * weights[buckets], len(batch))
                yield pa.array(_logistic(margins))

        limit_arrow_batch_size(SparkSession.active())
        return predict_proba(F.coalesce(text, F.lit("")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
    ridge: float = 5.0,
) -> ToxicityModel:
    """Train on the full text of up to `max_examples` labelled documents, sampled by id hash.

    All n-grams significantly associated with toxic texts become features; their number is limited
    only by the hash table size. A single logistic regression is fitted to all examples, with L2
    penalty `ridge`. Gradients are summed exactly, so the model does not depend on partitioning.

    Labels other than 0 and 1 and labels without a document are ignored. If an id has several
    labels, the highest is used. Unless both classes are present, the model predicts the smoothed
    fraction of toxic examples for every text, which is 0.25 for an empty training set.
    """
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
        )
        .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    limit_arrow_batch_size(docs.sparkSession)
    with scratch_scope():
        examples = materialize(
            texts.join(F.broadcast(sampled_labels), "id"), "examples", bulky=True
        )
        num_examples, num_toxic, total_bytes = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1), F.sum(F.octet_length("text"))
        ).first()
        prior = float(np.log((num_toxic + 0.25) / (num_examples - num_toxic + 0.75)))
        if num_toxic in (0, num_examples):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior)
        repartitioned = examples.repartition(1 + total_bytes // _BYTES_PER_TASK)
        class_counts = repartitioned.mapInArrow(
            _class_counts, "bucket long, toxic long, clean long"
        )
        buckets, ratios = _select_toxic_features(
            materialize(class_counts, "gram-counts")
        )
        *weights, intercept = _fit_logistic_regression(
            _vectors(examples, buckets), ratios, ridge, prior
        )
    return ToxicityModel(buckets, np.array(weights) * ratios, float(intercept))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, unchanged."""
    return docs.filter(model.score(F.col(text_col)) < threshold)


def _select_toxic_features(seen: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets associated with toxicity and their smoothed log-count ratios."""
    total_toxic, total_clean = seen.groupBy().sum("toxic", "clean").fillna(0).first()
    toxic_fraction = (total_toxic + 1) / (total_toxic + total_clean + 2)
    toxic, clean = F.sum("toxic"), F.sum("clean")

    def g_test_term(count: Column, expected_fraction: float) -> Column:
        return (
            2
            * count
            * F.log(F.greatest(count, F.lit(1)) / ((toxic + clean) * expected_fraction))
        )

    selected_features = (
        seen.groupBy("bucket")
        .agg(
            (
                g_test_term(toxic, toxic_fraction)
                + g_test_term(clean, 1 - toxic_fraction)
            ).alias("evidence"),
            (
                F.log1p(toxic / toxic_fraction) - F.log1p(clean / (1 - toxic_fraction))
            ).alias("ratio"),
        )
        .filter((F.col("evidence") >= _MIN_EVIDENCE) & (F.col("ratio") > _MIN_RATIO))
        .toArrow()
        .sort_by("bucket")
    )
    return selected_features["bucket"].to_numpy(), selected_features["ratio"].to_numpy()


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the capped counts of each bucket over a partition's toxic and clean texts separately."""
    counts = np.zeros((2, _BUCKETS), np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for rows, buckets, ngram_counts in _ngram_counts(batch["text"]):
            np.add.at(
                counts.ravel(), labels[rows] << _HASH_BITS | buckets, ngram_counts
            )
    buckets = np.flatnonzero(counts.any(axis=0))
    clean, toxic = counts[:, buckets].astype(np.int64)
    yield pa.record_batch({"bucket": buckets, "toxic": toxic, "clean": clean})


def _vectors(examples: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Build sparse vectors with columns `label`, `features` (indices into `buckets`), `counts`."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_feature = np.zeros(_BUCKETS, bool)
        is_feature[buckets] = True
        for batch in batches:
            entries = zip(*_feature_counts(batch["text"], is_feature))
            rows, matched_buckets, counts = map(np.concatenate, entries)
            offsets = rows.searchsorted(np.arange(len(batch) + 1)).astype(np.int32)
            features = pa.ListArray.from_arrays(
                offsets, buckets.searchsorted(matched_buckets)
            )
            counts = pa.ListArray.from_arrays(offsets, counts)
            yield pa.record_batch(
                {"label": batch["label"], "features": features, "counts": counts}
            )

    schema = "label int, features array<long>, counts array<long>"
    vectors = materialize(examples.mapInArrow(vectorize, schema), "features")
    (num_entries,) = vectors.agg(F.sum(F.size("features") + 1)).first()
    return vectors.coalesce(1 + num_entries // _ENTRIES_PER_TASK)


def _fit_logistic_regression(
    vectors: DataFrame, ratios: np.ndarray, ridge: float, prior: float
) -> np.ndarray:
    """Minimise L2-regularised log loss and return the non-negative weights, then the intercept."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(params) + 1, np.int64)
            for batch in batches:
                sums += _loss_and_gradient(batch, weights * ratios, intercept)
            yield pa.record_batch({"sums": [sums.tobytes()]})

        partition_sums = vectors.mapInArrow(sum_partition, "sums binary").collect()
        loss, *raw_gradient = _FIXED_POINT_STEP * sum(
            np.frombuffer(row.sums, np.int64) for row in partition_sums
        )
        gradient = np.append(ratios, 1) * raw_gradient + ridge * np.append(weights, 0)
        return loss + ridge / 2 * weights @ weights, gradient

    zeros = np.zeros(len(ratios))
    return minimise(objective, np.append(zeros, prior), np.append(zeros, -np.inf))


def _loss_and_gradient(
    batch: pa.RecordBatch, weights: np.ndarray, intercept: float
) -> np.ndarray:
    """Return the batch's log loss, weight gradient and intercept gradient in fixed point."""
    labels = batch["label"].to_numpy()
    rows = pc.list_parent_indices(batch["counts"]).to_numpy()
    features, counts = (
        batch[name].flatten().to_numpy() for name in ("features", "counts")
    )
    margins = intercept + np.bincount(rows, counts * weights[features], len(labels))
    losses, errors = (
        np.rint(values / _FIXED_POINT_STEP).astype(np.int64)
        for values in (
            np.logaddexp(0, margins) - labels * margins,
            _logistic(margins) - labels,
        )
    )
    weight_gradient = np.zeros(len(weights), np.int64)
    np.add.at(weight_gradient, features, counts * errors[rows])
    return np.concatenate([[losses.sum()], weight_gradient, [errors.sum()]])


def _feature_counts(
    texts: pa.Array, is_feature: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Compute `_ngram_counts` for a small feature set.

    N-grams never span whitespace, so each distinct word in a chunk is processed only once.
    """
    for chunk in slice_by_bytes(texts, _WORD_BATCH_BYTES):
        tokens = pc.ascii_split_whitespace(texts[chunk])
        words = tokens.flatten().dictionary_encode()
        entries = zip(*_ngram_counts(words.dictionary, is_feature))
        entry_word_ids, buckets, counts = map(np.concatenate, entries)
        offsets = entry_word_ids.searchsorted(np.arange(len(words.dictionary) + 1))
        features_per_word = np.diff(offsets)
        word_ids = words.indices.to_numpy()
        row_word_keys = (
            pc.list_parent_indices(tokens).to_numpy() + chunk.start
        ) << 32 | word_ids
        row_word_keys, word_counts = np.unique(
            row_word_keys[features_per_word[word_ids] > 0], return_counts=True
        )
        rows, word_ids = np.divmod(row_word_keys, 1 << 32)
        entry_ids = concat_ranges(offsets[word_ids], features_per_word[word_ids])
        pairs = (
            np.repeat(rows, features_per_word[word_ids]) << _HASH_BITS
            | buckets[entry_ids]
        )
        pairs, pair_ids = np.unique(pairs, return_inverse=True)
        totals = np.bincount(
            pair_ids,
            np.repeat(word_counts, features_per_word[word_ids]) * counts[entry_ids],
        ).astype(np.int64)
        yield *np.divmod(pairs, _BUCKETS), np.minimum(totals, _SATURATION)


def _ngram_counts(
    texts: pa.Array, is_feature: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the distinct (row, bucket) pairs and their capped counts, one chunk at a time."""
    for chunk in slice_by_bytes(texts, _NGRAM_BATCH_BYTES):
        counter = OccurrenceCounter()
        for rows, buckets in _iter_ngrams(texts[chunk]):
            selected = (
                slice(None)
                if is_feature is None
                else np.flatnonzero(is_feature[buckets])
            )
            pairs = np.sort(
                (rows[selected] + chunk.start) << _HASH_BITS | buckets[selected]
            )
            run_offsets = runs(pairs)
            counter.add(pairs[run_offsets[:-1]], np.diff(run_offsets))
        yield *np.divmod(counter.keys, _BUCKETS), np.minimum(
            counter.counts, _SATURATION
        )


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash bucket of every n-gram, in batches of bounded size."""
    data, offsets = flatten(texts)
    delimited_text = (
        np.insert(np.maximum(data, 1), offsets, 0)
        .tobytes()
        .decode(errors="replace")
        .lower()
    )
    row_offset = 0
    for chunk_start in range(0, len(delimited_text), _STARTS_PER_BATCH):
        chunk = delimited_text[
            chunk_start : chunk_start + _STARTS_PER_BATCH + max(_NGRAM_LENGTHS)
        ]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        rows = np.cumsum(code_points == 0) + (row_offset - 1)
        row_offset += np.count_nonzero(code_points[:_STARTS_PER_BATCH] == 0)
        in_word = _IS_WORD_CHAR[np.minimum(code_points, 128)]
        starts = np.flatnonzero(in_word[1 : 1 + _STARTS_PER_BATCH])
        starts, buckets = _hash_ngrams(np.where(in_word, code_points, _SPACE), starts)
        yield rows[starts], buckets


def _hash_ngrams(
    code_points: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and bucket of each n-gram at `starts`, stopping at word boundaries."""
    hashes = (
        code_points[starts] * _HASH_MULTIPLIER + code_points[starts + 1]
    ) * _HASH_MULTIPLIER
    ngram_starts, buckets = [], []
    for length in _NGRAM_LENGTHS:
        last_chars = code_points[length - 1 :][starts]
        hashes = (hashes ^ hashes >> 15 ^ last_chars) * _HASH_MULTIPLIER
        ngram_starts.append(starts)
        buckets.append(hashes >> (32 - _HASH_BITS))
        extendable = np.flatnonzero(last_chars != _SPACE)
        starts = starts[extendable]
        hashes = hashes[extendable]
    return np.concatenate(ngram_starts), np.concatenate(buckets)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
