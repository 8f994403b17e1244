"""Finding the places where a text loops: the same words, in the same order, again and again.

A *run* is a stretch of words that repeats itself with a smallest period q, is at least 2 q and
`min_words` long, and that no neighbouring word extends. Laid over itself q words further on, it
overlaps by at least max(q, min_words / 2) words. So the search can seed and extend:

1. The k-grams of that guaranteed overlap are indexed. As periods double, so does k.
2. Two occurrences of a k-gram in one document, less than 2 k apart, are a *seed* on the diagonal
   of their lag, and are extended in both directions for as long as the words agree.
3. A table holds how far each lag's diagonal has been covered, so no stretch is extended twice.

Each k yields a number of seeds that is linear in the words, however repetitive the text is.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    to_binary_array,
    flatten,
    limit_arrow_batch_size,
    concat_ranges,
    runs,
    slice_by_bytes,
)
from tillwise.llm.columns import text_or_empty

MIN_RUN_WORDS = 12

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_BATCH_BYTES = 1 << 18
_SEED_ENDS_AT_ONCE = 1 << 16
_INITIAL_STRIDE = 32
_WHITE_SPACE = list(b" \t\n\v\f\r")


def find_runs(
    text: Column, min_words: int = MIN_RUN_WORDS, keep_layout: bool = False
) -> Column:
    """Return a struct of the text's `runs` and the text `collapsed` to one period per run.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run has a
    `start`, `length` and `period`. Runs are sorted by start, then period, and may overlap or nest.
    A word is dropped if it falls after the first period of any run containing it, and the rest are
    joined by single spaces. With `keep_layout`, only the dropped words and their leading whitespace
    are removed, so text without runs is unchanged. Null text is treated as empty.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words")

    @F.arrow_udf(_RESULT_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sub_batches = (batch[rows] for rows in slice_by_bytes(batch, _BATCH_BYTES))
            yield pa.concat_arrays(
                [
                    _find_runs_in_batch(texts, min_words, keep_layout)
                    for texts in sub_batches
                ]
            )

    limit_arrow_batch_size(SparkSession.active())
    return search(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def collapse_runs(
    docs: DataFrame,
    min_words: int = MIN_RUN_WORDS,
    text_col: str = "text",
    keep_layout: bool = False,
) -> DataFrame:
    """Add `runs`, `longest_run` and `collapsed` columns to every row (see `find_runs`).

    `longest_run` is null if there are no runs; ties are broken by smallest start, then period. Each
    row is processed in full and independently, without a shuffle, so duplicate rows and rows
    without an id are preserved. Existing columns with these names are overwritten, and empty input
    produces empty output.
    """
    result = find_runs(text_or_empty(text_col), min_words, keep_layout)
    row = (
        F.col("row")
        .withField("runs", F.col("found.runs"))
        .withField("longest_run", _get_longest_run(F.col("found.runs")))
        .withField("collapsed", F.col("found.collapsed"))
    )
    with_runs = docs.select(F.struct("*").alias("row"), result.alias("found"))
    return with_runs.select(row.alias("row")).select("row.*")


def _get_longest_run(run_array: Column) -> Column:
    position = F.array_position(run_array["length"], F.array_max(run_array["length"]))
    return F.get(run_array, (position - 1).cast("int"))


def _find_runs_in_batch(
    texts: pa.Array, min_words: int, keep_layout: bool = False
) -> pa.StructArray:
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_word)
    row_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    row_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    # Include the row index in each symbol so that seeds and extensions cannot match across texts.
    symbols = row_indices << 32 | words.dictionary_encode().indices.to_numpy()
    starts, periods, ends = _find_symbol_runs(symbols, min_words).T

    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    np.add.at(coverage_deltas, starts + periods, 1)
    np.add.at(coverage_deltas, ends, -1)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    run_structs = pa.StructArray.from_arrays(
        [starts - row_offsets[row_indices[starts]], ends - starts, periods.copy()],
        _RUN_FIELDS,
    )

    def group_by_row(values: pa.Array, positions: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, row_offsets).astype(np.int32), values
        )

    if keep_layout:
        collapsed = _filter_words(texts, keep_mask)
    else:
        keep_indices = np.flatnonzero(keep_mask)
        collapsed = pc.binary_join(
            group_by_row(words.take(keep_indices), keep_indices),
            pa.scalar(" ", words.type),
        )
    return pa.StructArray.from_arrays(
        [group_by_row(run_structs, starts), collapsed], ["runs", "collapsed"]
    )


def _filter_words(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Remove the words not selected by `keep_mask`, along with their leading whitespace."""
    data, offsets = flatten(texts)
    is_space = np.isin(data, _WHITE_SPACE)
    is_boundary = np.append(is_space, True)
    is_boundary[offsets] = True
    word_ends = 1 + np.flatnonzero(~is_space & is_boundary[1:])
    # A text's trailing whitespace is assigned to the next text's first word, which is never dropped.
    byte_mask = np.repeat(
        np.append(keep_mask, True), np.diff(word_ends, prepend=0, append=len(data))
    )
    positions = np.flatnonzero(byte_mask)
    return to_binary_array(data[positions], positions.searchsorted(offsets)).cast(
        texts.type
    )


def _find_symbol_runs(symbols: np.ndarray, min_words: int) -> np.ndarray:
    """Return the (start, period, end) of every run, in sorted order."""
    period_by_span: dict[tuple[int, int], int] = {}
    covered_until: dict[int, int] = {}
    for lag, seeds in _iter_seeds_by_lag(symbols, (min_words + 1) // 2):
        while (seed_index := seeds.searchsorted(covered_until.get(lag, 0))) < len(
            seeds
        ):
            start, end = _extend(symbols, int(seeds[seed_index]), lag)
            covered_until[lag] = end - lag
            if end - start >= max(min_words, 2 * lag):
                # A multiple of a run's period yields the same span (Fine and Wilf, 1965).
                period_by_span[start, end] = min(
                    lag, period_by_span.get((start, end), lag)
                )
    sorted_runs = sorted(
        (start, period, end) for (start, end), period in period_by_span.items()
    )
    return np.array(sorted_runs, np.int64).reshape(-1, 3)


def _iter_seeds_by_lag(
    symbols: np.ndarray, min_overlap: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield batches of (lag, seed start positions). Each lag's seeds are in text order."""
    num_symbols = len(symbols)
    for k, positions, ngram_ids in _iter_repeated_ngrams(symbols, min_overlap):
        # Space the keys of different n-grams far enough apart that no lag can span two of them.
        sort_keys = ngram_ids * 4 * num_symbols + positions
        if k == min_overlap:
            min_lag, seed_ends = 1, np.arange(len(sort_keys))
        else:
            # Skip n-grams that also occur up to k / 2 words earlier, as they have a shorter period.
            # If that held for every n-gram in a run's second period, its period would be shorter too.
            min_lag = k
            seed_ends = 1 + np.flatnonzero(np.diff(sort_keys) > k // 2)
        seed_ends = seed_ends[np.argsort(positions[seed_ends])]
        for offset in range(0, len(seed_ends), _SEED_ENDS_AT_ONCE):
            batch = seed_ends[offset : offset + _SEED_ENDS_AT_ONCE]
            lower_bounds = sort_keys.searchsorted(sort_keys[batch] - 2 * k, "right")
            counts = (
                sort_keys.searchsorted(sort_keys[batch] - min_lag, "right")
                - lower_bounds
            )
            seeds = positions[concat_ranges(lower_bounds, counts)]
            lags = np.repeat(positions[batch], counts) - seeds
            lag_order = np.argsort(lags, kind="stable")
            lag_offsets = runs(lags[lag_order])
            for start, end in zip(lag_offsets, lag_offsets[1:]):
                yield int(lags[lag_order[start]]), seeds[lag_order[start:end]]


def _iter_repeated_ngrams(
    symbols: np.ndarray, min_overlap: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (k, positions, ids) of the repeated k-grams, doubling k from `min_overlap`.

    Occurrences are sorted by id, then position. Each id is derived from the ids of two shorter
    n-grams (prefix doubling), so equal ids imply equal words. Unique n-grams are pruned at each step.
    """
    k = 1
    positions = np.arange(len(symbols))
    keys = symbols
    while len(positions):
        order = np.argsort(keys, kind="stable")
        counts = np.diff(runs(keys[order]))
        positions = positions[order[np.repeat(counts > 1, counts)]]
        ngram_ids = np.repeat(
            np.arange(1, np.count_nonzero(counts > 1) + 1), counts[counts > 1]
        )
        if k >= min_overlap:
            yield k, positions, ngram_ids
        step = k if k >= min_overlap else min(k, min_overlap - k)
        ranks = np.zeros(len(symbols) + step, np.int32)
        ranks[positions] = ngram_ids
        positions = np.flatnonzero((ranks[:-step] > 0) & (ranks[step:] > 0))
        k = k + step
        keys = ranks[positions].astype(np.int64) << 32 | ranks[positions + step]


def _extend(symbols: np.ndarray, seed: int, lag: int) -> tuple[int, int]:
    """Return the (start, end) of the maximal span around `seed` where words `lag` apart match."""
    left = _common_prefix_length(symbols[:seed][::-1], symbols[lag : seed + lag][::-1])
    right = _common_prefix_length(symbols[seed:-lag], symbols[seed + lag :])
    return seed - left, seed + lag + right


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length. Strides double, so the cost is proportional to the result."""
    offset, stride = 0, _INITIAL_STRIDE
    while offset < len(left):
        mismatches = left[offset : offset + stride] != right[offset : offset + stride]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return offset + int(first_mismatch)
        offset, stride = offset + stride, 2 * stride
    return len(left)
