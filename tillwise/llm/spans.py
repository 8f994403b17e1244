"""Spark expressions for finding and replacing text spans.

A span is a struct with at least `start` and `end`: zero-based code point offsets, end exclusive.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm.columns import all_matches, evaluate_once, prefix_scan

_UTF32_BE_BOM = b"\x00\x00\xfe\xff"


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as spans with a `value` field."""

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def to_spans(matches: Column) -> Column:
        gaps = F.split(F.when(F.size(matches) > 0, text).otherwise(""), pattern)
        gaps_before = F.slice(gaps, 1, F.size(matches))
        steps = F.zip_with(
            gaps_before, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(matches, prefix_scan(steps, operator.add), make_span)

    return evaluate_once(all_matches(text, pattern), to_spans)


def gaps_between(text: Column, spans: Column) -> Column:
    """Return the substrings before each span and after the last one.

    `spans` must be sorted by start and may overlap. The text is sliced as fixed-width UTF-32 for
    constant-time access to each offset.
    """
    starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    ends = F.array_append(spans["start"], F.length(text))

    def extract_gaps(utf32: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = F.substring(
                utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_UTF32_BE_BOM), gap_bytes), "UTF-32")

        return F.zip_with(starts, ends, extract_gap)

    return evaluate_once(F.encode(text, "UTF-32"), extract_gaps)


def interleave(gaps: Column, replacements: Column) -> Column:
    """Concatenate `gaps`, inserting one of the `replacements` between each adjacent pair."""
    return F.array_join(
        F.zip_with(gaps, replacements, lambda a, b: F.concat_ws("", a, b)), ""
    )


def blank_spans(gaps: Column, spans: Column) -> Column:
    """Rebuild the text from `gaps`, replacing `spans` with spaces to preserve offsets."""

    def make_padding(span: Column, prev_end: Column) -> Column:
        return F.repeat(F.lit(" "), span["end"] - F.greatest(span["start"], prev_end))

    prev_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    return interleave(gaps, F.zip_with(spans, prev_ends, make_padding))
