"""Redact PII and the terms that could re-identify it, using only native Spark expressions.

Protected entities are detected with regular expressions. Masking an entity is not enough if the
surrounding words rarely occur elsewhere, because searching for them re-identifies it.
Following Sánchez and Batet, "C-sanitized" (2016), the *disclosure* score is the fraction
of the information content of an entity c that a term t reveals:

    PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

It is 0 if the two are independent, and 1 if the term only ever occurs with the entity.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.bit_filter import bloom_might_contain
from tillwise.llm.columns import all_matches, evaluate_once, prefix_scan, text_or_empty
from tillwise.llm.spans import blank_spans, gaps_between, interleave, find_match_spans
from tillwise.llm.stretches import (
    split_into_segments,
    reassemble_segments,
    explode_distinct_per_text,
    with_context_words,
)
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize, scratch_scope

TERM_KIND = "term"
_TERM_PATTERN = r"[\p{L}\p{N}\p{M}]++"
_PREFIX_LENGTH = 3
# Safe split points: a character that no term or entity contains, or a space not preceded by a number.
_BOUNDARY_PATTERN = r"[^\p{L}\p{N}\p{M}@._%+()\x20-]|[^0-9\x20().-]\x20"
# Minimum share of all term counts for a term to be common, which caps the common terms at 2^18.
_COMMON_SHARE = 2.0**-18
_MAX_COMMON_TERM_LENGTH = 32


class Detector(NamedTuple):
    """A regex detector for one entity kind. `identity` normalises a match, or is null if invalid.

    Every match contains the substring `clue`, so texts without it are skipped.
    """

    kind: str
    pattern: str
    identity: Callable[[Column], Column] = F.lower
    clue: str = ""


def _normalise_ip_address(match: Column) -> Column:
    octets = F.transform(F.split(match, r"\."), lambda octet: octet.try_cast("int"))
    return F.when(
        F.forall(octets, lambda octet: octet <= 255), F.array_join(octets, ".")
    )


def _normalise_card_number(match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return F.when(
        F.length(digits).between(16, 19) & F.call_function("luhn_check", digits), digits
    )


def _normalise_phone_number(match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return F.when(F.length(digits).between(8, 15), digits)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long input.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _normalise_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _normalise_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _normalise_phone_number, clue="+"),
)


def find_entities(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return spans with a `kind` and an `entity`, sorted by start. Different kinds may overlap."""

    def apply_detector(detector: Detector) -> Column:
        def to_entity_span(match: Column) -> Column:
            entity = F.concat(
                F.lit(f"{detector.kind}:"), detector.identity(match["value"])
            )
            span = match.dropFields("value").withField("kind", F.lit(detector.kind))
            return span.withField("entity", entity)

        search_text = F.when(text.contains(detector.clue), text).otherwise("")
        spans = F.transform(
            find_match_spans(search_text, detector.pattern), to_entity_span
        )
        return F.filter(spans, lambda span: span["entity"].isNotNull())

    return F.sort_array(F.concat(*map(apply_detector, detectors)))


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_support: int = 1,
    context_words: int = 10,
    everywhere: bool = True,
    detectors: Sequence[Detector] = DETECTORS,
    text_col: str = "text",
    into: str = "pii_spans",
    stretch_length: int = 1 << 17,
    boundary: str = _BOUNDARY_PATTERN,
) -> DataFrame:
    """Mask the entities in each text, and generalise or redact the terms that disclose them.

    A term co-occurs with an entity if it is within `context_words` on either side. Probabilities
    are fractions of the rows in `docs`. A term is risky if it co-occurs with an entity in at least
    `min_support` rows and its disclosure score exceeds `max_disclosure`. It is replaced by its
    prefix plus `*`, or by `[TERM]` if the prefix is also risky. An entity is replaced by its kind,
    such as `[EMAIL]`. Risky terms are redacted in all texts, or only in those containing an entity
    if `everywhere` is False. Text with nothing to redact is unchanged.

    Adds or overwrites the column `into`: the spans in the original text with their `kind` and
    `replacement`, sorted by start. Null text stays null and has no spans. No id column is required;
    duplicate rows are all counted and returned, and empty input produces empty output.

    Long texts are processed in segments of about `stretch_length` characters, which bounds memory
    without affecting the result. Segments end at a `boundary` match, which no entity may span.
    """
    text = text_or_empty("text")
    has_entity = F.size("base") > 0
    raw_segments = split_into_segments(docs, text_col, stretch_length, boundary)
    with_entities = raw_segments.withColumn("base", find_entities(text, detectors))
    gaps = F.when(has_entity, gaps_between(text, F.col("base"))).otherwise(
        F.array(text)
    )
    segments = materialize(with_entities, "personal", bulky=True).withColumn(
        "gaps", gaps
    )

    with scratch_scope() as retain:
        # A word adjoining an entity is a separate term only in the gaps, so count the gaps too.
        all_terms = _with_prefixes(
            _extract_terms(F.concat_ws(" ", text, F.when(has_entity, F.col("gaps"))))
        )
        terms = explode_distinct_per_text(segments, all_terms, "term").groupBy("term")
        terms = materialize(terms.agg(F.count("*").alias("with_term")), "terms")
        num_docs = segments.filter(F.col("part") == 0).count()
        scores = compute_disclosure_scores(
            _count_cooccurrences(segments, context_words), terms, num_docs, min_support
        )
        risky_terms = (
            scores.filter(F.col("disclosure") > max_disclosure)
            .select("term")
            .distinct()
        )
        targets = segments if everywhere else segments.filter(has_entity)
        risky_words = materialize(
            _find_risky_words(targets, _build_replacements(risky_terms), terms),
            "risky-words",
        )
        retain(risky_words)

    def mask_entity(span: Column) -> Column:
        return span.dropFields("entity").withField(
            "replacement", _mask_label(span["kind"])
        )

    # Use a Bloom filter so the join shuffles only the few segments that may contain a risky word.
    is_candidate = bloom_might_contain(risky_words.select("serial", "part"))
    spans = F.sort_array(
        F.concat(F.transform("base", mask_entity), _term_spans(F.col("risky")))
    )
    with_spans = (
        segments.filter(is_candidate)
        .join(risky_words, ["serial", "part"], "left")
        .unionByName(segments.filter(~is_candidate), allowMissingColumns=True)
        .withColumn("spans", spans)
    )
    redacted = interleave(
        gaps_between(text, F.col("spans")), F.col("spans.replacement")
    )
    redacted = F.when(F.size("spans") > 0, redacted).otherwise(F.col("text"))
    row = (
        F.col("row").withField(text_col, F.col("text")).withField(into, F.col("spans"))
    )
    return reassemble_segments(with_spans, redacted, F.col("spans")).select(
        F.inline(F.array(row))
    )


def compute_disclosure_scores(
    cooccurrences: DataFrame, terms: DataFrame, documents: int, min_support: int
) -> DataFrame:
    """Compute `disclosure` for each (`entity`, `term`) pair in at least `min_support` documents.

    `cooccurrences` holds each pair's document count in `together`; rows with a null term hold the
    entity's own document frequency. `terms` holds each term's document frequency in `with_term`.
    """
    entities = cooccurrences.filter(F.isnull("term")).selectExpr(
        "entity", "together AS with_entity"
    )
    pairs = cooccurrences.filter(
        F.isnotnull("term") & (F.col("together") >= min_support)
    )
    entity_information = F.log(documents / F.col("with_entity"))
    residual_information = F.log(
        F.greatest(F.col("with_term") / F.col("together"), F.lit(1.0))
    )
    return lookup(lookup(pairs, entities, "entity"), terms, "term").select(
        "entity",
        "term",
        (1 - F.try_divide(residual_information, entity_information)).alias(
            "disclosure"
        ),
    )


def _count_cooccurrences(segments: DataFrame, context_words: int) -> DataFrame:
    """Count pairs for `compute_disclosure_scores`. Context windows skip over other entities."""

    def extract_contexts(words_by_gap: Column) -> Column:
        cumulative_counts = prefix_scan(
            F.transform(words_by_gap, lambda gap: F.size(gap)), operator.add
        )
        positions = F.slice(cumulative_counts, 1, F.size("base"))

        def build_windows(words: Column) -> Column:
            def build_window(span: Column, position: Column) -> Column:
                # Fetch words by index, because a slice would copy the whole array for each entity.
                window = F.array_repeat(
                    F.size("before") + position - context_words, 2 * context_words
                )
                context = F.transform(
                    window, lambda start, offset: F.get(words, start + offset)
                )
                return F.struct(span["entity"].alias("entity"), context.alias("nearby"))

            return F.zip_with("base", positions, build_window)

        return evaluate_once(
            F.concat("before", F.flatten(words_by_gap), "after"), build_windows
        )

    terms = _with_prefixes(F.array_append("nearby", F.lit(None).cast("string")))
    cooccurrences = (
        with_context_words(segments, _extract_non_entity_terms(), context_words)
        .filter(F.size("base") > 0)
        .select(
            "serial",
            F.inline(
                evaluate_once(F.transform("gaps", _extract_terms), extract_contexts)
            ),
        )
        .select("serial", "entity", F.explode(terms).alias("term"))
        .distinct()
        .groupBy("entity", "term")
        .agg(F.count("*").alias("together"))
    )
    return materialize(cooccurrences, "mentions")


def _find_risky_words(
    segments: DataFrame, replacements: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return the `index` and `replacement` of the `risky` words in each segment that has any.

    A Bloom filter drops nearly all other words before the shuffle. Common terms are resolved by a
    broadcast join, so the exact join has no hot keys and sees only rare words, even if the filter
    is saturated.
    """
    min_common_count = _COMMON_SHARE * terms.agg(F.sum("with_term")).scalar()
    common_terms = (
        terms.filter(
            (F.col("with_term") >= min_common_count)
            & (F.length("term") <= _MAX_COMMON_TERM_LENGTH)
        )
        .select("term", F.lit(True).alias("is_common"))
        .join(replacements, "term", "left")
    )
    candidates = materialize(
        segments.select(
            "serial",
            "part",
            F.posexplode(_extract_non_entity_terms()).alias("index", "term"),
        )
        .filter(bloom_might_contain(replacements.select("term")))
        .join(F.broadcast(common_terms), "term", "left")
        .filter(F.isnull("is_common") | F.isnotnull("replacement")),
        "suspect-words",
    )
    rare_matches = (
        candidates.filter(F.isnull("is_common"))
        .drop("replacement")
        .join(replacements, "term")
    )
    return (
        rare_matches.unionByName(candidates.filter("is_common"))
        .groupBy("serial", "part")
        .agg(F.collect_list(F.struct("index", "replacement")).alias("risky"))
    )


def _build_replacements(risky_terms: DataFrame) -> DataFrame:
    """Map each risky `term` to its `replacement`, materialised so that Spark has size statistics."""
    risky_terms = materialize(risky_terms, "risky-terms")
    risky_prefixes = risky_terms.select(
        F.col("term").alias("prefix"), _mask_label(F.lit(TERM_KIND)).alias("mask")
    )
    terms = lookup(
        risky_terms.withColumn("prefix", _generalise_to_prefix(F.col("term"))),
        risky_prefixes,
        "prefix",
        "left",
    )
    replacement = F.coalesce("mask", "prefix").alias("replacement")
    return materialize(terms.select("term", replacement), "replacements")


def _term_spans(risky_words: Column) -> Column:
    """Return the spans of `risky_words`, each identified by its word `index` in the text."""

    def build_spans(word_spans: Column) -> Column:
        def to_replacement_span(word: Column) -> Column:
            span = (
                word_spans[word["index"]]
                .dropFields("value")
                .withField("kind", F.lit(TERM_KIND))
            )
            return span.withField("replacement", word["replacement"])

        return F.transform(F.coalesce(risky_words, F.array()), to_replacement_span)

    search_text = F.when(
        risky_words.isNotNull(), blank_spans(F.col("gaps"), F.col("base"))
    ).otherwise("")
    return evaluate_once(
        evaluate_once(search_text, lambda text: find_match_spans(text, _TERM_PATTERN)),
        build_spans,
    )


def _extract_non_entity_terms() -> Column:
    """Return a segment's terms, excluding those inside entities."""
    return _extract_terms(F.array_join("gaps", " "))


def _extract_terms(text: Column) -> Column:
    # Normalise Greek final sigma: sigma is the only letter whose lowercase form depends on context.
    return all_matches(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")), _TERM_PATTERN)


def _generalise_to_prefix(term: Column) -> Column:
    """Generalise a term to a prefix of at most half its length, followed by `*`."""
    prefix_length = F.least(F.shiftright(F.length(term), 1), F.lit(_PREFIX_LENGTH))
    return F.concat(F.left(term, prefix_length), F.lit("*"))


def _with_prefixes(terms: Column) -> Column:
    """Return the distinct terms and their prefixes, which must pass the same disclosure check."""
    return evaluate_once(
        F.array_distinct(terms),
        lambda distinct: F.array_union(
            distinct, F.transform(distinct, _generalise_to_prefix)
        ),
    )


def _mask_label(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))
