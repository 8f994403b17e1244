"""Split long texts into segments so that no expression holds all of a text's words at once.

Each segment row has a document id (`serial`), a segment index (`part`), its `text`, and a `whole`
flag that is true if the document was not split. The first segment also carries the source `row`.
Only segments of split documents need a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import all_matches, evaluate_once


def split_into_segments(
    docs: DataFrame, text_col: str, length: int, boundary: str
) -> DataFrame:
    """Split each text into segments that end after the next `boundary` past `length` characters."""
    text = F.col(text_col)
    parts = all_matches(text, rf"(?s).{{1,{length}}}+.*?(?:{boundary}|\z)")
    return (
        docs.select(
            F.struct("*").withField(text_col, F.lit("")).alias("row"),
            F.monotonically_increasing_id().alias("serial"),
            F.when(F.octet_length(text) > length, parts)
            .otherwise(F.array(text))
            .alias("pieces"),
        )
        .withColumn("whole", F.size("pieces") == 1)
        .select("row", "serial", "whole", F.posexplode("pieces").alias("part", "text"))
        .withColumn("row", F.when(F.col("part") == 0, F.col("row")))
    )


def with_context_words(segments: DataFrame, words: Column, radius: int) -> DataFrame:
    """Add the context `words` `before` and `after` each segment, covering `radius` on each side."""

    def get_boundary_words(tokens: Column) -> Column:
        tail = F.slice(
            tokens, F.greatest(F.size(tokens) - radius, F.lit(0)) + 1, radius
        ).alias("tail")
        boundary_words = F.struct(
            "part", F.slice(tokens, 1, radius).alias("head"), tail
        )
        return F.when(F.size(tokens) > 0, boundary_words)

    # The frame skips segments with no words, so `radius` segments always provide enough context.
    doc_window = Window.partitionBy("serial")
    part = F.col("part")
    neighbors = F.collect_list("edges").over(
        doc_window.orderBy("worded").rangeBetween(-radius, radius)
    )
    context_cols = {
        "before": F.flatten(
            F.filter("near", lambda other: other["part"] < part)["tail"]
        ),
        "after": F.flatten(
            F.filter("near", lambda other: other["part"] > part)["head"]
        ),
    }
    return (
        segments.filter("NOT whole")
        .withColumn("edges", evaluate_once(words, get_boundary_words))
        .withColumn("worded", F.count("edges").over(doc_window.orderBy("part")))
        .withColumn("near", F.sort_array(neighbors))
        .withColumns(context_cols)
        .drop("edges", "worded", "near")
        .union(
            segments.filter("whole").withColumns(dict.fromkeys(context_cols, F.array()))
        )
    )


def explode_distinct_per_text(
    segments: DataFrame, values: Column, into: str
) -> DataFrame:
    """Explode `values`, deduplicating per document. Each array must already be duplicate-free."""
    exploded = F.explode(values).alias(into)
    split_doc_values = (
        segments.filter("NOT whole").select("serial", exploded).distinct()
    )
    return (
        segments.filter("whole").select(exploded).union(split_doc_values.select(into))
    )


def reassemble_segments(
    segments: DataFrame, new_text: Column, spans: Column
) -> DataFrame:
    """Return each source `row` with its rewritten `text` and its `spans` in document offsets."""
    length = F.length("text").alias("length")
    rewritten = segments.select("*", length).withColumns(
        {"text": new_text, "spans": spans}
    )
    offset = F.sum("length").over(Window.partitionBy("serial").orderBy("part")) - F.col(
        "length"
    )

    def shift_span(span: Column) -> Column:
        start, end = (span[field] + F.col("offset") for field in ("start", "end"))
        return span.withField("start", start).withField("end", end)

    part = F.struct("part", "text", F.transform("spans", shift_span).alias("spans"))
    reassembled = (
        rewritten.filter("NOT whole")
        .withColumn("offset", offset.cast("int"))
        .groupBy("serial")
        .agg(
            F.first("row", True).alias("row"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .select("row", F.array_join("parts.text", ""), F.flatten("parts.spans"))
    )
    return rewritten.filter("whole").select("row", "text", "spans").union(reassembled)
