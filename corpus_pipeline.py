"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus
tables. Its output is written to Parquet and read back by the next stage, so losing an executor
recomputes at most part of one stage. All stages except the last preserve their input columns,
regardless of name. Every stage processes texts of any length without truncation and returns an
empty DataFrame for empty input.

See `python corpus_pipeline.py --help` for how to start a checkpointed, resumable run.
"""

import argparse
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import queries
from tillwise.llm.columns import word_count
from tillwise.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tillwise.llm.packing import assemble_sequences, pack_pieces
from tillwise.llm.pii import sanitise
from tillwise.llm.saved_runs import CheckpointedRun
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.toxicity import drop_toxic
from tillwise.session import build_session
from tillwise.sources.scratch import materialize, drop_materialized, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels.

    Classification uses only the text, so duplicate rows get the same result. Null text is treated
    as empty. A document with a toxic passage is dropped even if the surrounding text is clean.
    """
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates.

    Null, empty and blank texts form one group. Rows with the same id are deduplicated to one row;
    rows with a null id are all kept.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that disclose it, recomputing `n_chars` where the text changes.

    Every row is kept and counted, including duplicates and null ids. Null text stays null.
    """
    row = F.col("row")
    has_pii = F.size("pii_spans") > 0
    n_chars = F.when(has_pii, F.length("text")).otherwise(row["n_chars"])
    updated = row.withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        sanitise(_select_with_row_struct(docs, "text"))
        .select(updated.alias("row"))
        .select("row.*")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep the original id.

    A null source is its own group, and null text counts as zero words. Duplicate rows get the same
    number of copies.
    """
    mixed_df = mix_sources(
        _select_with_row_struct(docs, "doc_id", "source"),
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        word_count(F.col("row.text")),
        max_passes=queries.MAX_PASSES,
    )
    return explode_copies(mixed_df).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids` and its position in a training sequence.

    Null or empty text becomes a single end-of-document token. Duplicate rows are packed
    separately, and chunks of equal length are placed in id order.
    """
    packed_df = pack_pieces(
        queries.build_document_chunks(docs), queries.SEQUENCE_TOKENS
    )
    return packed_df.select(*queries.PIECE_COLUMNS, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, passing each stage's full output to the next.

    Once a stage is materialized, its intermediate input and scratch tables are dropped.
    """
    docs = source_df = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope() as retain:
            input_df, docs = docs, materialize(
                stage(spark, docs, sf_dir), name, bulky=True
            )
            retain(docs)
        if input_df is not source_df:
            drop_materialized(input_df)
    return docs


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str, pad_id: int = 0
) -> list[tuple[str, int, str]]:
    """Checkpoint each stage and the padded `sequences` under `out_dir`, skipping completed ones.

    Returns the name, row count and path of each output.
    """
    sf_dir = str(sf_dir).rstrip("/")
    input_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "labels")]
    checkpoints = CheckpointedRun(spark, out_dir, input_paths)
    row_counts = {}
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.result(name, partial(stage, spark, docs, sf_dir))
        row_counts[name] = docs.count()
    name = f"sequences_pad_{pad_id}"
    build_sequences = partial(assemble_sequences, docs, pad_id, queries.SEQUENCE_TOKENS)
    row_counts[name] = checkpoints.result(name, build_sequences).count()
    return [(name, count, checkpoints.path(name)) for name, count in row_counts.items()]


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "--source", required=True, help="folder of the documents and labels"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the run; give it again to go on"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="token id that fills up a sequence"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    try:
        report = run_pipeline(
            build_session("corpus", args.master), args.source, args.out, args.pad_id
        )
    except (AnalysisException, OSError, ValueError) as exc:
        print(f"corpus_pipeline: {exc}", file=sys.stderr)
        return 1
    for name, row_count, path in report:
        print(f"{name:20}{row_count:>16,} rows  {path}")
    return 0


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full record as a `row` struct, to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


if __name__ == "__main__":
    sys.exit(main())
