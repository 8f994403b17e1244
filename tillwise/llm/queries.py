"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.columns import text_or_empty, word_count
from tillwise.llm.fingerprints import (
    signature_similarity,
    order_minhashes,
    signature_to_hex,
)
from tillwise.llm.mixing import assign_cyclic_weights, mix_sources
from tillwise.llm.packing import chunk_documents, pack_pieces
from tillwise.llm.passages import remove_repeated_passages
from tillwise.llm.periodic_runs import collapse_runs
from tillwise.llm.pii import DETECTORS, TERM_KIND, sanitise
from tillwise.llm.pretokens import resolve_tokenizer_path
from tillwise.llm.resampling import HashedNgrams, draw, importance_weights
from tillwise.llm.search import quantise, top_k_inner_products
from tillwise.llm.simhash import simhash_components
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.toxicity import ToxicityModel, fit_toxicity
from tillwise.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tillwise.sources.scratch import materialize

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
TOKEN_LIMIT = 2048
SOURCE_WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
TOXICITY_THRESHOLD = 0.5
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
URL_RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    mixed = mix_sources(
        materialize(sizes, "words"), weights, F.col("size"), max_passes=MAX_PASSES
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for each id divisible by 50, on vectors quantised to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of PII and disclosing terms in each document, with the sanitised text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = [detector.kind for detector in DETECTORS]

    def filter_spans(kind: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"] == kind)

    def format_spans(*selected_kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, selected_kinds))
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitise(docs).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(*kinds), 256).alias("base_sha256"),
        format_spans(*kinds, TERM_KIND).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings that occur in an earlier one."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 2048-token context limit."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def compute_edit_similarity(versions: DataFrame) -> DataFrame:
    """Compute the fingerprint similarity of each `text` to its `edited` version and the `next` text.

    Null text is treated as empty, and each row is processed independently.
    """
    texts = {name: text_or_empty(name) for name in ("text", "edited", "next")}
    text_signature, edited_signature, next_signature = (
        F.col("signatures")[i] for i in range(3)
    )
    return versions.withColumn("signatures", order_minhashes([*texts.values()])).select(
        "doc_id",
        F.length(texts["text"]).cast("long").alias("n_chars"),
        F.sha2(texts["edited"], 256).alias("edited_sha256"),
        signature_to_hex(text_signature).alias("fingerprint"),
        signature_to_hex(edited_signature).alias("edited_fingerprint"),
        signature_similarity(text_signature, edited_signature).alias("near_edited"),
        signature_similarity(text_signature, next_signature).alias("near_next"),
    )


def is_held_out() -> Column:
    """Return whether a row's id is in the 20% holdout split, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents outside the holdout split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability from its text alone."""
    score = toxicity_model(spark, data_dir).score(F.col("text"))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate connected component."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash_components(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_document_chunks(docs: DataFrame) -> DataFrame:
    """Chunk documents to fit a training sequence, and add a checksum of each chunk's token ids."""
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's sequence and offset."""
    chunks = build_document_chunks(read_table(spark, data_dir, "documents")).drop("ids")
    return pack_pieces(chunks, SEQUENCE_TOKENS).select(*PIECE_COLUMNS)


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text."""
    longest = F.col("longest_run")
    exponent = F.call_function("div", 1000 * longest["length"], longest["period"])
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest_run.*",
        exponent.alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def url_verdicts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a model trained on `labelled`."""
    classified = classify_urls(
        pages.select("page_id", "url"), fit_url_model(labelled), URL_RULES
    )
    return classified.drop("url")


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in a 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    weights = importance_weights(
        docs, target, HashedNgrams(shortest=1, longest=1, buckets=10_000)
    )
    sampled = draw(weights, share=0.1, min_words=20, seed=2024)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")
