"""Parse web archive (WARC) records and resolve "not modified" revisits to their content.

When a server returns 304, the crawler stores a *revisit* record without a body. The page is
reconstructed from an earlier *response* record and the updated headers from the 304.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.batches import limit_arrow_batch_size
from tillwise.llm.columns import all_matches, evaluate_once
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize

# Headers that a 304 response should refresh (RFC 9110, 15.4.5). None of them describes the body.
REFRESHED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*+)://(?:[^/?#]*@)?([^/?#]*+)([^?#]*+)\??([^#]*+)"
)
_TRACKING_PARAMETER_PATTERN = r"^(?i:utm_[a-z]+|gclid|fbclid)(=|$)"
_BLANK_LINE = "\r\n\r\n"
_RECORD_DELIMITER = f"{_BLANK_LINE}WARC/1."
_CONTENT_LENGTH_PATTERN = rb"(?i)\ncontent-length *:\s*([0-9]{1,18})\b"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    The scheme and host are lower-cased, and an empty path becomes `/`. User info, default ports,
    the fragment and tracking parameters are removed, and the remaining parameters are sorted.
    """

    def canonicalize(trimmed_url: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(trimmed_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
        )
        origin = F.lower(F.concat(scheme, F.lit("://"), host))
        origin = F.regexp_replace(
            origin, r"^(?:(http://.*):80|(https://.*):443)$", "$1$2"
        )
        params = F.filter(
            F.split(query, "&"),
            lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER_PATTERN),
        )
        query = F.regexp_replace(F.array_join(F.sort_array(params), "&"), "^(?=.)", "?")
        return F.when(
            host != "", F.concat(origin, F.regexp_replace(path, "^$", "/"), query)
        )

    return evaluate_once(F.btrim(url, F.lit(" <>")), canonicalize)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Stream records from `.warc` and `.warc.gz` files and parse them with `parse_records`.

    Content-Length determines record boundaries, so a WARC record embedded in a page stays in that
    page's payload. A record without a length ends at the next delimiter and is not `complete`.

    Spark splits the files at every occurrence of the record delimiter, and a single task
    reassembles each file's fragments. A compressed file is already read by one task. An
    uncompressed file is read by many, so its fragments are first repartitioned by file.
    """
    limit_arrow_batch_size(spark)
    fragments = spark.read.text(path, lineSep=_RECORD_DELIMITER)
    is_compressed = F.col("_metadata.file_name").endswith(".gz")
    compressed, uncompressed = (
        fragments.filter(condition).select(
            F.col("_metadata.file_path").alias("file"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
            F.col("value").cast("binary"),
        )
        for condition in (is_compressed, ~is_compressed)
    )
    ordered_fragments = compressed.union(
        uncompressed.repartition("file").sortWithinPartitions("file", "place")
    )
    return parse_records(
        ordered_fragments.mapInArrow(_reassemble_records, "record binary")
    )


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge fragments that were split at a delimiter within a record's declared length."""
    delimiter = _RECORD_DELIMITER.encode()
    schema = pa.schema({"record": pa.binary()})
    parts, remaining_bytes, current_file = [], 0, None
    for batch in batches:
        records = []
        for file, fragment in zip(
            batch["file"].to_pylist(), batch["value"].to_pylist()
        ):
            if file == current_file and remaining_bytes > len(_BLANK_LINE):
                parts.append(fragment)
                remaining_bytes -= len(delimiter) + len(fragment)
                continue
            if parts:
                records.append(delimiter.join(parts))
            parts = [fragment]
            remaining_bytes = _parse_record_size(fragment) - len(fragment)
            current_file = file
        yield pa.record_batch([records], schema)
    if parts:
        yield pa.record_batch([[delimiter.join(parts)]], schema)


def _parse_record_size(fragment: bytes) -> int:
    """Return the record's header plus content block size in bytes, or 0 without Content-Length."""
    header = fragment.partition(_BLANK_LINE.encode())[0]
    length_match = re.search(_CONTENT_LENGTH_PATTERN, header)
    return len(header) + len(_BLANK_LINE) + int(length_match[1]) if length_match else 0


def parse_records(raw_df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse whole, uncompressed WARC records from a binary column. Other columns are dropped.

    Returns `record_id`, `type`, `url`, `date`, `profile`, `payload_digest`, the HTTP `status`, the
    HTTP `headers` as (name, value) pairs with lower-case names, the `payload` and a `complete` flag.
    A record is complete if it is not marked as truncated and matches its Content-Length. Payloads
    are never truncated. Each input row yields one row, with nulls for missing or malformed fields.
    """
    record, fields = F.col("record"), F.col("fields")

    def get_header_length(message: Column) -> Column:
        terminated = F.concat(F.decode(message, "ISO-8859-1"), F.lit(_BLANK_LINE))
        return F.instr(terminated, _BLANK_LINE) - 1

    def extract_header_text(message: Column, header_length_col: str) -> Column:
        return F.make_valid_utf8(
            F.substring(message, 1, F.col(header_length_col)).cast("string")
        )

    def extract_body(message: Column, header_length_col: str, size: Column) -> Column:
        return F.substring(
            message, F.col(header_length_col) + len(_BLANK_LINE) + 1, size
        )

    block = F.col("block")
    content_length = get_header(fields, "content-length").try_cast("int")
    is_http = F.substring(block, 1, 5) == F.lit(b"HTTP/")
    trailer_start = F.col("warc_end") + len(_BLANK_LINE) + F.length(block) + 1
    trailer = F.substring(record, trailer_start, len(_BLANK_LINE))
    has_valid_framing = (F.length(block) == content_length) & F.startswith(
        F.lit(_BLANK_LINE.encode()), trailer
    )
    is_complete = has_valid_framing & F.isnull(get_header(fields, "warc-truncated"))
    status = F.regexp_extract("http", r"^HTTP/\S+ ([0-9]{3})", 1).try_cast("int")
    return (
        raw_df.select(F.col(record_col).cast("binary").alias("record"))
        .withColumn("warc_end", get_header_length(record))
        .withColumn("fields", _parse_headers(extract_header_text(record, "warc_end")))
        .withColumn(
            "block",
            extract_body(record, "warc_end", F.least(content_length, F.length(record))),
        )
        .withColumn("http_end", F.when(is_http, get_header_length(block)))
        .withColumn("http", extract_header_text(block, "http_end"))
        .select(
            get_header(fields, "warc-record-id").alias("record_id"),
            F.lower(get_header(fields, "warc-type")).alias("type"),
            get_header(fields, "warc-target-uri").alias("url"),
            get_header(fields, "warc-date").try_cast("timestamp").alias("date"),
            get_header(fields, "warc-profile").alias("profile"),
            get_header(fields, "warc-payload-digest").alias("payload_digest"),
            status.alias("status"),
            _parse_headers(F.col("http")).alias("headers"),
            F.coalesce(extract_body(block, "http_end", F.length(block)), block).alias(
                "payload"
            ),
            F.coalesce(is_complete, F.lit(False)).alias("complete"),
        )
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the header with the given lower-case name, or null if absent."""
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def resolve_revisits(
    records: DataFrame, refreshed_headers: Sequence[str] = REFRESHED_HEADERS
) -> DataFrame:
    """Resolve each not-modified revisit to the latest earlier full response for its URL.

    `records` has the columns of `parse_records`; others are ignored. A full response is one that is
    complete and has status 200. Returns one row per not-modified revisit, including duplicates, with
    `record_id`, the canonical `url`, `date`, `original_id`, `original_date` and an `outcome`:

    - `no_earlier_response` if there is no match, or the URL or date is missing;
    - `validator_mismatch` if the records differ in payload digest, ETag (weak comparison) or,
      when ETags are unavailable, Last-Modified;
    - `no_validator` if none of those validators is present in both records;
    - `resolved`, the only outcome that populates `headers` and `payload`. Revisit headers listed in
      `refreshed_headers` replace those of the same name; all others come from the response.

    Ties between responses with the same timestamp go to the highest record id. Empty input gives
    empty output.
    """
    is_revisit = (F.col("type") == "revisit") & F.coalesce(
        F.col("profile").contains(NOT_MODIFIED_PROFILE), F.col("status") == 304
    )
    is_full_response = (
        (F.col("type") == "response") & (F.col("status") == 200) & F.col("complete")
    )
    # Assign row ids first: this also blocks filter pushdown, which would parse the records again.
    with_ids = records.withColumn("serial", F.monotonically_increasing_id())
    materialized = materialize(
        with_ids.filter(is_revisit | is_full_response).select(
            "serial",
            (F.col("type") == "response").alias("is_full"),
            canonical_url(F.col("url")).alias("url"),
            *("record_id", "date", "payload_digest", "headers", "payload"),
        ),
        "records",
        bulky=True,
    )
    originals = materialized.filter("is_full").select(
        F.col("serial").alias("source"),
        F.struct("record_id", "date", "payload_digest", "headers", "payload").alias(
            "original"
        ),
    )
    revisits = materialized.filter(~F.col("is_full")).join(
        _match_latest_responses(materialized), "serial", "left"
    )
    original = F.col("original")
    is_resolved = F.col("outcome") == "resolved"
    merged_headers = _merge_headers(
        original["headers"], F.col("headers"), refreshed_headers
    )
    return (
        lookup(revisits, originals, "source", "left")
        .withColumn(
            "outcome",
            _resolution_status(F.col("headers"), F.col("payload_digest"), original),
        )
        .select(
            *("record_id", "url", "date"),
            original["record_id"].alias("original_id"),
            original["date"].alias("original_date"),
            "outcome",
            F.when(is_resolved, merged_headers).alias("headers"),
            F.when(is_resolved, original["payload"]).alias("payload"),
        )
    )


def _match_latest_responses(records: DataFrame) -> DataFrame:
    """Map each revisit's `serial` to that of its response (`source`) with an as-of join.

    Record keys are range-partitioned, so a hot URL's history is spread over as many tasks as
    needed. Each partition needs only the last response from the preceding partitions.
    """
    candidate = F.when(F.col("is_full"), F.struct("url", "date", "record_id", "serial"))
    timeline = materialize(
        records.select("url", "date", "is_full", "record_id", "serial")
        .dropna(subset=["url", "date"])
        .repartitionByRange("url", "date", "is_full", "serial")
        .withColumn("range", F.spark_partition_id()),
        "timeline",
    )
    preceding_partitions = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_forward = (
        timeline.groupBy("range")
        .agg(F.max(candidate).alias("last"))
        .select("range", F.max("last").over(preceding_partitions).alias("carried"))
    )
    latest_in_partition = F.max(candidate).over(
        Window.partitionBy("range", "url").orderBy("date", "is_full")
    )
    latest_before_partition = F.when(
        F.col("carried.url") == F.col("url"), F.col("carried")
    )
    # Safe to broadcast: one row per shuffle partition, regardless of archive size.
    return (
        timeline.join(F.broadcast(carry_forward), "range")
        .withColumn(
            "source", F.greatest(latest_in_partition, latest_before_partition)["serial"]
        )
        .filter(~F.col("is_full"))
        .select("serial", "source")
    )


def _resolution_status(headers: Column, digest: Column, original: Column) -> Column:
    def get_etag(header_pairs: Column) -> Column:
        return F.regexp_replace(get_header(header_pairs, "etag"), "^W/", "")

    original_headers = original["headers"]
    same_version = F.coalesce(
        get_etag(headers) == get_etag(original_headers),
        get_header(headers, "last-modified")
        == get_header(original_headers, "last-modified"),
    )
    validators_match = F.least(
        same_version, F.lower(digest) == F.lower(original["payload_digest"])
    )
    return (
        F.when(original.isNull(), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("no_validator")
    )


def _merge_headers(
    original_headers: Column, revisit_headers: Column, refreshed_headers: Sequence[str]
) -> Column:
    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            original_headers,
            lambda header: ~F.array_contains(updates["name"], header["name"]),
        )
        return F.concat(F.coalesce(unchanged, F.array()), updates)

    allowed_updates = F.filter(
        revisit_headers,
        lambda header: header["name"].isin([n.lower() for n in refreshed_headers]),
    )
    return evaluate_once(F.coalesce(allowed_updates, F.array()), apply_updates)


def _parse_headers(header_text: Column) -> Column:
    """Parse the fields after the start line, unfolding lines that begin with whitespace."""

    def parse_field(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(
            F.lower(F.btrim(name, F.lit("\n "))).alias("name"), value.alias("value")
        )

    unfolded = F.regexp_replace(header_text, r"\r\n[ \t]++", " ")
    return F.transform(all_matches(unfolded, r"\n[^:\r\n]++:[^\r\n]*+"), parse_field)
