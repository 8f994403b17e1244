"""All WARC records in these tests are synthetic."""

import gzip
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tillwise.llm.warc import (
    canonical_url,
    parse_records,
    read_archives,
    resolve_revisits,
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
URL = "http://example.org/page"


def make_warc_record(
    record_id, minute, status, *headers, url=URL, body=b"", fields=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "\r\n"]).encode() + body
    date = (
        "never" if minute is None else datetime(2024, 1, 1) + timedelta(minutes=minute)
    )
    warc_headers = [
        "WARC/1.1",
        *fields,
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {str(date).replace(' ', 'T')}Z",
        f"WARC-Profile: {REVISIT_PROFILE}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_and_resolve(frame, records: list[bytes | None]):
    parsed = parse_records(
        frame("record binary, url string", [(r, "clash") for r in records])
    )
    return resolve_revisits(
        parsed.withColumns({"serial": F.lit(0), "outcome": F.lit("clash")})
    )


def test_canonicalizes_url_variants(frame):
    cases = [
        ("HTTP://user@Example.ORG:80#top", "http://example.org/"),
        (
            "<https://example.org:443/A?b=2&utm_source=x&&a=1>",
            "https://example.org/A?a=1&b=2",
        ),
        ("https://example.org:80/a/?", "https://example.org:80/a/"),
        *((text, None) for text in ("no url", "", None, "http://")),
    ]
    urls = frame("url string", [url for url, _ in cases])
    assert_rows(urls.select("url", canonical_url(F.col("url"))), cases)


def test_preserves_payload_and_merges_only_allowed_headers(frame):
    body = bytes(range(256)) * 4000 + b"\r\n\r\nmore"
    old_headers = [
        'ETag: "a"',
        "Vary: A",
        "vary: B",
        "Content-Type: text/html;",
        " charset=utf-8",
    ]
    new_headers = [
        'ETag: W/"a"',
        "Vary: C",
        "Content-Type: evil",
        "Content-Length: 0",
        "Age: 1:2",
    ]
    records = [
        make_warc_record("r", 0, 200, *old_headers, body=body),
        make_warc_record("v", 1, 304, *new_headers),
    ]
    (row,) = parse_and_resolve(frame, records).collect()
    assert (row.outcome, row.original_id, bytes(row.payload)) == ("resolved", "r", body)
    assert list(map(tuple, row.headers)) == [
        ("content-type", "text/html; charset=utf-8"),
        ("etag", 'W/"a"'),
        ("vary", "C"),
        ("age", "1:2"),
    ]


def test_revisit_outcomes_for_validators_and_malformed_records(frame):
    digest = "WARC-Payload-Digest: sha1:"
    etag = 'ETag: "2"'
    last_modified = "Last-Modified: Monday"
    records = [
        make_warc_record("old", 1, 200, 'ETag: "1"'),
        make_warc_record("new", 5, 200, etag, last_modified, fields=[f"{digest}AA"]),
        make_warc_record("error", 6, 500, etag),
        make_warc_record("truncated", 6, 200, etag, fields=["WARC-Truncated: length"]),
        make_warc_record("short", 6, 200, etag, body=b"lost on the way")[:-9],
        make_warc_record("too early", 1, 304, 'ETag: "1"'),
        make_warc_record("stale", 7, 304, 'ETag: "1"', last_modified),
        *[make_warc_record("by date", 7, 304, last_modified)] * 2,
        make_warc_record("by digest", 7, 304, fields=[f"{digest}aa"]),
        make_warc_record("other digest", 7, 304, etag, fields=[f"{digest}BB"]),
        make_warc_record("bare", 7, 304),
        make_warc_record("undated", None, 304, etag),
        make_warc_record("nowhere", 7, 304, etag, url=""),
        make_warc_record(
            "other profile",
            7,
            304,
            etag,
            fields=["WARC-Profile: identical-payload-digest"],
        ),
        *(None, b"", b"\xff\xfe junk", make_warc_record("cut", 6, 200)[:40]),
    ]
    result = parse_and_resolve(frame, records)
    assert_rows(
        result.select(
            "record_id", "original_id", "outcome", F.col("payload").isNotNull()
        ),
        [
            ("too early", None, "no_earlier_response", False),
            ("stale", "new", "validator_mismatch", False),
            *[("by date", "new", "resolved", True)] * 2,
            ("by digest", "new", "resolved", True),
            ("other digest", "new", "validator_mismatch", False),
            ("bare", "new", "no_validator", False),
            ("undated", None, "no_earlier_response", False),
            ("nowhere", None, "no_earlier_response", False),
        ],
    )


def test_skewed_url_across_range_partitions_matches_brute_force(frame, configured):
    rng = random.Random(1)
    visits = [
        (
            rng.randrange(300),
            f"{n:04}",
            f"{URL}{rng.choice([0] * 30 + [*range(20)])}",
            n % 40 == 0,
        )
        for n in range(2000)
    ]
    records = [
        make_warc_record(record_id, minute, 200 if is_response else 304, url=url)
        for minute, record_id, url, is_response in visits
    ]
    responses = sorted(visit for visit in visits if visit[3])
    expected = [
        (
            record_id,
            [None, *(r[1] for r in responses if r[2] == url and r[0] < minute)][-1],
        )
        for minute, record_id, url, is_response in visits
        if not is_response
    ]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(settings | {"spark.sql.shuffle.partitions": "40"}):
        assert_rows(
            parse_and_resolve(frame, records).select("record_id", "original_id"),
            expected,
        )


def test_resolves_revisits_across_plain_and_gzip_files(spark, tmp_path):
    bodies = [bytes(range(256)) + b"\r\n" * n for n in range(4)]
    responses = [
        make_warc_record(n, 0, 200, "ETag: 1", url=f"{URL}{n}", body=bodies[n])
        for n in range(4)
    ]
    revisits = [
        make_warc_record(n, 1, 304, "ETag: 1", url=f"{URL}{n}") for n in range(4)
    ]
    (tmp_path / "first.warc.gz").write_bytes(b"".join(map(gzip.compress, responses)))
    (tmp_path / "again.warc").write_bytes(b"".join(revisits))
    rows = (
        resolve_revisits(read_archives(spark, str(tmp_path)))
        .orderBy("record_id")
        .collect()
    )
    assert [bytes(row.payload) for row in rows] == bodies


@pytest.mark.parametrize(
    ("name", "pack"), [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_record_embedded_in_payload_is_not_parsed(
    spark, configured, tmp_path, name, pack
):
    forged = make_warc_record(
        "forged", 0, 200, "ETag: 1", url=f"{URL}/victim", body=b"planted"
    )
    padding = random.Random(1).randbytes(3_000_000)
    bodies = [forged, b"see\r\n\r\n" + forged * 3, b"\r\n\r\nWARC/1.", b""]
    bodies.append(padding + forged * 2 + padding)
    records = [make_warc_record("victim", 1, 304, "ETag: 1", url=f"{URL}/victim")]
    for n, body in enumerate(bodies):
        records.append(
            make_warc_record("page", 0, 200, "ETag: 1", url=f"{URL}{n}", body=body)
        )
        records.append(make_warc_record(n, 1, 304, "ETag: 1", url=f"{URL}{n}"))
    (tmp_path / name).write_bytes(b"".join(map(pack, records)))
    size_limits = {
        "files.maxPartitionBytes": "500k",
        "execution.arrow.maxRecordsPerBatch": "2",
    }
    with configured(
        {f"spark.sql.{setting}": size for setting, size in size_limits.items()}
    ):
        rows = (
            resolve_revisits(read_archives(spark, str(tmp_path)))
            .orderBy("record_id")
            .collect()
        )
    assert [row.outcome for row in rows] == [
        *["resolved"] * len(bodies),
        "no_earlier_response",
    ]
    assert all(row.payload == body for row, body in zip(rows, bodies))


def test_missing_or_wrong_content_length_marks_record_incomplete(spark, tmp_path):
    def make_with_length(record_id: str, length_header: bytes) -> bytes:
        return re.sub(
            rb"Content-Length: \d+\r\n",
            length_header,
            make_warc_record(record_id, 0, 200, body=b"text" * 9),
        )

    records = [
        make_with_length("none", b""),
        make_with_length("short", b"Content-Length: 25\r\n"),
    ]
    records += [
        make_warc_record("whole", 0, 200),
        make_warc_record("cut off", 0, 200, body=b"text" * 99)[:-300],
    ]
    for name in ("a.warc", "b.warc"):
        (tmp_path / name).write_bytes(b"".join(records))
    expected = [("none", False), ("short", False), ("whole", True), ("cut off", False)]
    assert_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "complete"),
        expected * 2,
    )


def test_empty_archive_has_no_revisits(frame):
    assert parse_and_resolve(frame, []).collect() == []
