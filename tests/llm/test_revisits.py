"""Tests for WARC parsing, URL canonicalization and revisit resolution. All records are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from rankcast.llm.revisits import resolve_revisits
from rankcast.llm.urls import canonical_url
from rankcast.llm.warc import parse_records
from rankcast.sources.tables import create_local_df
from tests.helpers import assert_rows_equal

NOT_MODIFIED_PROFILE = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
A = 'ETag: "a"'
B = 'ETag: "b"'
MONDAY = "Last-Modified: Mon"
FRIDAY = "Last-Modified: Fri"


def build_warc_record(kind, record_id, host, minute, block, *fields):
    header_lines = [
        *("WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}"),
        f"WARC-Target-URI: http://{host}",
        f"WARC-Date: 2024-03-01T{minute // 60:02}:{minute % 60:02}:00Z",
        *(*fields, f"Content-Length: {len(block)}", "\r\n"),
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def build_http_headers(status, headers):
    return "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "\r\n"]).encode("latin-1")


def build_response_record(
    record_id, host, minute, *headers, status=200, body=None, fields=()
):
    block = build_http_headers(status, headers) + (
        record_id.encode() if body is None else body
    )
    return build_warc_record("response", record_id, host, minute, block, *fields)


def build_revisit_record(record_id, host, minute, *headers, fields=()):
    return build_warc_record(
        "revisit",
        record_id,
        host,
        minute,
        build_http_headers(304, headers),
        NOT_MODIFIED_PROFILE,
        *fields,
    )


def create_parsed_df(spark, records):
    return parse_records(create_local_df(spark, zip(records), "record binary"))


def test_canonicalizes_urls(spark):
    cases = [
        ("HTTP://User@Example.ORG:80", "http://example.org/"),
        (
            "<https://a.b:443/P?z=1&utm_source=x&a=2&a=1#top>",
            "https://a.b/P?a=2&a=1&z=1",
        ),
        ("https://a.b:80/%7e%2f%c3%a9%4?&", "https://a.b:80/~%2F%C3%A9%4"),
        (" http://a.b/x?gclid=1 ", "http://a.b/x"),
        *[(invalid_url, None) for invalid_url in (None, "", "a.b/x", "http:///x")],
    ]
    urls_df = create_local_df(spark, cases, "url string, expected string")
    assert_rows_equal(urls_df.select("url", canonical_url("url")), cases)


def test_parsing_preserves_payload_bytes_and_handles_malformed_records(spark):
    body = bytes(range(256)) * 4_000 + b"\r\n\r\nend"
    record = build_response_record(
        "r", "a/é", 5, "X-Long: one", "\ttwo", "X-Name:  café ", body=body
    )
    valid, truncated, malformed, missing = create_parsed_df(
        spark, [record, record[:-9], b"\xff\xfe", None]
    ).collect()
    assert (valid.url, valid.status, valid.truncated, valid.payload) == (
        "http://a/é",
        200,
        False,
        body,
    )
    assert valid.headers == [("X-Long", "one two"), ("X-Name", "café")]
    assert valid.fetched_at.astimezone(UTC) == datetime(2024, 3, 1, 0, 5, tzinfo=UTC)
    assert truncated.truncated
    assert (malformed.record_type, malformed.payload, missing.record_type) == (
        None,
        None,
        None,
    )


def test_revisit_resolution_outcomes(spark):
    responses = [
        build_response_record("old", "a", 1, A),
        *[build_response_record("new", "A:80/#top", 5, B, MONDAY)] * 2,
        build_response_record("failed", "a", 6, B, status=500),
        build_response_record("cut", "a", 6, B, fields=["WARC-Truncated: length"]),
        build_response_record("late", "b", 9, A),
        build_response_record(
            "weak", "c", 1, 'ETag: W/"a"', fields=["WARC-Payload-Digest: sha1:X"]
        ),
        *(
            build_response_record("tie1", "d", 1),
            build_response_record("tie2", "d", 1, body=b""),
        ),
        *(build_response_record("nowhere", "", 1), b"junk", None),
    ]
    cases = [
        (("a", 1, A), "no_earlier_response", None),
        (("a", 2, A), "resolved", "old"),
        (("a", 5, A), "resolved", "old"),
        (("a", 2, 'ETag: W/"a"'), "resolved", "old"),
        (("a/?utm_medium=x", 7, B, FRIDAY), "resolved", "new"),
        (("a", 7, MONDAY), "resolved", "new"),
        (("a", 7, A, MONDAY), "etag_mismatch", "new"),
        (("a", 7, FRIDAY), "last_modified_mismatch", "new"),
        (("a", 7), "no_common_validator", "new"),
        (("b", 7, A), "no_earlier_response", None),
        (("c", 7, A), "etag_mismatch", "weak"),
        (("d", 7), "resolved", "tie2"),
        (("", 7), "unplaced", None),
        (("a", 9_999, A), "unplaced", None),
    ]
    revisits = [
        build_revisit_record(str(i), *revisit_args)
        for i, (revisit_args, _, _) in enumerate(cases)
    ]
    expected = [(str(i), *outcome) for i, (_, *outcome) in enumerate(cases)]
    revisits += [
        revisits[1],
        build_revisit_record("digest", "c", 7, fields=["WARC-Payload-Digest: sha1:Y"]),
        build_response_record("plain 304", "a", 3, A, status=304),
        build_warc_record("revisit", "headless", "d", 3, b"", NOT_MODIFIED_PROFILE),
        build_warc_record(
            "revisit", "other profile", "a", 3, build_http_headers(200, [A])
        ),
    ]
    expected += [
        expected[1],
        ("digest", "digest_mismatch", "weak"),
        ("plain 304", "resolved", "old"),
        ("headless", "resolved", "tie2"),
    ]
    conflicting_columns = dict.fromkeys(
        ["response", "outcome", "capture", "stored"], F.lit(1)
    )
    rows = resolve_revisits(
        create_parsed_df(spark, responses + revisits).withColumns(conflicting_columns)
    ).collect()
    assert_rows_equal(
        [(row.record_id, row.outcome, row.response_id) for row in rows], expected
    )
    payloads = {"old": b"old", "new": b"new", "tie2": b""}
    for row in rows:
        assert row.payload == (
            payloads[row.response_id] if row.outcome == "resolved" else None
        )


def test_only_permitted_headers_are_updated(spark):
    response_headers = [
        A,
        "Content-Length: 1",
        "Set-Cookie: 1",
        "Set-Cookie: 2",
        "Server: s",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        A,
        "Content-Length: 0",
        "set-cookie: 3",
        "Age: 9",
        "Connection: X-Hop",
        "X-Hop: 1",
    ]
    records = [
        build_response_record("r", "a", 1, *response_headers),
        build_revisit_record("v", "a", 2, *revisit_headers),
    ]
    (row,) = resolve_revisits(create_parsed_df(spark, records)).collect()
    expected_headers = ["Content-Length: 1", "Server: s", A, "set-cookie: 3", "Age: 9"]
    assert [f"{name}: {value}" for name, value in row.headers] == expected_headers


@pytest.mark.usefixtures("tiny_slices")
def test_resolves_hot_url_across_slices(spark):
    fetch_minutes = [0, 3, 250, 251, 590]
    records = [
        build_response_record(str(minute), "hot", minute, A) for minute in fetch_minutes
    ]
    records += [
        build_revisit_record(str(minute), "hot", minute, A) for minute in range(1, 600)
    ]
    expected = [
        (str(m), str(max(f for f in fetch_minutes if f < m)).encode())
        for m in range(1, 600)
    ]
    assert_rows_equal(
        resolve_revisits(create_parsed_df(spark, records)).select(
            "record_id", "payload"
        ),
        expected,
    )


def test_empty_archive(spark):
    assert resolve_revisits(create_parsed_df(spark, [])).collect() == []
