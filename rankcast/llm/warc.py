"""Parse WARC records (ISO 28500) using built-in Spark SQL functions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.llm.expressions import bind_once

_BLANK_LINE = "\r\n\r\n"


def parse_records(df: DataFrame, column: str = "record") -> DataFrame:
    """Parse a binary column of uncompressed WARC records into one row per record.

    Returns ``record_id``, ``record_type``, ``url``, ``fetched_at``, ``profile``,
    ``payload_digest``, ``truncated``, and the HTTP ``status``, ``headers`` and ``payload``. Fields
    missing from a null or malformed record are null. A record shorter than its declared
    Content-Length is flagged as ``truncated``.
    """
    # A generator stops Spark from re-parsing the record for each column referenced in a filter.
    return df.select(F.inline(F.array(_parse_message(F.col(column), _parse_record))))


def header_value(headers: Column, name: str) -> Column:
    """Return the first value of a header, or null if it is absent. ``name`` must be lowercase."""
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def _parse_record(_head: Column, fields: Column, block: Column) -> Column:
    def get_field(name: str) -> Column:
        return header_value(fields, name)

    def build_record(head: Column, headers: Column, payload: Column) -> Column:
        status = F.regexp_extract(head, r"^HTTP/[\d.]+ +(\d{3})\b", 1).try_cast("int")
        is_incomplete = F.coalesce(F.length(block) < content_length, F.lit(True))
        return F.struct(
            get_field("warc-record-id").alias("record_id"),
            F.lower(get_field("warc-type")).alias("record_type"),
            get_field("warc-target-uri").alias("url"),
            get_field("warc-date").try_cast("timestamp").alias("fetched_at"),
            get_field("warc-profile").alias("profile"),
            get_field("warc-payload-digest").alias("payload_digest"),
            (is_incomplete | get_field("warc-truncated").isNotNull()).alias(
                "truncated"
            ),
            status.alias("status"),
            F.when(status.isNotNull(), headers).alias("headers"),
            F.when(status.isNotNull(), payload).alias("payload"),
        )

    content_length = get_field("content-length").try_cast("int")
    return _parse_message(F.substring(block, 1, content_length), build_record)


def _parse_message(
    content: Column, handler: Callable[[Column, Column, Column], Column]
) -> Column:
    """Split a binary message at its first blank line and call ``handler(head, fields, body)``."""

    def parse_parts(raw_bytes: Column, raw_head: Column) -> Column:
        body = F.substr(raw_bytes, F.length(raw_head) + len(_BLANK_LINE) + 1)
        head = _decode_bytes(raw_head)
        parts = (
            head.alias("head"),
            _parse_headers(head).alias("fields"),
            body.alias("body"),
        )
        return bind_once(
            F.struct(*parts),
            lambda msg: handler(msg["head"], msg["fields"], msg["body"]),
        )

    def split_message(raw_bytes: Column) -> Column:
        # Search the raw bytes without decoding them, since the body may not be text.
        raw_head = F.substring_index(raw_bytes.cast("string"), _BLANK_LINE, 1).cast(
            "binary"
        )
        return bind_once(raw_head, partial(parse_parts, raw_bytes))

    return bind_once(content, split_message)


def _decode_bytes(raw_bytes: Column) -> Column:
    return F.coalesce(
        F.try_validate_utf8(raw_bytes.cast("string")), F.decode(raw_bytes, "ISO-8859-1")
    )


def _parse_headers(head: Column) -> Column:
    """Parse headers into an ordered array of (``name``, ``value``), joining folded lines."""

    def parse_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(name.alias("name"), value.alias("value"))

    lines = F.split(F.regexp_replace(head, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line: line.rlike(r"^[^\s:]+:")), parse_line
    )
