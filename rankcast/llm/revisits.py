"""Resolve "not modified" revisit records in a web archive to the content they refer to.

A crawler that receives a 304 stores a revisit record without a payload. If the cache validators
match, its content is the payload of the latest earlier complete response for the same URL, with
the stored headers updated from the revisit (RFC 9111, sections 3.2 and 4.3.4).

The as-of join is a forward fill over narrow rows, with frequently crawled URLs split into time
ranges. Payloads are shuffled only once, in the final join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.llm.expressions import bind_once
from rankcast.llm.urls import canonical_url
from rankcast.llm.warc import header_value
from rankcast.operators.ordered import fill_gaps
from rankcast.sources.workspace import materialize

# Hop-by-hop headers, which apply to a single connection and are never stored.
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)
# Headers needed to decode the stored payload, which a revisit must not overwrite.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)

_IS_COMPLETE_RESPONSE = "record_type = 'response' AND status = 200 AND payload IS NOT NULL AND truncated IS NOT TRUE"
_IS_REVISIT = (
    "record_type = 'revisit' AND endswith(profile, '/server-not-modified')"
    " OR record_type IN ('revisit', 'response') AND status = 304"
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, given records with the ``parse_records`` schema.

    ``response_id`` and ``response_fetched_at`` identify the latest complete 200 response for the
    same canonical URL fetched strictly earlier; ties go to the highest ``record_id``. There is no
    fallback to an older response. ``outcome`` is one of:

    - ``resolved``: the only outcome that populates the merged ``headers`` and the ``payload``;
    - ``unplaced``: the URL or timestamp is null or malformed;
    - ``no_earlier_response``;
    - ``digest_mismatch``, ``etag_mismatch`` or ``last_modified_mismatch``;
    - ``no_common_validator``: validators are present, but the two records have none in common.

    Duplicate revisits produce duplicate rows; duplicate responses do not affect the result.
    """
    captures = materialize(
        records.filter(f"({_IS_COMPLETE_RESPONSE}) OR ({_IS_REVISIT})").select(
            F.monotonically_increasing_id().alias("capture"),
            F.expr(f"({_IS_COMPLETE_RESPONSE}) IS TRUE").alias("is_full"),
            canonical_url("url").alias("canonical_url"),
            _cache_validators().alias("validators"),
            F.xxhash64("headers", "payload").alias("content"),
            *("record_id", "url", "fetched_at", "headers", "payload"),
        )
    )
    revisits = _with_latest_response(captures).withColumn(
        "outcome", _resolution_outcome()
    )
    is_resolved = F.col("outcome") == "resolved"
    # Unresolved revisits join on their own id, which matches nothing and avoids null-key skew.
    join_key = F.when(is_resolved, F.col("response.capture")).otherwise(
        F.col("capture")
    )
    responses = captures.filter("is_full").selectExpr(
        "capture wanted", "headers stored", "payload"
    )
    return (
        revisits.withColumn("wanted", join_key)
        .join(responses, "wanted", "left")
        .select(
            *("record_id", "url", "canonical_url", "fetched_at", "outcome"),
            F.col("response.record_id").alias("response_id"),
            F.col("response.fetched_at").alias("response_fetched_at"),
            F.when(is_resolved, merge_headers(F.col("stored"), F.col("headers"))).alias(
                "headers"
            ),
            "payload",
        )
    )


def merge_headers(stored: Column, revisit: Column) -> Column:
    """Merge revisit headers into the stored ones, replacing all values of each updatable name."""

    def apply_updates(updates: Column) -> Column:
        updated_names = F.transform(updates["name"], lambda name: F.lower(name))
        return F.concat(
            _drop_headers(_end_to_end_headers(stored), updated_names), updates
        )

    return bind_once(
        _drop_headers(_end_to_end_headers(revisit), F.lit(list(PAYLOAD_HEADERS))),
        apply_updates,
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Return each revisit with its latest earlier ``response`` struct, or null if there is none."""
    has_url_and_time = F.expr("canonical_url IS NOT NULL AND fetched_at IS NOT NULL")
    metadata = captures.drop("payload").withColumn(
        "headers", F.expr("if(is_full, NULL, headers)")
    )
    response = F.expr(
        "if(is_full, struct(capture, record_id, fetched_at, validators), NULL)"
    )
    order_by = ["fetched_at", "is_full", "coalesce(record_id, '')", "content"]
    filled = fill_gaps(
        metadata.filter(has_url_and_time),
        ["canonical_url"],
        order_by,
        {"response": response},
    )
    earlier_response = F.expr("if(response.fetched_at < fetched_at, response, NULL)")
    with_response = filled.withColumn("response", earlier_response)
    return with_response.unionByName(
        metadata.filter(~has_url_and_time), allowMissingColumns=True
    ).filter("NOT is_full")


def _cache_validators() -> Column:
    # A 304 stored as a response record carries the digest of its own empty body.
    has_content_digest = F.expr("record_type = 'revisit' OR status = 200")
    return F.struct(
        F.when(has_content_digest, F.lower("payload_digest")).alias("digest"),
        header_value(F.col("headers"), "etag").alias("etag"),
        header_value(F.col("headers"), "last-modified").alias("last_modified"),
    )


def _resolution_outcome() -> Column:
    revisit = F.col("validators")
    stored = F.col("response.validators")
    # A weak ETag matches any stored ETag with the same value; a strong one needs a strong match.
    etag_matches = (revisit["etag"] == stored["etag"]) | (
        revisit["etag"] == F.concat(F.lit("W/"), stored["etag"])
    )
    date_matches = revisit["last_modified"] == stored["last_modified"]
    digest_matches = revisit["digest"] == stored["digest"]
    any_validator = F.coalesce(
        revisit["etag"],
        revisit["last_modified"],
        stored["etag"],
        stored["last_modified"],
    )
    return (
        F.when(F.expr("canonical_url IS NULL OR fetched_at IS NULL"), "unplaced")
        .when(F.col("response").isNull(), "no_earlier_response")
        .when(~digest_matches, "digest_mismatch")
        .when(~etag_matches, "etag_mismatch")
        .when(etag_matches.isNull() & ~date_matches, "last_modified_mismatch")
        .when(
            etag_matches | date_matches | digest_matches | any_validator.isNull(),
            "resolved",
        )
        .otherwise("no_common_validator")
    )


def _end_to_end_headers(headers: Column) -> Column:
    """Drop hop-by-hop headers, including any listed in ``Connection``."""
    connection = F.filter(
        headers, lambda header: F.lower(header["name"]) == "connection"
    )
    connection_options = F.split(
        F.lower(F.concat_ws(",", connection["value"])), r"\s*,\s*"
    )
    all_headers = F.coalesce(headers, F.array())
    return _drop_headers(
        all_headers, F.concat(connection_options, F.lit(list(CONNECTION_HEADERS)))
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    def drop_by_name(names: Column) -> Column:
        return F.filter(
            headers, lambda header: ~F.array_contains(names, F.lower(header["name"]))
        )

    return bind_once(names, drop_by_name)
