"""Test the Bloom filter cascade, and check URL rule matching against a linear scan."""

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rankcast.errors import RankcastError
from rankcast.llm import queries, queries_sql
from rankcast.llm.bloom_cascade import BloomCascade
from rankcast.llm.url_filter import RULES_SCHEMA, apply_url_rules
from rankcast.sources.tables import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import get_physical_plan


def run_url_filter(spark, urls, rules, **options):
    pages_df = create_local_df(spark, zip(urls), "url string").withColumn(
        "Rule", F.lit(1)
    )
    return apply_url_rules(
        pages_df, create_local_df(spark, rules, RULES_SCHEMA), **options
    )


def test_cascade_is_compact_and_exact_for_known_keys(spark):
    universe_df = spark.range(100_000).selectExpr("string(id) AS key", "id")
    members_df = universe_df.filter("id % 500 = 7").union(spark.sql("SELECT NULL, 0"))
    cascade = BloomCascade.build(members_df.union(members_df), universe_df)
    is_member = cascade.contains(pa.array(map(str, range(100_000))))
    assert is_member.nonzero()[0].tolist() == list(range(7, 100_000, 500))
    assert len(cascade.levels) > 2
    assert sum(level.n_bits for level in cascade.levels) < 25 * 200


def test_matches_edge_case_urls_without_join_or_shuffle(spark):
    cases = [
        (
            "https://M.Example.ORG/es/a?x#y",
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://com/de/http://a.org/", "com", "/de/http://a.org/", "com/de/", "block"),
        ("http://É.com:80/de/\n", "É.com:80", "/de/\n", None, "allow"),
        (
            f"a://{'b.' * 20_000}com/fr/",
            f"{'b.' * 20_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    result_df = run_url_filter(spark, [case[0] for case in cases], queries.URL_RULES)
    assert_rows_equal(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_rules_split_across_cascades_match_linear_scan(spark):
    rng = random.Random(3)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randrange(max_length)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(24)
    ]
    rules += [("allow", "b.a", ""), ("block", "b.a", "")]
    url_parts = [generate_host_and_path(5) for _ in range(500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, "block", None))[2:])
        )
    urls = [f"http://{host}{path}" for host, path in url_parts]
    result_df = run_url_filter(
        spark, urls, rules, default="block", rules_per_cascade=13
    )
    assert_rows_equal(result_df.select("host", "path", "verdict", "rule"), expected)


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert_rows_equal(
        run_url_filter(spark, ["http://a/"], []).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert run_url_filter(spark, [], queries.URL_RULES[:1]).collect() == []
    for rule in [
        ("deny", "a", "/"),
        ("block", None, "/"),
        ("block", "a", "b"),
        (None, "a", "/"),
    ]:
        with pytest.raises(RankcastError, match="A rule needs"):
            run_url_filter(spark, ["http://a/"], [rule])


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/pages.parquet").create_view("pages")
        expected = conn.sql(queries_sql.URL_VERDICTS).fetchall()
    assert_rows_equal(queries.url_verdicts(spark, sample), expected)
