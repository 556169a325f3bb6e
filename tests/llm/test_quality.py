"""Tests for quality rules against Python and SQL reference implementations."""

import random
import re
from collections import Counter

import duckdb
import pytest

from rankcast.errors import RankcastError
from rankcast.llm import queries, queries_sql
from rankcast.llm.quality import Rule, evaluate_quality
from rankcast.llm.tables import read_corpus_table
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
CLEAN_TEXT = " the ".join(generate_text(seed, 9) for seed in range(10))


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "a b", "#", "<é>", " ", " ", "\n", "\r\n", "\t"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=n)) for n in range(120)]
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        evaluate_quality(create_documents_df(spark, texts)).select(*BASE_COLUMNS),
        expected,
    )


def test_reports_failed_rules_by_name(spark):
    lines = [f"the {generate_text(seed, 9)}" for seed in range(10)]
    cases = {
        CLEAN_TEXT: [],
        "the " + generate_text(1, 40): ["n_words"],
        CLEAN_TEXT.replace("the", "the #%"): ["symbol_ratio"],
        generate_text(1, 90, "de").replace("ein", "eint"): ["stop_word_ratio"],
        CLEAN_TEXT
        + "".join(f" {n}" for n in range(1000, 1040)): ["letterless_word_ratio"],
        f"{CLEAN_TEXT} {CLEAN_TEXT}": ["repeat_word_ratio"],
        CLEAN_TEXT + "\nagain\nagain\nagain": ["dup_line_ratio"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_ratio"],
        "...\n".join(lines): ["ellipsis_line_ratio"],
    }
    result_df = evaluate_quality(create_documents_df(spark, list(cases))).select(
        "doc_id", "failed_rules", "kept"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, failed, not failed) for doc_id, failed in enumerate(cases.values())],
    )


def test_thresholds_are_inclusive(spark):
    docs_df = create_documents_df(spark, ["a", "a b", "a b c", "a b c d", None])
    passed_df = evaluate_quality(docs_df, [Rule("n_words", 2, 3)]).where("kept")
    assert_rows_equal(passed_df.select("doc_id"), [(1,), (2,)])
    assert evaluate_quality(docs_df, []).where("kept").count() == 5
    with pytest.raises(RankcastError, match="Unknown measure"):
        evaluate_quality(docs_df, [Rule("beauty", 1)])


def test_handles_empty_input_and_duplicate_rows(spark):
    docs_df = create_documents_df(spark, {1: CLEAN_TEXT, None: CLEAN_TEXT})
    assert evaluate_quality(docs_df.limit(0)).collect() == []
    assert_rows_equal(
        evaluate_quality(docs_df.union(docs_df)).select("kept"), [(True,)] * 4
    )


def test_plan_is_a_projection_without_python_udfs(spark, sample):
    plan = get_physical_plan(
        evaluate_quality(read_corpus_table(spark, sample, "documents"))
    )
    assert not re.search("Exchange|Generate|Join|Aggregate|Python|Arrow|Pandas", plan)


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(queries_sql.QUALITY_COUNTS).fetchall()
    rows = queries.quality_verdicts(spark, sample).collect()
    assert_rows_equal([row[:7] for row in rows], expected)
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(row.kept for row in rows) > 0.7 * len(rows)
