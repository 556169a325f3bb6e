"""Tests for Merkle tree fingerprints: root hash equality and subtree diffs."""

import random
import re
from hashlib import sha256

import pytest

from rankcast.llm.merkle import compare_trees, fingerprint_documents, merkle_tree
from rankcast.llm.tables import read_corpus_table
from rankcast.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
)

LINES = [generate_text(line, 8) for line in range(200)]


def hash_parts(*parts):
    return sha256(":".join(parts).encode()).hexdigest()


def compare_text_pairs(spark, pairs):
    df = create_local_df(spark, pairs, "old string, new string")
    return [
        row[0]
        for row in df.select(compare_trees(*map(merkle_tree, df.columns))).collect()
    ]


def test_node_hashes_are_derived_from_children(spark):
    for tree in fingerprint_documents(
        create_documents_df(spark, EDGE_CASE_TEXTS)
    ).collect():
        text = EDGE_CASE_TEXTS[tree.doc_id] or ""
        leaves = [leaf for section in tree.sections for leaf in section.paragraphs]
        lines = enumerate(text.split("\n"))
        assert leaves == [
            (hash_parts("paragraph", line), i, len(line)) for i, line in lines
        ]
        for section in tree.sections:
            assert section.hash == hash_parts(
                "section", *(leaf.hash for leaf in section.paragraphs)
            )
        assert tree.root == hash_parts(
            "text", *(section.hash for section in tree.sections)
        )
        assert tree.n_chars == len(text)


def test_root_hashes_match_only_for_equal_texts(spark):
    docs_df = create_documents_df(
        spark, [None, "", "\n", "a\nb", "b\na", "a\nb\n", "a b", "a\nb"]
    )
    roots = [
        tree.root
        for tree in sorted(fingerprint_documents(docs_df.union(docs_df)).collect())
    ]
    assert [roots.index(root) // 2 for root in roots[1::2]] == [0, 0, 2, 3, 4, 5, 6, 3]
    assert fingerprint_documents(docs_df.limit(0)).collect() == []


def test_headings_and_blank_lines_start_sections(spark):
    tree = fingerprint_documents(
        create_documents_df(spark, ["a\n## Title\nb\n\n\nc"])
    ).first()
    assert {0, 1, 5} <= {section.paragraphs[0].line for section in tree.sections}


def test_insertion_preserves_other_section_hashes(spark):
    texts = ["\n".join(LINES), "\n".join([*LINES[:3], "new", *LINES[3:]])]
    trees = sorted(fingerprint_documents(create_documents_df(spark, texts)).collect())
    before, after = ({section.hash for section in tree.sections} for tree in trees)
    assert len(before) > 10 and len(before - after) <= 1


def test_tree_diff_matches_reference_line_diff(spark):
    rng = random.Random(2)
    pairs = [
        (None, ""),
        (None, "a"),
        ("a\nb", "b\na"),
        (EDGE_CASE_TEXTS[-1], EDGE_CASE_TEXTS[-1][:-500]),
    ]
    for size in range(1, 60):
        edited_lines = [
            line if rng.random() < 0.8 else rng.choice(LINES) for line in LINES[:size]
        ]
        pairs.append(
            ("\n".join(LINES[:size]), "\n".join(edited_lines[rng.randrange(2) :]))
        )
    for pair, result in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        old, new = ((text or "").split("\n") for text in pair)
        shared_lines = set(old) & set(new)
        assert result.removed_lines == [
            i for i, line in enumerate(old) if line not in shared_lines
        ]
        assert result.added_lines == [
            i for i, line in enumerate(new) if line not in shared_lines
        ]
        shared_chars = sum(len(line) + 1 for line in old + new if line in shared_lines)
        total_chars = sum(len(line) + 1 for line in old + new) + 1
        assert result.likeness == pytest.approx(
            1 if old == new else shared_chars / total_chars
        )


def test_tree_diff_scales_to_many_lines(spark):
    lines = list(map(str, range(60_000)))
    (result,) = compare_text_pairs(spark, [("\n".join(lines), "\n".join(lines[::2]))])
    assert (
        result.removed_lines == list(range(1, 60_000, 2)) and result.added_lines == []
    )


def test_plan_has_no_python_udfs_or_shuffle(spark, sample):
    plan = get_physical_plan(
        fingerprint_documents(read_corpus_table(spark, sample, "documents"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
