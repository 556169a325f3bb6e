"""Test paragraph clustering and repeated passage detection against brute-force references."""

import random

import numpy as np
import pytest

from rankcast.llm import paragraphs
from rankcast.llm.arrays import mix64
from rankcast.llm.paragraphs import LshBanding, paragraph_clusters
from rankcast.llm.passages import repeated_passages
from rankcast.llm.spans import SPAN_SCHEMA, remove_spans
from rankcast.llm.substrings import removal_report, remove_repeats
from rankcast.llm.tables import select_texts
from rankcast.sources.tables import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    folded_words,
    reference_component_ids,
    generate_text,
)


def reference_clusters(texts):
    shingles_by_span = {}
    for doc_id, text in enumerate(texts):
        word_offset = 0
        for words in map(folded_words, (text or "").split("\n")):
            if len(words) >= 50:
                shingles = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
                shingles_by_span[doc_id, word_offset, len(words)] = shingles
            word_offset += len(words)
    cluster_ids = reference_component_ids(
        shingles_by_span, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    duplicate_clusters = {
        cluster_id for span, cluster_id in cluster_ids.items() if span != cluster_id
    }
    return [
        (*span, cluster_id[:2])
        for span, cluster_id in cluster_ids.items()
        if cluster_id in duplicate_clusters
    ]


def test_tuned_lsh_banding_has_high_recall_at_threshold():
    banding, n_pairs = LshBanding.tuned(0.8), 5_000
    assert banding.recall(0.8) >= 0.999 and banding.recall(0.2) < 0.01
    hashes = mix64(np.arange(n_pairs * 50, dtype=np.uint64)).reshape(n_pairs, 50)
    left_buckets, right_buckets = (
        banding.buckets(shingle_sets.ravel(), np.full(n_pairs, 45))
        for shingle_sets in (hashes[:, :45], hashes[:, 5:])
    )
    assert (left_buckets == right_buckets).any(axis=1).mean() >= 0.997
    assert (left_buckets == right_buckets).mean() == pytest.approx(
        0.8**banding.n_rows, abs=0.01
    )


@pytest.mark.parametrize("block_paragraphs", [512, 7])
def test_clusters_match_brute_force(spark, block_paragraphs):
    rng = random.Random(6)
    base_text = generate_text(6, 120)
    short_text = generate_text(7, 49)
    variants = [
        replace_words(base_text, *rng.sample(range(0, 120, 10), n % 6))
        for n in range(90)
    ]
    chained_edits = [
        replace_words(generate_text(8, 70), *range(5, 10 * n, 10)) for n in range(7)
    ]
    near_threshold = [
        f"{short_text} a b c d e",
        f"{short_text} v w x y z",
        f"{short_text} f g h i j k l",
    ]
    lines = [
        *variants,
        *chained_edits,
        *near_threshold,
        short_text,
        short_text,
        base_text.upper(),
        base_text.replace(" ", " \t"),
    ]
    rng.shuffle(lines)
    texts = EDGE_CASE_TEXTS + [
        "\nin brief\n".join(lines[i : i + 3]) for i in range(0, len(lines), 3)
    ]
    clusters_df = paragraph_clusters(
        select_texts(create_documents_df(spark, texts)), 50, 5, 0.8, block_paragraphs
    )
    expected = reference_clusters(texts)
    assert len({cluster_id for *_, cluster_id in expected}) >= 3
    assert_rows_equal(clusters_df, expected)


def test_prunes_comparison_tiles_for_copies_with_unique_edits(spark, monkeypatch):
    def spy_on_tiles(*args, original_fn=paragraphs._tiles):
        tile_counts.append((tiles_df := original_fn(*args)).count())
        return tiles_df

    monkeypatch.setattr(paragraphs, "_tiles", spy_on_tiles)
    base_text, tile_counts = generate_text(6, 70), []
    texts = [base_text] * 9 + [
        replace_words(base_text, 10 + n % 20, 50, mark=f"x{n}-") for n in range(3_000)
    ]
    clusters_df = paragraph_clusters(
        select_texts(create_documents_df(spark, texts)), 50, 5, 0.8, block_paragraphs=20
    )
    # Without pruning by the similarity bound, each copy would be replicated to all 150 blocks.
    assert clusters_df.count() == 9 and tile_counts[0] < 100


def test_passages_cover_exactly_the_ngrams_seen_in_earlier_documents(spark):
    rng = random.Random(7)
    source_words = generate_text(9, 150).split()
    window_size = 12
    texts = [*EDGE_CASE_TEXTS, "again " * 20, "a b " * 9, "b a " * 6, "b a " * 5]
    for seed in range(60):
        start, length = rng.randrange(140), rng.randint(8, 30)
        passage = rng.choice(" \n").join(source_words[start : start + length])
        texts.append(
            f"{generate_text(2_000 + seed, seed % 5)} {passage} {generate_text(3_000 + seed, seed % 7)}"
        )
    first_doc_by_ngram, expected = {}, set()
    for doc_id, words in enumerate(map(folded_words, texts)):
        for i in range(len(words) - window_size + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + window_size]), doc_id)
                < doc_id
            ):
                expected |= {(doc_id, i + offset) for offset in range(window_size)}
    spans = repeated_passages(
        select_texts(create_documents_df(spark, texts)), window_size
    ).collect()
    assert {
        (doc, span_start + offset)
        for doc, span_start, length in spans
        for offset in range(length)
    } == expected


def test_span_removal_cleans_up_adjacent_whitespace(spark):
    cases = [
        ("a b\nc d\ne f", [(2, 2)], "a b\ne f"),
        ("a b\nc d", [(0, 2)], "c d"),
        ("a b\nc d", [(2, 2)], "a b"),
        ("a b c\nd", [(1, 2)], "a\nd"),
        ("é 😀 c d e f", [(1, 2), (2, 1), (4, 1)], "é d f"),
        ("a b", [(0, 1), (1, 9)], ""),
        ("a b", [(7, 1)], "a b"),
        (" untouched \n", [], " untouched \n"),
        (None, [(0, 1)], None),
    ]
    spans = [
        (i, *span) for i, (_, doc_spans, _) in enumerate(cases) for span in doc_spans
    ]
    docs_df = create_documents_df(spark, [case[0] for case in cases])
    for doc, text, removed_ranges in remove_spans(
        docs_df, create_local_df(spark, spans, SPAN_SCHEMA)
    ).collect():
        assert text == cases[doc.doc_id][2]
        removed_offsets = {
            i for start, end in removed_ranges for i in range(start, end)
        }
        assert "".join(
            c for i, c in enumerate(doc.text or "") if i not in removed_offsets
        ) == (text or "")


def test_preserves_first_occurrences_and_clean_documents(spark):
    paragraph = generate_text(10, 100)
    passage = generate_text(11, 51)
    footer = generate_text(12, 49)
    near_duplicate = replace_words(paragraph, 33, 66)
    cases = {
        1: (f"{paragraph}\n{footer}", f"{paragraph}\n{footer}"),
        2: (f"top\n{near_duplicate}\nend", "top\nend"),
        3: (
            f"{generate_text(13, 80)} {passage} x",
            f"{generate_text(13, 80)} {passage} x",
        ),
        4: (f"y {passage} {generate_text(14, 80)}", f"y {generate_text(14, 80)}"),
        5: (f"z\n{footer}", f"z\n{footer}"),
        6: (paragraph, ""),
        7: (None, None),
        None: (paragraph, paragraph),
    }
    docs_df = create_documents_df(
        spark, {doc_id: before for doc_id, (before, _) in cases.items()}
    )
    expected_df = create_documents_df(
        spark, {doc_id: after for doc_id, (_, after) in cases.items()}
    )
    cleaned_df = remove_repeats(docs_df.union(docs_df))
    assert cleaned_df.columns == docs_df.columns
    assert_rows_equal(cleaned_df, expected_df.union(expected_df))


def test_removes_short_near_duplicate_paragraphs_and_keeps_boilerplate(spark):
    # Synthetic data: each paragraph's last word is changed, so no 50-word window matches exactly.
    word_counts = [20, 14, 20, 30, 30]
    lines = [generate_text(20 + i, n_words) for i, n_words in enumerate(word_counts)]
    a, b, c, d, e = (
        replace_words(line, n_words - 1)
        for line, n_words in zip(lines, word_counts, strict=True)
    )
    heading = generate_text(30, 3)
    interleaved_text = f"{a}\none\n{b}\ntwo\n{c}\nthree\n{heading}"
    cases = {
        1: ("\n".join([*lines, heading]),) * 2,
        2: (f"top\n{a}\n\n{heading}\n{b}\n{c}\nend", "top\nend"),
        3: (f"{d}\nnew words\n{e}\nmore of them\n{b}", f"new words\nmore of them\n{b}"),
        4: (interleaved_text, interleaved_text),
    }
    docs_df = create_documents_df(
        spark, {doc_id: before for doc_id, (before, _) in cases.items()}
    )
    expected = [(doc_id, after) for doc_id, (_, after) in cases.items()]
    assert_rows_equal(remove_repeats(docs_df).select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert removal_report(create_documents_df(spark, [])).collect() == []
