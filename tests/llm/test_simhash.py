"""Test SimHash clustering and the Gray code index against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rankcast.llm import queries
from rankcast.llm.gray_index import gray_rank, near_duplicate_edges, shard_masks
from rankcast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from rankcast.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    folded_words,
    reference_component_ids,
    generate_text,
)


def reference_simhash(text):
    words = folded_words(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def reference_clusters(fingerprints, max_distance=4):
    return reference_component_ids(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes = [
        row.id for row in spark.range(64).orderBy(gray_rank(F.col("id"))).collect()
    ]
    assert all((a ^ b).bit_count() == 1 for a, b in pairwise(codes))


@pytest.mark.parametrize("n_items", [0, 10**6, 10**9, 10**11])
def test_similar_fingerprints_share_a_shard_at_any_scale(n_items):
    masks = shard_masks(n_items, 4)
    for flipped_bits in combinations([*range(10), 31, 32, 62, 63], 4):
        assert any(mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks)
    assert n_items / 2 ** min((mask % 2**64).bit_count() for mask in masks) <= 2048


@pytest.mark.parametrize(("distance", "page_size"), [(4, 1024), (4, 5), (1, 2)])
def test_index_preserves_connected_components_with_skewed_shards(
    spark, distance, page_size
):
    rng = random.Random(4)
    fingerprints = {rng.getrandbits(64) for _ in range(50)} | {
        0,
        15,
        31,
        2**63,
        2**64 - 1,
    }
    for centre in [*[rng.getrandbits(64)] * 600, *fingerprints]:
        fingerprints.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    fingerprints = dict(enumerate(sorted(fingerprints)))
    rows = [
        (item_id, to_signed_int64(value)) for item_id, value in fingerprints.items()
    ]
    fingerprints_df = create_local_df(spark, rows, "id long, fingerprint long")
    edges = {
        tuple(sorted(edge))
        for edge in near_duplicate_edges(fingerprints_df, distance, page_size).collect()
    }
    actual = reference_component_ids(
        {item_id: item_id for item_id in fingerprints}, lambda a, b: (a, b) in edges
    )
    assert actual == reference_clusters(fingerprints, distance)


def test_clusters_edge_case_texts_and_chained_edits(spark):
    base_text = generate_text(5, 900)
    texts = EDGE_CASE_TEXTS + [
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n "),
    ]
    texts += [replace_words(base_text, *range(0, 30 * n, 30)) for n in range(25)]
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)
    }
    cluster_ids = reference_clusters(fingerprints)
    assert 3 < len(set(cluster_ids.values())) < len(texts) - 10
    expected = [
        (doc_id, to_signed_int64(value), cluster_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(
        near_duplicate_groups(create_documents_df(spark, texts)), expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark,
        {None: "lost", -7: "same text", 3: "Same  text", 2**40: generate_text(1, 30)},
    )
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df, docs_df.filter("doc_id != 3"))
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_query_matches_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_records(sample, "documents")
    }
    cluster_ids = reference_clusters(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", cluster_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample), expected)
