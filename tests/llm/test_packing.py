"""Tests for sequence packing: token coverage, sequence length and co-location of related documents."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rankcast.llm import packing, queries
from rankcast.llm.bm25 import Bm25Index, CorpusStatistics
from rankcast.llm.neighbours import find_nearest_neighbours, assign_offsets_by_neighbour
from rankcast.llm.packing import PackingSettings, pack_documents
from rankcast.llm.tokens import TextEncoder, text_encoder, tokenizer_file
from rankcast.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, read_records, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)

SMALL_SETTINGS = PackingSettings(end_id=1, sequence_tokens=128, shard_tokens=10_000)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.PACKING_TOKENIZER)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


def reference_bm25_scores(docs):
    """Compute pairwise BM25 scores, querying with each document's 32 top-weighted shared terms."""
    terms = sorted({term for doc in docs for term in doc})
    counts = np.array(
        [[counter[term] for term in terms] for counter in map(Counter, docs)]
    )
    doc_freqs = (counts > 0).sum(axis=0)
    lengths = counts.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(docs) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf * counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    shared_weights = weights * (doc_freqs > 1)
    query_mask = (np.argsort(-shared_weights, kind="stable").argsort() < 32) & (
        shared_weights > 0
    )
    return (query_mask @ weights.T) * (1 - np.eye(len(docs)))


def group_by_sequence(chunks):
    grouped = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in grouped[chunk.sequence_id]
        )
        grouped[chunk.sequence_id].append(chunk)
    return grouped


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    path = tokenizer_file(name)
    rng = random.Random(10)
    alphabet = [*"aJ1'.sΣé\u0301\u030c\u00a0\u2028 \n\t\x0b", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(alphabet, k=n)) for n in range(300)
    ]
    encoder = TextEncoder(Tokenizer.from_file(path).to_str())
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        path, texts
    )


def test_index_scores_match_bm25_formula():
    rng = random.Random(11)
    docs = [rng.choices(range(30), k=rng.randint(1, 40)) for _ in range(25)]
    lengths = np.array(list(map(len, docs)))
    doc_freqs = Counter(t for doc in docs for t in set(doc))
    stats = CorpusStatistics.of(
        np.array([doc_freqs[t] for t in range(30)]), 25, lengths.sum()
    )
    index = Bm25Index(np.concatenate(docs), lengths, stats)

    def score_term(doc, term):
        idf = math.log(1 + (25 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        count = doc.count(term)
        return (
            idf
            * count
            * 2.2
            / (count + 1.2 * (0.25 + 0.75 * len(doc) / lengths.mean()))
        )

    terms = index.query(0, 5).tolist()
    assert (
        terms
        == sorted(set(docs[0]), key=lambda term: (-score_term(docs[0], term), term))[:5]
    )
    expected = [sum(score_term(doc, term) for term in terms) for doc in docs]
    assert index.scores(np.array(terms)) == pytest.approx(expected)


def test_tokens_are_packed_exactly_once_and_only_final_sequences_are_partial(
    spark, path
):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, seed) for seed in range(60)]
        + ["same text"] * 30
    )
    packed_df = pack_documents(create_documents_df(spark, texts), path, SMALL_SETTINGS)
    chunks = packed_df.collect()
    actual = [[] for _ in texts]
    expected = [[*ids, 1] for ids in reference_token_ids(path, texts)]
    for chunk in sorted(chunks):
        assert chunk.start == len(actual[chunk.doc_id])
        assert chunk.doc_tokens == len(expected[chunk.doc_id]) and chunk.length > 0
        actual[chunk.doc_id] += struct.unpack(f"<{chunk.length}I", chunk.ids)
    assert actual == expected
    sizes = {
        key: sum(chunk.length for chunk in group)
        for key, group in group_by_sequence(chunks).items()
    }
    assert all(
        size == 128 or (size < 128 and key + 1 not in sizes)
        for key, size in sizes.items()
    )
    assert_rows_equal(
        pack_documents(
            create_documents_df(spark, texts).repartition(5), path, SMALL_SETTINGS
        ),
        chunks,
    )


def test_adjacent_documents_share_a_topic(spark, path):
    languages = list(SYLLABLES)
    texts = [generate_text(doc_id, 12, languages[doc_id % 3]) for doc_id in range(300)]
    sequences = group_by_sequence(
        pack_documents(
            create_documents_df(spark, texts), path, SMALL_SETTINGS
        ).collect()
    )
    pairs = [pair for chunks in sequences.values() for pair in pairwise(chunks)]
    assert fmean(left.doc_id % 3 == right.doc_id % 3 for left, right in pairs) > 0.9


def test_nearest_neighbours_share_a_shard(spark, path):
    texts = [generate_text(seed, 40) for seed in range(1_500)]
    chunks = pack_documents(
        create_documents_df(spark, texts), path, SMALL_SETTINGS
    ).collect()
    shards = {chunk.doc_id: chunk.sequence_id >> 32 for chunk in chunks}
    neighbours = reference_bm25_scores(
        [[*ids, 1] for ids in reference_token_ids(path, texts)]
    ).argmax(axis=1)
    assert len(set(shards.values())) > 10
    assert (
        fmean(
            shards[doc] == shards[neighbour] for doc, neighbour in enumerate(neighbours)
        )
        >= 0.9
    )


def test_search_matches_brute_force_scoring(spark):
    rng = random.Random(12)
    docs = [rng.choices(range(199), k=rng.randint(1, 90)) for _ in range(1_500)]
    docs += [docs[0], docs[0], [199]]
    doc_freqs = np.bincount([term for doc in docs for term in set(doc)])
    stats = CorpusStatistics.of(doc_freqs, len(docs), sum(map(len, docs)))
    docs_df = spark.createDataFrame(
        pa.table({"node": range(len(docs)), "ids": [*map(bytes, docs)]})
    )
    neighbours = dict(
        find_nearest_neighbours(docs_df.repartition(2), stats, 32).collect()
    )
    scores = reference_bm25_scores(docs)
    neighbour_scores = [row[neighbours[doc]] for doc, row in enumerate(scores)]
    assert neighbour_scores == pytest.approx(scores.max(axis=1))
    assert [neighbours[doc] for doc in (0, 1_500, 1_501, 1_502)] == [1_500, 0, 0, 1_502]


def test_search_does_not_emit_a_candidate_from_every_task(spark, monkeypatch):
    rng = random.Random(13)
    n_files = 40
    candidate_counts = []
    docs = [rng.choices(range(199), k=rng.randint(20, 90)) for _ in range(400)] * 2
    doc_freqs = np.bincount([term for doc in docs for term in set(doc)])
    stats = CorpusStatistics.of(doc_freqs, len(docs), sum(map(len, docs)))
    docs_df = spark.createDataFrame(
        pa.table({"node": range(len(docs)), "ids": [*map(bytes, docs)]})
    )
    map_in_arrow = type(docs_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        result_df = map_in_arrow(df, func, schema)
        if "score" in result_df.columns:
            candidate_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    with settings(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        neighbours = dict(
            find_nearest_neighbours(
                docs_df.repartition(n_files, "node"), stats, 32
            ).collect()
        )
    scores = reference_bm25_scores(docs)
    assert [row[neighbours[doc]] for doc, row in enumerate(scores)] == pytest.approx(
        scores.max(axis=1)
    )
    assert 0 < sum(candidate_counts) < len(docs) * n_files / 2


def test_small_batches_do_not_inflate_search_tile_count(spark, monkeypatch):
    rng, tile_counts = random.Random(14), []
    docs = [rng.choices(range(199), k=rng.randint(20, 90)) for _ in range(400)]
    doc_freqs = np.bincount([term for doc in docs for term in set(doc)])
    stats = CorpusStatistics.of(doc_freqs, len(docs), sum(map(len, docs)))
    docs_df = spark.createDataFrame(
        pa.table({"node": range(len(docs)), "ids": [*map(bytes, docs)]})
    )
    map_in_arrow = type(docs_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        result_df = map_in_arrow(df, func, schema)
        if "score" in result_df.columns:
            tile_counts.append(df.count())
        return result_df

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        neighbours = dict(
            find_nearest_neighbours(docs_df.repartition(2), stats, 32).collect()
        )
    scores = reference_bm25_scores(docs)
    assert [row[neighbours[doc]] for doc, row in enumerate(scores)] == pytest.approx(
        scores.max(axis=1)
    )
    assert (
        0 < sum(tile_counts) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def test_offsets_are_contiguous_and_keep_linked_nodes_together(spark):
    chain = [(node, max(node - 1, 0), 0) for node in range(12)]
    cycle_with_leaves = [(node, 20 + (node - 19) % 3, 1) for node in range(20, 30)]
    nodes = [
        (*edge, 1 + edge[0] % 4) for edge in [*chain, *cycle_with_leaves, (40, 40, 2)]
    ]
    nodes_df = create_local_df(
        spark, nodes, "node long, neighbour long, topic long, load long"
    )
    offsets = dict(assign_offsets_by_neighbour(nodes_df).collect())
    starts, topics, loads = zip(
        *sorted((offsets[n], *rest) for n, _, *rest in nodes), strict=True
    )
    assert list(starts) == [0, *np.cumsum(loads)[:-1]] and list(topics) == sorted(
        topics
    )


def test_workers_clear_tokenizer_cache_before_search(spark, path, monkeypatch):
    def map_slices_on_driver(df, func, schema, **_):
        (batch,) = df.toArrow().combine_chunks().to_batches()
        return spark.createDataFrame(pa.table(func(batch)), schema)

    monkeypatch.setattr(packing, "map_slices", map_slices_on_driver)
    assert (
        pack_documents(
            create_documents_df(spark, ["one two", "two three"]), path, SMALL_SETTINGS
        ).count()
        == 2
    )
    assert text_encoder.cache_info().currsize == 0


def test_duplicates_are_distributed_across_shards(spark, path):
    duplicates_df = spark.range(3_000).selectExpr(
        "id AS doc_id", f"'{generate_text(1, 20)}' AS text"
    )
    packed_df = pack_documents(duplicates_df, path, SMALL_SETTINGS).selectExpr(
        "sequence_id >> 32 AS shard", "length"
    )
    sizes = [size for _, size in packed_df.groupBy("shard").sum("length").collect()]
    assert len(sizes) > 10 and max(sizes) < 1.3 * SMALL_SETTINGS.shard_tokens


def test_handles_empty_input_duplicate_rows_and_null_ids(spark, path):
    docs_df = create_documents_df(spark, {5: None, None: "lost"})
    assert pack_documents(docs_df.limit(0), path, SMALL_SETTINGS).collect() == []
    packed_df = pack_documents(docs_df.union(docs_df), path, SMALL_SETTINGS)
    assert_rows_equal(
        packed_df.select("doc_id", "length", "offset"), [(5, 1, 0), (5, 1, 1)]
    )


def test_query_checksums_and_padding(spark, sample, path):
    texts = {row["doc_id"]: row["text"] for row in read_records(sample, "documents")}
    ids_by_doc = dict(
        zip(texts, reference_token_ids(path, texts.values()), strict=True)
    )
    chunks = queries.packed_sequences(spark, sample).collect()
    for chunk in chunks:
        expected_ids = [*ids_by_doc[chunk.doc_id], 1][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *expected_ids)
        )
    n_tokens = sum(len(ids) + 1 for ids in ids_by_doc.values())
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert len(group_by_sequence(chunks)) == math.ceil(n_tokens / 2048)
