"""Cluster near-duplicate paragraphs using MinHash LSH and exact Jaccard similarity.

1. Deduplicate identical paragraphs.
2. Bucket paragraphs that match on a band of their MinHash signatures.
3. Verify each paragraph against its bucket's pivot, the member with the most collisions. This
   resolves a group of near duplicates in linear time.
4. Verify members that do not match their pivot against all possible matches, in tiles of bounded
   size that return only spanning edges. This covers every candidate pair without skewing tasks.
5. Compute connected components over the verified edges.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rankcast.errors import RankcastError
from rankcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    spanning_edges,
    merge_components,
)
from rankcast.llm.batches import map_slices, value_sizes
from rankcast.llm.spans import SPAN_COLUMNS, SPAN_SCHEMA, span_shingles
from rankcast.llm.words import WordHashes
from rankcast.operators.components import connected_components
from rankcast.operators.ordered import with_running_total
from rankcast.sources.workspace import materialize, materialize_steps

# Approximate paragraph and shingle limits per block. Each tile compares two blocks.
BLOCK_PARAGRAPHS, BLOCK_SHINGLES = 512, 250_000
_COLUMN_BATCH_SIZE = 4096


class LshBanding(NamedTuple):
    """LSH parameters for a MinHash signature with ``n_bands`` bands of ``n_rows`` values."""

    n_bands: int
    n_rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float = 0.999, max_hashes: int = 96
    ) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` at ``similarity``."""
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                if cls(n_bands, n_rows).recall(similarity) >= recall:
                    return cls(n_bands, n_rows)
        raise RankcastError(
            f"{max_hashes} hashes cannot reach recall {recall} at {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a bucket."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands

    def buckets(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one bucket key per set and band, given concatenated non-empty sets of hashes."""
        seeds = mix64(np.arange(1, math.prod(self) + 1, dtype=np.uint64)).reshape(self)
        starts = sizes_to_offsets(sizes)[:-1]
        values = shingles.astype(np.uint32)
        keys = np.empty((len(sizes), self.n_bands), np.uint64)
        for band, band_seeds in enumerate(seeds):
            key = band_seeds[0]
            for odd_factor in band_seeds.astype(np.uint32) | 1:
                key = mix64(key ^ np.minimum.reduceat(values * odd_factor, starts))
            keys[:, band] = key
        return keys.view(np.int64)


def paragraph_clusters(
    texts: DataFrame,
    min_words: int,
    shingle_words: int,
    similarity: float,
    block_paragraphs: int = BLOCK_PARAGRAPHS,
) -> DataFrame:
    """Return the span of each line of at least ``min_words`` words with an exact or near duplicate.

    ``first``, a struct of ``doc_id`` and ``first_word``, identifies the cluster by its earliest
    member. A line shorter than ``shingle_words`` is treated as a single shingle.
    """
    if min(min_words, shingle_words) < 1:
        raise RankcastError("A paragraph and a shingle must have at least one word")
    compute_signatures = partial(
        _minhash_signatures,
        min_words=min_words,
        shingle_words=shingle_words,
        banding=LshBanding.tuned(similarity),
    )

    def build_clusters() -> DataFrame:
        schema = f"{SPAN_SCHEMA}, digest binary, buckets array<long>"
        occurrences = materialize(map_slices(texts, compute_signatures, schema))
        distinct = materialize(
            occurrences.groupBy("digest")
            .agg(
                F.min(F.struct(*SPAN_COLUMNS, "buckets")).alias("first"),
                F.count("*").alias("n_copies"),
            )
            .select(
                F.monotonically_increasing_id().alias("node"),
                "digest",
                "n_copies",
                "first.*",
            )
        )
        members = _pivot_groups(distinct)
        spans = distinct.join(members.select("node").distinct(), "node", "left_semi")
        shingles = span_shingles(texts, spans, "node", shingle_words)
        shingles = materialize(
            shingles.selectExpr("node", "array_distinct(shingles) AS shingles")
        )
        edges = _verify_candidates(members, shingles, similarity, block_paragraphs)
        return _assign_clusters(occurrences, distinct, connected_components(edges))

    return materialize_steps(texts.sparkSession, build_clusters)


def _minhash_signatures(
    batch: pa.RecordBatch, min_words: int, shingle_words: int, banding: LshBanding
) -> dict:
    lines = pc.split_pattern(batch["text"], "\n")
    hashes = WordHashes(lines.flatten())
    n_lines = value_sizes(lines)
    long_lines = np.flatnonzero(hashes.sizes >= min_words)
    rows = parent_indices(n_lines)[long_lines]
    starts = hashes.offsets[long_lines]
    sizes = hashes.sizes[long_lines]
    widths = np.minimum(sizes, shingle_words)
    counts = sizes - widths + 1
    buckets = banding.buckets(
        hashes.of(concat_ranges(starts, counts), widths.repeat(counts)), counts
    )
    contents = (
        hashes.each[pos : pos + size] for pos, size in zip(starts, sizes, strict=True)
    )
    return {
        "doc_id": batch["doc_id"].take(rows),
        "first_word": starts - hashes.offsets[sizes_to_offsets(n_lines)[rows]],
        "n_words": sizes,
        "digest": list(map(xxh3_128_digest, contents)),
        "buckets": to_list_array(buckets.ravel(), np.full(len(rows), banding.n_bands)),
    }


def _pivot_groups(paragraphs: DataFrame) -> DataFrame:
    """Return (``pivot``, ``node``) pairs such that paragraphs in the same bucket share a pivot."""
    entries = paragraphs.selectExpr("explode(buckets) AS bucket", "node", "n_copies")
    counts = entries.groupBy("bucket").agg(
        F.expr("sum(n_copies) crowd"), F.expr("count(*) n")
    )
    shared = materialize(counts.filter("n > 1").drop("n"))
    node_window = Window.partitionBy("node")
    # Paragraphs tied on all fields but node have the same buckets, so either gives the same groups.
    n_collisions = F.sum("crowd").over(node_window)
    signature = F.bit_xor("bucket").over(node_window)
    centrality = F.struct(n_collisions, "n_copies", signature, "node")
    colliding = materialize(
        entries.join(shared, "bucket").withColumn("centrality", centrality)
    )
    pivots = materialize(
        colliding.groupBy("bucket").agg(F.expr("max(centrality).node AS pivot"))
    )
    return materialize(
        colliding.join(pivots, "bucket").select("pivot", "node").distinct()
    )


def _verify_candidates(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: float,
    block_paragraphs: int,
) -> DataFrame:
    jaccard = F.expr("(size - size(extras)) / (size(central) + size(extras))")
    compared = materialize(
        members.filter("node != pivot")
        .join(shingle_sets, "node")
        .join(shingle_sets.selectExpr("node AS pivot", "shingles AS central"), "pivot")
        .withColumns(
            {
                "size": F.size("shingles"),
                "extras": F.array_except("shingles", "central"),
            }
        )
        .withColumn(
            "load", F.expr(f"greatest(1 / {block_paragraphs}, size / {BLOCK_SHINGLES})")
        )
        .select(
            "pivot",
            "node",
            "size",
            "load",
            "extras",
            (jaccard >= similarity).alias("alike"),
        )
    )
    groups = compared.groupBy("pivot").agg(
        F.expr("count(*) > 1 AND NOT every(alike) AS unsettled"),
        F.expr("sum(load) > 2 AS crowded"),
    )
    groups = materialize(groups.filter("unsettled"))
    small_groups = compared.join(groups.filter("NOT crowded"), "pivot")
    tiles = small_groups.selectExpr("pivot", "node", "0L AS tile")
    if not groups.filter("crowded").isEmpty():
        tiles = tiles.union(
            _tiles(compared.join(groups.filter("crowded"), "pivot"), similarity)
        )
    member_list = F.collect_list(F.struct("node", "shingles")).alias("members")
    tiles = tiles.join(shingle_sets, "node").groupBy("pivot", "tile").agg(member_list)
    verify = partial(_find_edges_in_tiles, similarity=similarity)
    tile_edges = map_slices(tiles, verify, "a long, b long", by="members", size=10_000)
    return compared.filter("alike").select("pivot", "node").union(tile_edges)


def _tiles(crowded: DataFrame, similarity: float) -> DataFrame:
    """Split large groups into blocks and create a tile for each block pair that may add an edge.

    Members that match the pivot are already connected. A shingle unique to one member cannot be in
    any intersection, which gives an upper bound on similarity tight enough to prune copies with
    unique edits.
    """
    crowded = materialize(crowded)
    member_keys = ["pivot", "node"]
    unique_counts = (
        crowded.select(*member_keys, F.explode("extras").alias("shingle"))
        .groupBy("pivot", "shingle")
        .agg(F.expr("if(count(*) = 1, min(node), NULL) AS node"))
        .groupBy(*member_keys)
        .agg(F.expr("count(*) AS n_unique"))
    )
    rows = crowded.drop("extras").join(unique_counts, member_keys, "left")
    rows = materialize(
        rows.withColumn("shareable", F.expr("size - coalesce(n_unique, 0)"))
    )
    rows = with_running_total(
        rows, ["pivot"], ["alike", "size", "shareable", "node"], "load", "at"
    )
    rows = materialize(rows.withColumn("block", F.floor("at")))
    summary = "struct(block, every(alike) alike, min(size) size, max(shareable) shareable) AS a"
    blocks = rows.groupBy("pivot", "block").agg(F.expr(summary)).drop("block")
    overlap = F.least("a.shareable", "b.shareable")
    pairs = (
        blocks.join(blocks.toDF("pivot", "b"), "pivot")
        .filter("a.block <= b.block AND NOT (a.alike AND b.alike)")
        .filter(
            overlap / F.greatest(F.expr("a.size + b.size") - overlap, F.lit(1))
            >= similarity
        )
        .selectExpr("pivot", "shiftleft(a.block, 32) + b.block AS tile", "a", "b")
        .withColumn("block", F.expr("explode(array_distinct(array(a.block, b.block)))"))
    )
    return rows.join(pairs, ["pivot", "block"]).select(*member_keys, "tile")


def _find_edges_in_tiles(batch: pa.RecordBatch, similarity: float) -> dict:
    members = batch["members"].flatten()
    offsets = sizes_to_offsets(value_sizes(batch["members"]))
    shingle_sets = members.field("shingles")
    shingles = shingle_sets.flatten().to_numpy()
    sizes = value_sizes(shingle_sets)
    starts = sizes_to_offsets(sizes)
    roots = np.arange(len(members))
    for first, end in zip(offsets, offsets[1:], strict=False):
        is_match = (
            _pairwise_jaccard(shingles[starts[first] : starts[end]], sizes[first:end])
            >= similarity
        )
        roots[first:end] = first + merge_components(
            np.arange(end - first), *np.nonzero(np.triu(is_match, 1))
        )
    return spanning_edges(members.field("node").to_numpy(), roots)


def _pairwise_jaccard(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise Jaccard similarity from the incidence matrix. The diagonal is not valid."""
    _, shingle_ids, freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = freqs[shingle_ids] > 1
    rows = parent_indices(sizes)[shared]
    columns = sizes_to_offsets(freqs > 1)[shingle_ids[shared]]
    n_columns = np.count_nonzero(freqs > 1)
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        incidence = np.zeros(
            (len(sizes), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _assign_clusters(
    occurrences: DataFrame, distinct: DataFrame, components: DataFrame
) -> DataFrame:
    duplicates = materialize(
        distinct.join(components, "node", "left")
        .filter("root IS NOT NULL OR n_copies > 1")
        .selectExpr(
            "digest",
            "coalesce(root, node) AS root",
            "struct(doc_id, first_word) AS own",
        )
    )
    earliest = materialize(duplicates.groupBy("root").agg(F.min("own").alias("first")))
    return occurrences.join(duplicates.join(earliest, "root"), "digest").select(
        *SPAN_COLUMNS, "first"
    )
