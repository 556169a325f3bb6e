"""Exact Hamming-distance self-join of 64-bit fingerprints using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share most of their bits. Each index node covers a
contiguous run of them and stores their common bits as two masks: ``ones`` (set in all) and
``zeros`` (set in none). Masks only gain bits towards the leaves, so the distance between two nodes
is a lower bound for their descendants, and node pairs over the distance limit can be pruned (Tang
et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce",
2015).

The index is sharded so that near duplicates always share a shard: when split into d + k blocks, two
fingerprints that differ in d bits match on at least k blocks, and each combination of k blocks
gives a shard key. Shards are split into pages. Spark joins traverse the levels above the pages, and
tasks traverse the levels within a page or page pair, so memory stays bounded even on skewed shards.
"""

import math
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.errors import RankcastError
from rankcast.llm.arrays import concat_ranges, spanning_edges, merge_components
from rankcast.llm.batches import map_slices, value_sizes
from rankcast.operators.ordered import with_row_numbers
from rankcast.sources.workspace import materialize

PAGE_SIZE = 1024
# Children per node above the page level and within a page, respectively.
_UPPER_FANOUT, _LOWER_FANOUT = 16, 4
_PAIR_BATCH_SIZE = 1 << 15


class _Level(NamedTuple):
    """One index level. Node ``i`` covers nodes ``children[i]:children[i + 1]`` one level down."""

    ones: np.ndarray
    zeros: np.ndarray
    children: np.ndarray | None = None


def near_duplicate_edges(
    df: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect fingerprints within ``max_distance`` bits.

    ``df`` must be materialized, with columns ``id`` and a unique ``fingerprint``. Dense clusters
    yield spanning edges rather than every pair, which gives the same connected components.
    """
    if not 0 <= max_distance < 64 or page_size < 2:
        raise RankcastError(
            "The distance must be from 0 to 63 bits, and a page hold two or more"
        )
    fingerprint = F.col("fingerprint")
    masks = shard_masks(df.count(), max_distance)
    shard_keys = F.array(
        *(F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    )
    entries = df.select(
        "*", gray_rank(fingerprint).alias("rank"), F.explode(shard_keys).alias("shard")
    )
    sorted_members = F.sort_array(
        F.collect_list(F.struct("place", "id", "fingerprint"))
    )
    pages = materialize(
        with_row_numbers(entries, ["shard"], {"place": ["rank"]})
        .groupBy("shard", F.expr(f"(place - 1) div {page_size}").alias("node"))
        .agg(
            F.bit_and(fingerprint).alias("ones"),
            F.bit_and(F.bitwise_not(fingerprint)).alias("zeros"),
            sorted_members.alias("members"),
        )
        .filter("node > 0 OR size(members) > 1")
    )
    runs = pages.select("members")
    if last_page := pages.agg(F.max("node")).first()[0]:
        runs = runs.union(_candidate_page_pairs(pages, last_page, max_distance))
    find_edges = partial(_find_edges_in_runs, max_distance=max_distance)
    return map_slices(runs, find_edges, "a long, b long", by="members", size=1 << 16)


def gray_rank(code: Column) -> Column:
    """Decode a reflected Gray code to its rank. The code is cyclic, so the sign is irrelevant."""

    def xor_shift(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftrightunsigned", acc, shift))

    return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), code, xor_shift)


def shard_masks(n_items: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    Key length grows with ``n_items`` to keep a typical shard at about one page.
    """
    key_bits = math.log2(max(n_items / PAGE_SIZE, 1))
    n_key_blocks = max(1, math.ceil(key_bits * max_distance / (64 - key_bits)))
    n_blocks = max_distance + n_key_blocks
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _candidate_page_pairs(
    pages: DataFrame, last_page: int, max_distance: int
) -> DataFrame:
    """Return the concatenated members of each same-shard page pair left after pruning."""
    pairs = pages.filter("node = 1").selectExpr("shard", "0L AS a", "0L AS b")
    pages = materialize(pages.join(pairs, "shard", "left_semi"))
    widths = [1]
    while widths[-1] * _UPPER_FANOUT <= last_page:
        widths.append(widths[-1] * _UPPER_FANOUT)
    for width in reversed(widths):
        nodes = pages.groupBy("shard", F.expr(f"node div {width}").alias("node"))
        nodes = nodes.agg(
            F.expr("bit_and(ones) AS ones"), F.expr("bit_and(zeros) AS zeros")
        )
        for parent, child in (("a", "x"), ("b", "y")):
            child_exprs = (
                f"node div {_UPPER_FANOUT} AS {parent}",
                f"struct(*) AS {child}",
            )
            pairs = pairs.join(
                nodes.selectExpr("shard", *child_exprs), ["shard", parent]
            )
        min_distance = "bit_count(x.ones & y.zeros | x.zeros & y.ones)"
        candidates = pairs.filter(
            f"x.node <= y.node AND {min_distance} <= {max_distance}"
        )
        pairs = candidates.selectExpr("shard", "x.node AS a", "y.node AS b")
    return (
        pairs.filter("a < b")
        .join(
            pages.selectExpr("shard", "node AS a", "members AS earlier"), ["shard", "a"]
        )
        .join(
            pages.selectExpr("shard", "node AS b", "members AS later"), ["shard", "b"]
        )
        .selectExpr("concat(earlier, later) AS members")
    )


def _find_edges_in_runs(batch: pa.RecordBatch, max_distance: int) -> dict:
    """Self-join each Gray-ordered run in one top-down traversal and return spanning edges."""
    members = batch["members"].flatten()
    fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
    levels = _build_hierarchy(fingerprints, value_sizes(batch["members"]))
    components = np.arange(len(members))
    root_nodes = np.arange(len(batch))
    stack = [(len(levels) - 1, root_nodes, root_nodes)]
    while stack:
        level, left, right = stack.pop()
        if level == 0:
            components = merge_components(components, left, right)
            continue
        left, right = _child_pairs(levels[level].children, left, right)
        ones, zeros, _ = levels[level - 1]
        min_distances = np.bitwise_count(
            ones[left] & zeros[right] | zeros[left] & ones[right]
        )
        candidates = np.flatnonzero(min_distances <= max_distance)
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            chunk = candidates[start : start + _PAIR_BATCH_SIZE]
            stack.append((level - 1, left[chunk], right[chunk]))
    return spanning_edges(members.field("id").to_numpy(), components)


def _build_hierarchy(fingerprints: np.ndarray, run_sizes: np.ndarray) -> list[_Level]:
    """Build the index levels bottom-up, from individual fingerprints to one root per run."""
    levels = [_Level(fingerprints, ~fingerprints)]
    while run_sizes.max(initial=0) > 1:
        ones, zeros, _ = levels[-1]
        starts = np.flatnonzero(concat_ranges(0, run_sizes) % _LOWER_FANOUT == 0)
        common_bits = (np.bitwise_and.reduceat(bits, starts) for bits in (ones, zeros))
        levels.append(_Level(*common_bits, np.append(starts, len(ones))))
        run_sizes = -(-run_sizes // _LOWER_FANOUT)
    return levels


def _child_pairs(
    children: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand node pairs into their child pairs, excluding symmetric duplicates."""
    left_offsets, right_offsets = np.divmod(np.arange(_LOWER_FANOUT**2), _LOWER_FANOUT)
    left_idx = children[left, None] + left_offsets
    right_idx = children[right, None] + right_offsets
    in_bounds = (left_idx < children[left + 1, None]) & (
        right_idx < children[right + 1, None]
    )
    valid = in_bounds & (left_idx <= right_idx)
    return left_idx[valid], right_idx[valid]
