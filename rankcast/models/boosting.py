"""Squared-error gradient boosting that scales with row count, regardless of team cardinality.

MLlib's trainer densifies every feature vector, so it costs O(rows * teams). Here Spark sorts the
rows by team and caches them. Each tree level takes one pass, which builds histograms of row counts
and residual sums by (node, bin) and by (node, team). All rows are used and every team is a split
candidate. The sums are exact, so the trees do not depend on partitioning. Models trained on the
same data, such as expanding-window folds, share one sort and all passes.
"""

import math
import pickle
import random
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from rankcast.errors import RankcastError
from rankcast.models.settings import Setting
from rankcast.models.trees import Split, Tree
from rankcast.session import run_concurrently
from rankcast.sources.workspace import ship_package

N_BINS = 32
# As in MLlib, bin edges are quantiles of a sample of roughly this many rows.
EDGE_ROWS = 10_000
MIN_PARTITION_ROWS = 200_000
MAX_PARTITION_ROWS = 6_000_000
# Re-cache residuals after this many trees. In between, each pass applies the newer trees.
TREES_PER_CACHE = 4

# Each cache derives from the previous one. Rebuild from labels at this interval to bound lineage.
_TREES_PER_CHECKPOINT = 25 * TREES_PER_CACHE
# Blocks are already serialized. Any other storage level would decompress them on every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_BATCHES_PER_BLOCK = 8
# Residuals are summed in fixed point, scaled so the sum of absolute labels fits in this many bits.
_SUM_BITS = 49

# (subset index, counts and residual sums by bin, sparse team histogram cells)
_Histograms = tuple[int, np.ndarray, np.ndarray]


class TrainingSubset(NamedTuple):
    """One model's training data: the ``n_rows`` before ``fold`` and its numeric feature indices."""

    fold: int
    n_rows: int
    columns: list[int]


class _Block(NamedTuple):
    """A batch of a subset's rows, sorted by team. ``bins`` has shape (numeric features, rows).

    Rows of ``teams[i]`` occupy the range ``team_bounds[i]:team_bounds[i + 1]``.
    """

    subset: int
    bins: np.ndarray
    teams: np.ndarray
    team_bounds: np.ndarray
    draws: np.ndarray | None
    residuals: np.ndarray


def validate_hyperparameters(setting: Setting) -> None:
    """Raise ``RankcastError`` if any hyperparameter is out of range."""
    fractions = (
        setting.learning_rate / 2,
        setting.row_fraction,
        setting.feature_fraction,
    )
    limits = setting.n_trees - 1, setting.max_depth, setting.min_split_gain
    if min(limits) < 0 or not all(0 < fraction <= 1 for fraction in fractions):
        raise RankcastError(f"Cannot fit a model: a value of {setting} is out of range")


class Booster:
    """Trainer that keeps binned examples cached until closed, for reuse across hyperparameters.

    The features are the ``numbers`` array followed by a one-hot encoding of ``team`` with
    ``n_teams`` entries (all zero for -1). ``draw`` is a hash of the row key, and ``valid_fold`` is
    the row's validation fold.
    """

    def __init__(
        self, examples: DataFrame, subsets: Sequence[TrainingSubset], n_teams: int
    ):
        spark = examples.sparkSession
        ship_package(spark)
        self._n_teams = n_teams
        self._edges = run_concurrently(
            spark, partial(_subset_bin_edges, examples), subsets
        )
        self._labelled = _build_binned_blocks(examples, subsets, self._edges).persist(
            _STORAGE_LEVEL
        )

    @property
    def fits_at_once(self) -> int:
        """Concurrent fits needed to saturate all cores. More would only use up cache space."""
        return (
            self._labelled.context.defaultParallelism
            // self._labelled.getNumPartitions()
            + 1
        )

    def boost(self, setting: Setting, seed: int) -> list[Sequence[Tree]]:
        """Fit a tree ensemble to ``label`` for each subset. The first tree has weight 1."""
        scales = (
            2.0 ** (math.frexp(total)[1] - _SUM_BITS) for total in self._magnitudes()
        )
        states = [
            _FitState(setting, edges, len(edges) + self._n_teams, scale)
            for edges, scale in zip(self._edges, scales, strict=True)
        ]
        rngs = [random.Random(seed) for _ in states]
        apply_trees = partial(_update_residuals, setting)
        residuals_rdd = self._labelled
        cached_rdds = []
        steps = []
        try:
            for iteration in range(setting.n_trees):
                n_pending = iteration % TREES_PER_CACHE
                if iteration and not n_pending:
                    if iteration % _TREES_PER_CHECKPOINT:
                        residuals_rdd = residuals_rdd.map(
                            partial(apply_trees, steps[-TREES_PER_CACHE:])
                        )
                    else:
                        residuals_rdd = self._labelled.map(
                            partial(apply_trees, steps[:])
                        )
                    cached_rdds.append(residuals_rdd.persist(_STORAGE_LEVEL))
                weight = setting.learning_rate if iteration else 1.0
                builders = [
                    _TreeBuilder(weight, *args)
                    for args in zip(states, rngs, strict=True)
                ]
                _grow_trees(
                    residuals_rdd.map(
                        partial(apply_trees, steps[iteration - n_pending :])
                    ),
                    builders,
                )
                steps.append([builder.tree for builder in builders])
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return list(zip(*steps, strict=True))

    def close(self) -> None:
        self._labelled.unpersist()

    def _magnitudes(self) -> np.ndarray:
        subsets = np.arange(len(self._edges))
        return self._labelled.map(
            lambda block: np.where(
                subsets == block.subset, np.abs(block.residuals).sum(), 0
            )
        ).sum()


class _FitState(NamedTuple):
    setting: Setting
    edges: list[np.ndarray]
    width: int
    unit: float


@dataclass(frozen=True)
class _Level:
    """A tree's frontier nodes, numbered from ``first``, and their row and feature sampling state.

    ``summed`` marks the smaller of each sibling pair, whose bin histogram is computed directly.
    The other sibling's histogram is obtained by subtraction from the parent's.
    """

    fit: _FitState
    splits: list[Split]
    first: int
    row_draw: int
    feature_draws: np.ndarray
    summed: np.ndarray

    def sums(self, block: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Compute a block's histograms: dense by (feature, summed node, bin) and sparse by team."""
        slots = self._slots(block)
        residuals = np.rint(block.residuals * (1 / self.fit.unit))
        return self._by_bin(block.bins, slots, residuals), self._by_team(
            block, slots, residuals
        )

    def worth_trying(self, cells: np.ndarray) -> np.ndarray:
        """Filter a partition's aggregated cells to those that could be their node's best split."""
        # Only the first and last teams can span partition boundaries.
        boundary_teams = np.append(cells[1, :1], cells[1, -1:])
        cells = cells[:, self._offers(*cells[:2])]
        is_boundary = np.isin(cells[1], boundary_teams)
        return np.hstack(
            [cells[:, is_boundary], _prune_split_candidates(cells[:, ~is_boundary])]
        )

    def best_split(
        self, slot: int, cum_hist: np.ndarray, team_hist: np.ndarray
    ) -> tuple | None:
        """Return a node's best split (first on ties) with child counts and means, or None."""
        team_cells = team_hist[:, team_hist[0] == slot]
        node_totals = cum_hist[:, 0, slot, -1:]
        left = np.hstack(
            [cum_hist[:, :, slot].reshape(2, -1), node_totals - team_cells[2:]]
        )
        features = np.append(
            np.repeat(np.arange(len(self.fit.edges)), N_BINS), team_cells[1]
        )
        counts, totals = np.stack([left, node_totals - left], axis=1)
        means = totals * self.fit.unit / np.maximum(counts, 1)
        gains = (
            counts.prod(axis=0) / max(node_totals[0, 0], 1) * (means[0] - means[1]) ** 2
        )
        gains[~self._offers(slot, features)] = 0
        best = int(gains.argmax())
        if gains[best] <= 0 or gains[best] < self.fit.setting.min_split_gain:
            return None
        feature = int(features[best])
        last_bin = 0
        threshold = 0.5
        if feature < len(self.fit.edges):
            last_bin = best % N_BINS
            threshold = float(self.fit.edges[feature][last_bin])
        split = Split(
            self.first + slot, feature, last_bin, threshold, float(gains[best])
        )
        return split, counts[:, best].astype(int).tolist(), means[:, best].tolist()

    def _by_bin(
        self, bins: np.ndarray, slots: np.ndarray, residuals: np.ndarray
    ) -> np.ndarray:
        if self.first or not slots.all():
            rows = np.flatnonzero(np.append(False, self.summed).take(slots))
            bins, slots, residuals = (
                arr.take(rows, axis=-1) for arr in (bins, slots, residuals)
            )
        # Accumulate both in one addition: residual sums in the real part, counts in the imaginary.
        sums = np.zeros((len(bins), self.summed.sum() * N_BINS), complex)
        increments = residuals + 1j
        offsets = ((slots - 1) >> 1).astype(np.min_scalar_type(sums.shape[1])) * N_BINS
        for feature_sums, feature_bins in zip(sums, bins, strict=True):
            np.add.at(
                feature_sums, (offsets + feature_bins).astype(np.intp), increments
            )
        return np.array([sums.imag, sums.real]).reshape(2, len(bins), -1, N_BINS)

    def _by_team(
        self, block: _Block, slots: np.ndarray, residuals: np.ndarray
    ) -> np.ndarray:
        n_slots = len(self.summed) + 1
        n_cells = len(block.teams) * n_slots
        indices = np.arange(0, n_cells, n_slots).repeat(np.diff(block.team_bounds))
        indices += slots
        if n_cells > len(indices):
            cells, indices = np.unique(indices, return_inverse=True)
        else:
            cells = np.arange(n_cells)
        counts, totals = (
            np.bincount(indices, weights, len(cells)) for weights in (None, residuals)
        )
        teams = block.teams[cells // n_slots]
        slots = cells % n_slots - 1
        cells = np.array(
            [slots, teams + len(block.bins), counts, totals.astype(np.int64)]
        )
        return cells[:, (slots >= 0) & (teams >= 0) & (counts > 0)]

    def _slots(self, block: _Block) -> np.ndarray:
        """Return each row's 1-based frontier node index, or 0 if it is in a leaf or not sampled."""
        nodes = _assign_nodes(block, self.splits)
        fraction = self.fit.setting.row_fraction
        is_active = nodes >= self.first
        if fraction < 1:
            is_active &= block.draws * np.uint32(self.row_draw) < int(fraction * 2**32)
        return (nodes - self.first + 1) * is_active

    def _offers(self, slots: np.ndarray | int, features: np.ndarray) -> np.ndarray:
        """Return whether each feature is in its node's sample, a prefix of a random permutation."""
        (strides, offsets), n_features = self.feature_draws[slots].T, self.fit.width
        return (
            strides * features + offsets
        ) % n_features < self.fit.setting.feature_fraction * n_features


class _TreeBuilder:
    """Builds a tree level by level, with one pass over the data per level."""

    def __init__(self, weight: float, state: _FitState, rng: random.Random):
        self.tree = Tree(weight, [], [], [])
        self._fit = state
        self._chance = rng
        self._row_draw = rng.getrandbits(32) | 1
        self._depth = 0
        self._first = 0
        self._parents = None

    def next_level(self) -> _Level | None:
        """Return the next level of nodes to evaluate, or None if the tree is complete."""
        n_frontier = 2 * len(self.tree.splits) + 1 - self._first
        if not n_frontier or self._depth >= max(self._fit.setting.max_depth, 1):
            return None
        permutations = np.array(
            [
                _draw_permutation_params(self._fit.width, self._chance)
                for _ in range(n_frontier)
            ]
        )
        summed = np.ones(1, bool)
        if self._first:
            left, right = np.reshape(self.tree.counts[self._first :], (-1, 2)).T
            summed = np.column_stack([left <= right, left > right]).ravel()
        return _Level(
            self._fit,
            self.tree.splits[:],
            self._first,
            self._row_draw,
            permutations,
            summed,
        )

    def split(self, level: _Level, bin_hist: np.ndarray, team_hist: np.ndarray) -> None:
        """Split the nodes of ``level`` using histograms merged across all partitions."""
        tree = self.tree
        cum_hist = bin_hist.cumsum(axis=-1)
        if level.first:
            smaller_child_hist = cum_hist
            cum_hist = (self._parents - cum_hist).repeat(2, axis=2)
            cum_hist[:, :, level.summed] = smaller_child_hist
        else:
            count, total = cum_hist[:, 0, 0, -1].tolist()
            tree.counts.append(int(count))
            tree.means.append(total * self._fit.unit / max(count, 1))
        parent_slots = []
        for slot in range(len(level.summed) if self._fit.setting.max_depth else 0):
            if best := level.best_split(slot, cum_hist, team_hist):
                split, counts, means = best
                parent_slots.append(slot)
                tree.splits.append(split)
                tree.counts.extend(counts)
                tree.means.extend(means)
        self._depth, self._first = self._depth + 1, level.first + len(level.summed)
        self._parents = cum_hist[:, :, parent_slots]


def _grow_trees(blocks: RDD, builders: Sequence[_TreeBuilder]) -> None:
    """Grow one tree per subset, sharing each pass over the data."""
    while levels := {
        i: level
        for i, builder in enumerate(builders)
        if (level := builder.next_level())
    }:
        histograms = blocks.mapPartitions(
            partial(_partition_histograms, levels)
        ).collect()
        for subset, bin_hist, team_hist in _merge_histograms_by_subset(histograms):
            builders[subset].split(levels[subset], bin_hist, team_hist)


def _partition_histograms(
    levels: Mapping[int, _Level], blocks: Iterable[_Block]
) -> Iterator[_Histograms]:
    histograms = (
        (block.subset, *levels[block.subset].sums(block))
        for block in blocks
        if block.subset in levels
    )
    for subset, bin_hist, cells in _merge_histograms_by_subset(histograms):
        yield subset, bin_hist, levels[subset].worth_trying(cells)


def _merge_histograms_by_subset(sums: Iterable[_Histograms]) -> list[_Histograms]:
    bin_hists = defaultdict(int)
    cells = defaultdict(list)
    for subset, partial_hist, partial_cells in sums:
        bin_hists[subset] += partial_hist
        cells[subset].append(partial_cells)
    return [
        (subset, bin_hists[subset], _aggregate_cells(cells[subset])) for subset in cells
    ]


def _build_binned_blocks(
    examples: DataFrame,
    subsets: Sequence[TrainingSubset],
    edges: list[list[np.ndarray]],
) -> RDD:
    """Bin the examples and pack them into blocks. Large teams span partitions to avoid skew."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
            table = pa.Table.from_batches(chunk)
            numeric_features, folds = (
                _numeric_feature_matrix(table),
                table["valid_fold"].to_numpy(),
            )
            teams, hashes, labels = (
                table[name].to_numpy() for name in ("team", "draw", "label")
            )
            for i, (fold, _, columns) in enumerate(subsets):
                if len(train_idx := np.flatnonzero(folds < fold)):
                    values = (numeric_features[column, train_idx] for column in columns)
                    bins = np.array([*map(np.searchsorted, edges[i], values)], np.uint8)
                    distinct_teams, starts = np.unique(
                        teams[train_idx], return_index=True
                    )
                    team_ranges = distinct_teams, np.append(starts, len(train_idx))
                    block = _Block(
                        i,
                        bins,
                        *team_ranges,
                        hashes[train_idx].astype(np.uint32),
                        labels[train_idx],
                    )
                    yield pa.record_batch({"block": [pickle.dumps(block)]})

    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    n_rows = sum(subset.n_rows for subset in subsets)
    n_waves = math.ceil(n_rows / (n_cores * MAX_PARTITION_ROWS))
    n_partitions = min(n_cores * n_waves, math.ceil(n_rows / MIN_PARTITION_ROWS))
    sorted_df = examples.repartitionByRange(
        n_partitions, "team", "draw"
    ).sortWithinPartitions("team")
    return sorted_df.mapInArrow(pack_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _subset_bin_edges(examples: DataFrame, subset: TrainingSubset) -> list[np.ndarray]:
    sample_filter = (
        f"valid_fold < {subset.fold} AND pmod(draw, {subset.n_rows}) < {EDGE_ROWS}"
    )
    sample = examples.filter(sample_filter).select("numbers").toArrow()
    return [
        _bin_edges(values) for values in _numeric_feature_matrix(sample)[subset.columns]
    ]


def _numeric_feature_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["numbers"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).T
    )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values; if too many, only those nearest the quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < N_BINS:
        return midpoints
    edges, cum_counts = [], counts.cumsum().tolist()
    for midpoint, count, next_count in zip(
        midpoints, cum_counts, cum_counts[1:], strict=False
    ):
        if (len(edges) + 1) * len(values) / N_BINS < (count + next_count) / 2:
            edges.append(midpoint)
    return np.array(edges)


def _assign_nodes(block: _Block, splits: Sequence[Split]) -> np.ndarray:
    """Return the ID of the node each row reaches after applying ``splits``."""
    dtype = np.min_scalar_type(2 * len(splits)).type
    n_numeric = len(block.bins)
    nodes = np.zeros(len(block.residuals), dtype)
    for k, (node, feature, last_bin, *_) in enumerate(splits):
        if feature < n_numeric:
            right = block.bins[feature] > last_bin
        else:
            right = np.zeros(len(nodes), bool)
            team = feature - n_numeric
            right[
                slice(*block.team_bounds[block.teams.searchsorted([team, team + 1])])
            ] = True
        nodes += (nodes == node).view(np.uint8) * (
            right.view(np.uint8) + dtype(2 * k + 1 - node)
        )
    return nodes


def _update_residuals(
    setting: Setting, steps: Sequence[Sequence[Tree]], block: _Block
) -> _Block:
    """Return the block with its subset's predictions at each step subtracted from the residuals."""
    residuals = block.residuals
    for tree in (trees[block.subset] for trees in steps):
        predicted = np.multiply(tree.means, tree.weight).take(
            _assign_nodes(block, tree.splits)
        )
        residuals = np.subtract(residuals, predicted, out=predicted)
    hashes = block.draws if setting.row_fraction < 1 else None
    return block._replace(draws=hashes, residuals=residuals)


def _aggregate_cells(partials: Sequence[np.ndarray]) -> np.ndarray:
    """Sum cells by (feature, node). Each cell is a column: (frontier node, feature, count, sum)."""
    cells = np.hstack(partials)
    cells = cells.take(np.argsort(cells[1] << 32 | cells[0], kind="stable"), axis=1)
    group_starts = _run_starts(cells[1], cells[0])
    return np.vstack(
        [cells[:2, group_starts], np.add.reduceat(cells[2:], group_starts, axis=1)]
    )


def _prune_split_candidates(cells: np.ndarray) -> np.ndarray:
    """Drop team cells that cannot have the highest split gain.

    A team can only be the best split if its mean residual is above or below those of all larger
    teams in the same node.
    """
    cells = cells.take(np.argsort((cells[0] << 32) - cells[2], kind="stable"), axis=1)
    slots, means = cells[0], cells[3] / cells[2]
    # Complex numbers compare by real part first, so the running maximum resets for each node.
    extremes = (np.maximum.accumulate(slots + sign * means) for sign in (1j, -1j))
    return cells[:, _run_starts(*extremes)]


def _run_starts(major_key: np.ndarray, minor_key: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(major_key), bool)
    is_start[1:] = (major_key[1:] != major_key[:-1]) | (minor_key[1:] != minor_key[:-1])
    return np.flatnonzero(is_start)


def _draw_permutation_params(n_features: int, rng: random.Random) -> tuple[int, int]:
    """Sample the stride and offset of an affine permutation of ``range(n_features)``."""
    while math.gcd(stride := rng.randint(1, n_features), n_features) > 1:
        pass
    return stride, rng.randrange(n_features)
