"""Exact top-1 BM25 search for many queries over a block of postings, with upper-bound pruning.

Documents are grouped into pools. Each pool stores its maximum weight per term, rounded up to uint8,
which gives an upper bound on its documents' scores. Documents are scored only if their pool's bound
reaches the query's current best score, so most are skipped.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rankcast.llm.arrays import parent_indices

# Maximum number of pairwise max-pooling steps; each step halves the number of pools.
_POOLING_DEPTH = 3
# Target fraction of candidate pools per query. Its pools shrink above this and grow below it.
_CANDIDATE_POOL_FRACTION = 0.004
# Pools scored up front to seed an unmatched query, which otherwise could not prune any pools.
_INITIAL_POOLS = 8
# Batch sizes, chosen so the working set fits in the CPU cache.
_QUERIES_AT_ONCE = 1 << 11
_POOLS_AT_ONCE = 1 << 10
_BOUNDS_AT_ONCE = 1 << 17
_UINT8_MAX = 255


class _Block(NamedTuple):
    """``table`` is a term-document matrix of ``weights``, with a column per id in ``names``."""

    names: np.ndarray
    row_of: np.ndarray
    table: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    weights: np.ndarray


class BestMatches:
    """Tracks the best ``neighbours`` and ``scores`` for a set of queries across blocks.

    ``queries`` has one row of term ids per query, padded with ``n_terms``. Self-matches are
    excluded and ties go to the lowest document id. Pool size affects performance, never results.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        neighbours: np.ndarray,
        scores: np.ndarray,
        queries: np.ndarray,
        n_terms: int,
    ):
        self.askers = query_ids.copy()
        self.neighbours = neighbours.copy()
        self.scores = scores.copy()
        self._queries = np.ascontiguousarray(queries)
        self._demand = np.bincount(self._queries.ravel(), minlength=n_terms + 1)
        self._folds = _initial_pooling_depth(scores)

    def search(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Update the best matches from a block of postings.

        Document ``doc_ids[i]`` has ``sizes[i]`` entries in ``terms`` and the float32 ``weights``.
        """
        block = self._unfolded(doc_ids, sizes, terms, weights)
        unmatched = np.flatnonzero(self.scores == 0)
        for pool in range(min(_INITIAL_POOLS, len(block.names) >> _POOLING_DEPTH)):
            self._open(block, unmatched, np.full(len(unmatched), pool), _POOLING_DEPTH)
        # Permute columns so that max-pooling the two halves merges columns adjacent in the table.
        col_order = (
            np.arange(len(block.names)).reshape(-1, *[2] * _POOLING_DEPTH).T.ravel()
        )
        flat_idx = block.rows * len(col_order) + np.argsort(col_order).take(
            block.places
        )
        scales = 8 - np.frexp(self.scores)[1]
        depths = self._folds.astype(int)
        for scale in np.unique(scales):
            bounds = np.zeros(block.table.shape, np.uint8)
            bounds.ravel()[flat_idx] = _quantize(block.weights, scale)
            row_max = bounds.max(axis=1).astype(np.uint16)
            same_scale = np.flatnonzero(scales == scale)
            for depth in range(depths[same_scale].max() + 1):
                bounds = np.maximum(*np.hsplit(bounds, 2)) if depth else bounds
                group = same_scale[depths[same_scale] == depth]
                n_pools = bounds.shape[1]
                for start in range(0, len(group), _QUERIES_AT_ONCE):
                    query_idx = group[start : start + _QUERIES_AT_ONCE]
                    term_rows = self._asked(block, query_idx)
                    thresholds = _quantize(self.scores[query_idx], scale)
                    hits, columns = np.divmod(
                        _find_candidate_pools(bounds, row_max, term_rows, thresholds),
                        n_pools,
                    )
                    self._open(
                        block, query_idx[hits], col_order[columns] >> depth, depth
                    )
                    self._resize_pools(
                        query_idx, np.bincount(hits, minlength=len(query_idx)) / n_pools
                    )

    def _unfolded(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> _Block:
        queried = np.flatnonzero((self._demand > 0).take(terms))
        doc_idx = parent_indices(sizes)[queried]
        terms = terms[queried].astype(np.intp)
        weights = weights[queried]
        order = _balanced_pool_order(
            np.bincount(doc_idx, weights * self._demand[terms], len(doc_ids))
        )
        term_to_row = np.zeros(len(self._demand), np.intp)
        term_to_row[terms] = 1
        term_to_row *= np.cumsum(term_to_row)
        rows = term_to_row[terms]
        columns = np.argsort(order)[doc_idx]
        table = np.zeros((term_to_row.max() + 1, len(order)), np.float32)
        table.ravel()[rows * len(order) + columns] = weights
        return _Block(
            doc_ids.take(order, mode="clip"), term_to_row, table, rows, columns, weights
        )

    def _asked(self, block: _Block, query_idx: np.ndarray) -> np.ndarray:
        return block.row_of.take(self._queries.take(query_idx, axis=0).T)

    def _open(
        self, block: _Block, query_idx: np.ndarray, pools: np.ndarray, depth: int
    ) -> None:
        """Score the documents for each (query, pool) pair and update the best matches."""
        doc_ids = block.names.reshape(-1, 1 << depth)
        table = block.table.reshape(-1, 1 << depth)
        for start in range(0, len(query_idx), _POOLS_AT_ONCE):
            query_batch = query_idx[start : start + _POOLS_AT_ONCE]
            pool_batch = pools[start : start + _POOLS_AT_ONCE]
            weights = table.take(
                self._asked(block, query_batch) * len(doc_ids) + pool_batch, axis=0
            )
            self._keep_best(
                query_batch,
                doc_ids.take(pool_batch, axis=0),
                weights.sum(axis=0, dtype=float),
            )

    def _keep_best(
        self, query_idx: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        hits = np.flatnonzero(scores >= self.scores[query_idx, None])
        query_idx = query_idx[hits // len(doc_ids.T)]
        doc_ids = doc_ids.take(hits)
        scores = scores.take(hits)
        valid = (doc_ids != self.askers[query_idx]) & (scores > 0)
        query_idx = query_idx[valid]
        doc_ids = doc_ids[valid]
        scores = scores[valid]
        self.neighbours[query_idx[scores > self.scores[query_idx]]] = np.iinfo(
            np.int64
        ).max
        np.maximum.at(self.scores, query_idx, scores)
        is_best = scores == self.scores[query_idx]
        np.minimum.at(self.neighbours, query_idx[is_best], doc_ids[is_best])

    def _resize_pools(
        self, query_idx: np.ndarray, candidate_fractions: np.ndarray
    ) -> None:
        """Adjust pooling depths. Pools grow slowly and shrink fast, as scoring dominates cost."""
        delta = np.maximum((1 - candidate_fractions / _CANDIDATE_POOL_FRACTION) / 4, -1)
        self._folds[query_idx] = np.clip(
            self._folds[query_idx] + delta, 0, _POOLING_DEPTH + 0.9
        )


def _initial_pooling_depth(scores: np.ndarray) -> np.ndarray:
    """Return each query's initial depth. High scores prune more, so they get larger pools."""
    depths = np.full(len(scores), 0.9)
    matched = scores > 0
    if matched.any():
        depths[matched] = 1.5 + 2 * np.log2(
            scores[matched] / np.quantile(scores[matched], 0.25)
        )
    return depths.clip(0, _POOLING_DEPTH + 0.9)


def _balanced_pool_order(doc_weights: np.ndarray) -> np.ndarray:
    """Return a document order, padded to full pools, that pairs high weights with low weights."""
    doc_weights = np.pad(doc_weights, (0, -len(doc_weights) % (1 << _POOLING_DEPTH)))
    pools = np.arange(len(doc_weights))[:, None]
    for _ in range(_POOLING_DEPTH):
        lower_half, upper_half = np.split(
            pools[np.argsort(doc_weights[pools].sum(axis=1))], 2
        )
        pools = np.hstack([lower_half, upper_half[::-1]])
    return pools.ravel()


def _quantize(values: np.ndarray, scale: int) -> np.ndarray:
    """Scale by ``2 ** scale`` and round up to uint8. A saturated value meets any threshold."""
    return np.ceil(values * 2.0 ** int(scale)).clip(1, _UINT8_MAX).astype(np.uint8)


def _find_candidate_pools(
    bounds: np.ndarray,
    row_max: np.ndarray,
    term_rows: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return flat (query, pool) indices where the summed term bounds meet the query's threshold.

    Terms are summed in groups that cannot overflow uint8, based on the maxima in ``row_max``.
    """
    splits, running_total = [0], 0
    for position, term_max in enumerate(row_max.take(term_rows)):
        running_total = running_total + term_max
        if running_total.max() > _UINT8_MAX:
            splits.append(position)
            running_total = term_max
    n_pools, candidates = bounds.shape[1], []
    batch_size = max(_BOUNDS_AT_ONCE // n_pools, 1)
    for offset in range(0, len(thresholds), batch_size):
        batch_rows = term_rows[:, offset : offset + batch_size]
        remaining, sums, buffer = np.empty((3, batch_rows.shape[1], n_pools), np.uint8)
        remaining[:] = thresholds[offset : offset + batch_size, None]
        for start, end in pairwise([*splits, len(term_rows)]):
            bounds.take(batch_rows[start], axis=0, out=sums, mode="clip")
            for rows in batch_rows[start + 1 : end]:
                sums += bounds.take(rows, axis=0, out=buffer, mode="clip")
            remaining -= np.minimum(remaining, sums, out=sums)
        candidates.append(offset * n_pools + np.flatnonzero(remaining == 0))
    return np.concatenate(candidates)
