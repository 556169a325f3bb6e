"""One shard of a BM25 inverted index whose terms are token ids."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rankcast.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges

# Standard BM25 defaults for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics that keep scores consistent across shards."""

    idf: np.ndarray
    mean_length: float
    shared: np.ndarray

    @classmethod
    def of(cls, doc_freqs: np.ndarray, n_docs: int, n_tokens: int) -> CorpusStatistics:
        """Compute the statistics from each term's document frequency."""
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf, n_tokens / max(n_docs, 1), doc_freqs > 1)


def term_counts(
    ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (document index, term, term frequency) arrays from flattened token ids."""
    terms = ids.astype(np.uint32)
    offsets = sizes_to_offsets(lengths)
    for start, end in pairwise(offsets.tolist()):
        terms[start:end].sort()
    is_run_start = np.empty(len(terms) + 1, bool)
    is_run_start[1:-1], is_run_start[offsets] = terms[1:] != terms[:-1], True
    starts = np.flatnonzero(is_run_start)
    docs = parent_indices(np.diff(np.searchsorted(starts, offsets)))
    return docs, terms[starts[:-1]].astype(ids.dtype), np.diff(starts)


class Bm25Index:
    """Postings for a set of documents, built from their flattened token ids.

    ``terms`` and ``weights`` are ordered by document; ``sizes`` holds each document's posting count.
    """

    def __init__(
        self, ids: np.ndarray, lengths: np.ndarray, statistics: CorpusStatistics
    ):
        docs, self.terms, counts = term_counts(ids, lengths)
        length_norm = K1 * (1 - B + B * lengths / statistics.mean_length)
        self.weights = (
            statistics.idf[self.terms]
            * counts
            * (K1 + 1)
            / (counts + length_norm[docs])
        )
        self.sizes = np.bincount(docs, minlength=len(lengths))
        self._doc_starts = sizes_to_offsets(self.sizes).tolist()
        self._ranks = np.where(statistics.shared[self.terms], -self.weights, np.inf)

    def query(self, doc_index: int, n_terms: int) -> np.ndarray:
        """Return the document's highest-weighted terms that also occur elsewhere in the corpus."""
        start, end = self._doc_starts[doc_index : doc_index + 2]
        top_indices = start + self._ranks[start:end].argsort(kind="stable")[:n_terms]
        return self.terms[top_indices[self._ranks[top_indices] < np.inf]]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Return each document's BM25 score for the query terms."""
        starts, sizes, docs, weights = self._by_term
        posting_indices = concat_ranges(starts[terms], sizes[terms])
        return np.bincount(
            docs[posting_indices], weights[posting_indices], len(self.sizes)
        )

    @cached_property
    def _by_term(self) -> tuple[np.ndarray, ...]:
        order = np.argsort(self.terms, kind="stable")
        sizes = np.bincount(self.terms)
        return (
            sizes_to_offsets(sizes),
            sizes,
            parent_indices(self.sizes)[order],
            self.weights[order],
        )
