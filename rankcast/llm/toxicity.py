"""A toxicity classifier regularized against bias on identity terms.

Identity terms occur mostly in toxic examples, so a plain classifier flags neutral mentions too.
With counterfactual logit pairing, every labelled sentence with an identity term is paired with
copies that name another group, and training penalizes any score difference within a pair (Garg et
al., "Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is a sparse logistic regression on words and word stems. Term weights are non-negative,
so adding benign words cannot cancel out a toxic term.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.llm.arrays import to_list_array, parent_indices
from rankcast.llm.batches import map_slices, value_sizes, apply_sliced_udf
from rankcast.llm.tables import select_texts
from rankcast.llm.words import Words
from rankcast.sources.workspace import materialize, scratch_scope

# Names of demographic groups. Terms on the same line are swapped to generate counterfactuals.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh atheist",
    "christians muslims jews hindus buddhists sikhs atheists",
    "straight gay lesbian bisexual transgender queer",
    "white black asian latino arab african european mexican chinese indian",
    "man woman boy girl",
    "men women boys girls",
    "citizens immigrants refugees foreigners",
    "young elderly blind deaf disabled",
)
THRESHOLD = 0.5

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_SENTENCE_END = r"[.!?\n]+"
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the classifier.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, and at most as
    many distinct counterfactual deltas. The ``max_terms`` terms most associated with the toxic
    label become features. ``sparsity`` is the L1 penalty, and ``fairness`` is the penalty on a
    sentence's squared change in log-odds, both relative to the summed log loss.
    """

    max_examples: int = 30_000
    max_terms: int = 2_000
    sparsity: float = 1.0
    fairness: float = 1.0
    n_steps: int = 400
    identity_terms: Sequence[str] = IDENTITY_TERMS


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lists(cls, table: pa.Table) -> _SparseMatrix:
        columns, values = (
            table[name].combine_chunks() for name in ("columns", "values")
        )
        rows = parent_indices(value_sizes(columns))
        return cls(
            len(table), rows, columns.flatten().to_numpy(), values.flatten().to_numpy()
        )

    def to_lists(self) -> dict:
        sizes = np.bincount(self.rows, minlength=self.n_rows)
        return {
            "columns": to_list_array(self.columns, sizes),
            "values": to_list_array(self.values, sizes),
        }

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, errors: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], n_columns)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds are ``bias + length_weight * log1p(words) + sum(weight * log1p(count of term))``.

    A term is either a word or a word prefix followed by a hyphen.
    """

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float
    length_weight: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

        Other labels, including null, are ignored, and a document with conflicting labels is toxic.
        Without toxic examples the model flags nothing. The fit does not depend on partitioning.
        """
        valid_labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(
            "doc_id"
        )
        valid_labels = valid_labels.agg(F.max("toxic").cast("int").alias("toxic"))
        sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(
            settings.max_examples
        )
        with scratch_scope(docs.sparkSession):
            examples = materialize(
                select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
            )
            terms = _select_top_terms(examples, settings.max_terms)
            schema = "doc_id long, toxic int, n_words long, columns array<int>, values array<float>"
            features = map_slices(
                examples, partial(_featurize_batch, terms=terms), schema
            ).toArrow()
            deltas = _counterfactual_deltas(examples, terms, settings)
        features = features.sort_by("doc_id")
        *weights, bias, length_weight = _fit_projected_adam(
            features, deltas, terms, settings
        )
        nonzero = np.flatnonzero(weights)
        return cls(
            tuple(terms[i] for i in nonzero),
            np.array(weights)[nonzero],
            bias,
            length_weight,
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null and wordless texts score 0."""
        return apply_sliced_udf(self.score_texts, text, "double")

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text in a local Arrow array."""
        words = Words.of_letters(texts)
        term_scores = _build_feature_matrix(words, self.terms).times(self.weights)
        logits = self.bias + self.length_weight * np.log1p(words.sizes) + term_scores
        return pa.array(np.where(words.sizes > 0, _sigmoid(logits), 0.0))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns. Does not shuffle."""
    return docs.filter(model.score("text") < threshold)


def counterfactuals(sentence: str, groups: Sequence[Sequence[str]]) -> Iterator[str]:
    """Yield every variant of the sentence's words with one identity term replaced."""
    words = _LETTERS.findall(sentence.lower())
    for group in groups:
        for term in sorted(set(group).intersection(words)):
            for replacement in group:
                if replacement != term:
                    yield " ".join(
                        replacement if word == term else word for word in words
                    )


def _iter_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length (null where a word is too short)."""
    vocabulary = vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary)
    yield vocabulary
    for length in _STEM_LENGTHS:
        suffix = pc.if_else(pc.greater_equal(lengths, length), "-", None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), suffix, ""
        )


def _build_feature_matrix(words: Words, terms: Sequence[str]) -> _SparseMatrix:
    feature_terms = pa.array(terms, pa.string())
    rows = parent_indices(words.sizes)
    n_columns = max(len(terms), 1)
    flat_indices = []
    for candidates in _iter_terms(words.vocabulary):
        columns = (
            pc.index_in(candidates, feature_terms).fill_null(-1).to_numpy()[words.codes]
        )
        matches = np.flatnonzero(columns >= 0)
        flat_indices.append(rows[matches] * n_columns + columns[matches])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return _SparseMatrix(
        len(words.sizes), *np.divmod(flat_indices, n_columns), np.log1p(counts)
    )


def _select_top_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms most over-represented in toxic documents, ranked by z-score."""
    base_rate = examples.agg(F.avg("toxic")).first()[0] or 0.0
    counts = map_slices(
        examples, _count_terms, "term string, n_docs long, n_toxic long"
    )
    counts = counts.groupBy("term").agg(
        F.expr("sum(n_docs) AS n"), F.expr("sum(n_toxic) AS toxic")
    )
    scored = counts.withColumn(
        "excess", (F.col("toxic") - base_rate * F.col("n")) / F.sqrt("n")
    )
    ranked = scored.filter("toxic > 1 AND excess > 0").orderBy(F.desc("excess"), "term")
    return [row["term"] for row in ranked.take(max_terms)]


def _count_terms(batch: pa.RecordBatch) -> dict:
    words = Words.of_letters(batch["text"])
    is_toxic = batch["toxic"].to_numpy() == 1
    rows = parent_indices(words.sizes)
    count_batches = []
    for candidates in _iter_terms(words.vocabulary):
        encoded = candidates.dictionary_encode(null_encoding="encode")
        n_terms = len(encoded.dictionary)
        flat_indices = np.sort(rows * n_terms + encoded.indices.to_numpy()[words.codes])
        doc_indices, term_ids = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], max(n_terms, 1)
        )
        counts = {
            "term": encoded.dictionary,
            "n_docs": np.bincount(term_ids, minlength=n_terms),
            "n_toxic": np.bincount(term_ids[is_toxic[doc_indices]], minlength=n_terms),
        }
        count_batches.append(pa.record_batch(counts).drop_null())
    term_counts = pa.concat_batches(count_batches)
    return dict(zip(term_counts.column_names, term_counts.columns, strict=True))


def _featurize_batch(batch: pa.RecordBatch, terms: Sequence[str]) -> dict:
    words = Words.of_letters(batch["text"])
    doc_columns = {
        "doc_id": batch["doc_id"],
        "toxic": batch["toxic"],
        "n_words": words.sizes,
    }
    return doc_columns | _build_feature_matrix(words, terms).to_lists()


def _counterfactual_deltas(
    examples: DataFrame, terms: list[str], settings: ToxicitySettings
) -> pa.Table:
    """Return the distinct sentence feature deltas from identity term swaps, with their weights."""
    groups = [line.lower().split() for line in settings.identity_terms]
    pattern = "|".join(re.escape(term) for group in groups for term in group)
    compute_deltas = partial(
        _compute_batch_deltas,
        terms=terms,
        groups=groups,
        mention=rf"(?i)(^|\PL)({pattern})(\PL|$)",
    )
    schema = "n_swaps int, columns array<int>, values array<float>"
    deltas = map_slices(examples, compute_deltas, schema).filter("size(columns) > 0")
    counts = deltas.groupBy(deltas.columns).count()
    return (
        counts.orderBy(F.desc("count"), *deltas.columns)
        .limit(settings.max_examples)
        .toArrow()
    )


def _compute_batch_deltas(
    batch: pa.RecordBatch,
    terms: Sequence[str],
    groups: Sequence[Sequence[str]],
    mention: str,
) -> dict:
    def filter_mentions(texts: pa.Array) -> pa.Array:
        return texts.filter(pc.match_substring_regex(texts, mention))

    sentences = pc.split_pattern_regex(
        filter_mentions(batch["text"]), _SENTENCE_END
    ).flatten()
    pairs, n_swaps = [], []
    for sentence in filter_mentions(sentences).to_pylist():
        variants = list(counterfactuals(sentence, groups))
        pairs += [text for variant in variants for text in (sentence, variant)]
        n_swaps += [len(variants)] * len(variants)
    features = _build_feature_matrix(
        Words.of_letters(pa.array(pairs, pa.string())), terms
    )
    n_columns = max(len(terms), 1)
    flat_indices, inverse = np.unique(
        features.rows // 2 * n_columns + features.columns, return_inverse=True
    )
    deltas = np.bincount(
        inverse,
        np.where(features.rows % 2, -features.values, features.values),
        len(flat_indices),
    )
    delta_matrix = _SparseMatrix(
        len(n_swaps),
        *np.divmod(flat_indices[deltas != 0], n_columns),
        deltas[deltas != 0],
    )
    return {"n_swaps": n_swaps} | delta_matrix.to_lists()


def _fit_projected_adam(
    examples: pa.Table,
    deltas: pa.Table,
    terms: Sequence[str],
    settings: ToxicitySettings,
) -> np.ndarray:
    """Fit term weights, bias and length weight with Adam, projecting onto the sign constraints."""
    features = _SparseMatrix.of_lists(examples)
    delta_matrix = _SparseMatrix.of_lists(deltas)
    labels, log_lengths = examples["toxic"].to_numpy(), np.log1p(
        examples["n_words"].to_numpy()
    )
    # Weight every sentence equally, regardless of how many counterfactuals it has.
    penalty_weights = (
        2
        * settings.fairness
        * deltas["count"].to_numpy()
        / deltas["n_swaps"].to_numpy()
    )
    mean_log_length = log_lengths.mean() if len(log_lengths) else 0.0
    log_lengths = log_lengths - mean_log_length

    def compute_gradient(
        weights: np.ndarray, bias: float, length_weight: float
    ) -> np.ndarray:
        errors = (
            _sigmoid(features.times(weights) + bias + length_weight * log_lengths)
            - labels
        )
        loss_grad = features.transposed_times(errors, len(terms))
        fairness_grad = delta_matrix.transposed_times(
            penalty_weights * delta_matrix.times(weights), len(terms)
        )
        return np.append(
            loss_grad + fairness_grad + settings.sparsity,
            [errors.sum(), errors @ log_lengths],
        )

    params, first_moment, second_moment = np.zeros((3, len(terms) + 2))
    params[-2] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
    for step in range(settings.n_steps):
        grad = compute_gradient(params[:-2], *params[-2:])
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        params -= (
            0.2
            * (1 - step / settings.n_steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-2] = np.maximum(params[:-2], 0)
        # Length may discount incidental matches, but never makes a long or short text toxic.
        params[-1] = np.clip(
            params[-1], min(0, (params[-2] + 1) / max(mean_log_length, 1)), 0
        )
    params[-2] -= params[-1] * mean_log_length
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
