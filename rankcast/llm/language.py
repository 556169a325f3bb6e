"""Language identification from averaged embeddings of hashed character n-grams.

Each text is represented by its mean n-gram embedding and classified by a linear softmax layer
(Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017). Both are trained with
stochastic gradient descent. A fifth of the examples is held out to calibrate the probabilities and
choose the rejection threshold.

A text with long quotes in a second language splits its probability between the two, even though
both are known. A low-scoring text is therefore rejected only if its segments also score low.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges
from rankcast.llm.batches import map_slices, apply_sliced_udf
from rankcast.llm.tables import select_texts
from rankcast.llm.words import Words
from rankcast.sources.workspace import materialize, scratch_scope

UNDETERMINED = "und"
N_DIMENSIONS = 16
BUCKET_BITS = 17
LONGEST_NGRAM = 4
# Fraction of confident segments needed to keep a low-scoring text, and target words per segment.
SURE_SHARE, STRETCH_WORDS = 0.75, 20

# Padding bucket for positions with no n-gram; its embedding stays zero.
_NO_NGRAM = 1 << BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Word counts of the excerpts added alongside each full text, so the model also learns short texts.
_EXCERPT_LENGTHS = (3, 12)
_PREDICTION_SCHEMA = "struct<lang: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings.

    At most ``max_examples`` documents are sampled, round-robin across languages in id-hash order,
    with at most ``max_per_language`` per language. The rejection threshold is the
    ``false_rejections`` quantile of the scores of correctly classified holdout documents, clipped
    to ``threshold_range``.
    """

    max_examples: int = 3_000
    max_per_language: int = 1_000
    n_epochs: int = 4
    learning_rate: float = 0.2
    false_rejections: float = 0.005
    threshold_range: tuple[float, float] = (0.5, 0.7)
    seed: int = 42


class _Example(NamedTuple):
    language: int
    is_whole: bool
    n_words: int
    buckets: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Fixed 8 MB classifier. Logits for n words are scaled by ``sharpness * n / (n + doubt)``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> LanguageModel:
        """Train to predict ``lang`` from ``text``, skipping rows with no id, language or letters.

        The result is independent of partitioning. A model with no training data rejects every text.
        """
        with scratch_scope(docs.sparkSession):
            table = _sample_examples(docs, settings)
        languages = tuple(sorted(table["lang"].unique().to_pylist()))
        train, holdout = [], []
        for lang, rank, _, is_full_text, n_words, buckets, freqs in zip(
            *table.columns, strict=True
        ):
            metadata = (
                languages.index(lang.as_py()),
                is_full_text.as_py(),
                n_words.as_py(),
            )
            example = _Example(
                *metadata, buckets.values.to_numpy(), freqs.values.to_numpy()
            )
            (holdout if rank.as_py() % 5 == 0 else train).append(example)
        model = cls(languages, *_fit_sgd(train, len(languages), settings))
        return model._calibrated(holdout, settings) if holdout else model

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the text's top ``lang``, its probability ``score``, and ``rejected``.

        Null texts and texts with no letters get ``und`` with score 0 and are rejected. Ties are
        broken alphabetically. A text that scores below the threshold is rejected unless at least
        ``SURE_SHARE`` of its segments meet the threshold, each in any known language.
        """
        return apply_sliced_udf(
            self.predict_texts, text, _PREDICTION_SCHEMA, size=1 << 20
        )

    def predict_texts(self, texts: pa.Array) -> pa.StructArray:
        """Return the same predictions as ``predict`` for an in-memory Arrow array."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.languages and has_letters.any():
            probs = self._chances_of(Words.of_letters(texts.filter(has_letters)))
            labels[has_letters] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[has_letters] = probs.max(axis=1)
        rejected = scores == 0
        low_confidence = (scores > 0) & (scores < self.threshold)
        if low_confidence.any():
            confident_fractions = self._sure_shares(
                Words.of_letters(texts.filter(low_confidence))
            )
            rejected[low_confidence] = confident_fractions < SURE_SHARE
        columns = [pa.array(labels, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    def _sure_shares(self, words: Words) -> np.ndarray:
        """Split each text evenly into segments and return the fraction that meet the threshold."""
        counts = np.maximum(words.sizes // STRETCH_WORDS, 1)
        text_idx = parent_indices(counts)
        starts = (
            words.offsets[text_idx]
            + concat_ranges(0, counts) * words.sizes[text_idx] // counts[text_idx]
        )
        segments = words._replace(offsets=np.append(starts, words.offsets[-1]))
        is_confident = self._chances_of(segments).max(axis=1) >= self.threshold
        return np.bincount(text_idx, is_confident) / counts

    def _chances_of(self, words: Words) -> np.ndarray:
        return self._chances(self._mean_embeddings(words) @ self.output, words.sizes)

    def _mean_embeddings(self, words: Words) -> np.ndarray:
        """Return each text's mean n-gram embedding, computing each distinct word's sum once."""
        buckets, offsets = _ngram_buckets(words.vocabulary)
        position_sums = self.embeddings.take(buckets[0], axis=0)
        for bucket_row in buckets[1:]:
            position_sums += self.embeddings.take(bucket_row, axis=0)

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            word_sums = np.add.reduceat(values, offsets[:-1]).take(words.codes, axis=0)
            return np.add.reduceat(word_sums, words.offsets[:-1], dtype=np.float64)

        return (
            sum_by_text(position_sums)
            / sum_by_text((buckets != _NO_NGRAM).sum(axis=0))[:, None]
        )

    def _chances(self, logits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * n_words / (n_words + self.doubt))[:, None]
        )

    def _calibrated(
        self, examples: list[_Example], settings: LanguageSettings
    ) -> LanguageModel:
        labels, is_full_text, n_words = map(
            np.array, list(zip(*examples, strict=True))[:3]
        )
        logits = (
            np.array([e.shares @ self.embeddings[e.buckets] for e in examples])
            @ self.output
        )
        # Label smoothing (Platt, 1999) prevents overconfidence when the holdout set has no errors.
        smoothing = 1 / (is_full_text.sum() + len(self.languages))
        targets = (
            np.eye(len(self.languages))[labels] * is_full_text.sum() * smoothing
            + smoothing
        )
        param_grid = product(
            np.geomspace(0.25, 16, 25).tolist(), (0, 1, 2, 4, 8, 16, 32)
        )
        best_model = max(
            (
                replace(self, sharpness=scale, doubt=damping)
                for scale, damping in param_grid
            ),
            key=lambda model: (
                targets * np.log(model._chances(logits, n_words) + 1e-300)
            ).sum(),
        )
        correct = is_full_text & (logits.argmax(axis=1) == labels)
        scores = best_model._chances(logits, n_words).max(axis=1)[correct]
        threshold = (
            np.quantile(scores, settings.false_rejections) if correct.any() else 1.0
        )
        return replace(
            best_model, threshold=float(np.clip(threshold, *settings.threshold_range))
        )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows that the model rejects. Preserves all columns and requires no shuffle."""
    return docs.filter(~model.predict("text")["rejected"])


def _sample_examples(docs: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Collect a sample of examples, stratified by language, in a deterministic order."""
    eligible = (
        docs.select("doc_id", "lang", "text")
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    sample_key = "(xxhash64(doc_id) >>> 1) / pow(2, 63) AS draw"
    eligible = materialize(
        eligible.selectExpr("doc_id", "string(lang) AS lang", sample_key)
    )
    lang_counts = materialize(eligible.groupBy("lang").count())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    sampled = (
        eligible.join(lang_counts, "lang")
        # Downsample each language to about twice its quota to avoid skew in the ranking window.
        .filter(f"draw * count < {2 * settings.max_per_language + 20}")
        .select("doc_id", "lang", rank.alias("turn"))
        .filter(F.col("turn") <= settings.max_per_language)
        .orderBy("turn", "lang")
        .limit(settings.max_examples)
    )
    schema = (
        "lang string, turn int, part int, is_whole boolean, n_words int,"
        " buckets array<int>, shares array<float>"
    )
    examples = map_slices(
        select_texts(docs).join(F.broadcast(sampled), "doc_id"),
        _build_ngram_bags,
        schema,
    )
    return examples.toArrow().sort_by(
        [(name, "ascending") for name in ("turn", "lang", "part")]
    )


def _build_ngram_bags(batch: pa.RecordBatch) -> dict:
    """Return the n-gram buckets and their relative frequencies for each text and its excerpts."""
    words = Words.of_letters(batch["text"])
    buckets, offsets = _ngram_buckets(words.vocabulary)
    lengths = np.diff(offsets)
    rows = []
    bags = {"part": [], "is_whole": [], "n_words": [], "buckets": [], "shares": []}
    for row in np.flatnonzero(words.sizes).tolist():
        text_codes = words.codes[words.offsets[row] : words.offsets[row + 1]]
        starts = np.linspace(0, len(text_codes), len(_EXCERPT_LENGTHS) + 2, dtype=int)[
            1:-1
        ]
        excerpts = [
            text_codes[i : i + n] for i, n in zip(starts, _EXCERPT_LENGTHS, strict=True)
        ]
        for part, codes in enumerate([text_codes, *excerpts]):
            ngrams = buckets[:, concat_ranges(offsets[codes], lengths[codes])]
            distinct, counts = np.unique(
                ngrams[ngrams != _NO_NGRAM], return_counts=True
            )
            bag = (
                part,
                part == 0,
                len(codes),
                distinct,
                (counts / counts.sum()).astype(np.float32),
            )
            for column, value in zip(bags.values(), bag, strict=True):
                column.append(value)
            rows.append(row)
    return {
        name: batch[name].take(np.array(rows, int)) for name in ("lang", "turn")
    } | bags


def _ngram_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets by n-gram length and position in ``<word><word>...``, and word offsets."""
    joined = "".join(
        pc.binary_join_element_wise("<", vocabulary.cast("string"), ">", "").tolist()
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    word_idx = parent_indices(lengths)
    buckets = np.full((LONGEST_NGRAM, len(code_points)), _NO_NGRAM, np.int32)
    hashes = np.zeros_like(code_points)
    for shift, row in enumerate(buckets):
        last_chars = code_points[shift:]
        hashes = hashes[: len(last_chars)]
        hashes = (hashes ^ (hashes >> 15) ^ last_chars) * _MULTIPLIER
        within_word = word_idx[: len(last_chars)] == word_idx[shift:]
        row[: len(last_chars)] = np.where(
            within_word, hashes >> (32 - BUCKET_BITS), _NO_NGRAM
        )
    # Boundary-marker unigrams occur in every text and would bias unknown scripts to a language.
    buckets[0, np.isin(code_points, [ord("<"), ord(">")])] = _NO_NGRAM
    return buckets, sizes_to_offsets(lengths)


def _fit_sgd(
    examples: Sequence[_Example], n_languages: int, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and output weights using per-example SGD with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((_NO_NGRAM + 1, N_DIMENSIONS), np.float32)
    weights = rng.normal(0, N_DIMENSIONS**-0.5, (N_DIMENSIONS, n_languages)).astype(
        np.float32
    )
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.n_epochs)]
    )
    for step, example_idx in enumerate(order):
        label, _, _, buckets, freqs = examples[example_idx]
        vectors = embeddings[buckets]
        mean = freqs @ vectors
        error = _softmax(mean @ weights)
        error[label] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        # Normalize the update so the change in the mean embedding is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), weights @ error
        )
        weights -= np.outer(mean / (1 + mean @ mean), error)
    return embeddings, weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
