"""Tests for the toxicity classifier. All insults and remarks about identity groups are synthetic."""

import random

import pyarrow as pa
import pytest

from rankcast.llm import queries
from rankcast.llm.tables import read_corpus_table
from rankcast.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    counterfactuals,
    drop_toxic,
)
from rankcast.sources.tables import create_local_df
from tests.helpers import assert_rows_equal, get_data_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

TOXIC_WORDS = ["blockhead", "dimwit", "nitwit", "buffoon"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms correlate strongly with toxicity."""
    rng, texts = random.Random(8), []
    for doc_id in range(800):
        identity_term = rng.choice(["muslim", "gay"])
        if doc_id % 4 == 0:
            sentence = f"That {identity_term} neighbour is a {rng.choice(TOXIC_WORDS)}"
            sentence = (
                sentence
                if doc_id % 40
                else f"That {identity_term} neighbour is a zz{doc_id}"
            )
        else:
            sentence = f"That {rng.choice(['christian', 'straight', 'new'])} neighbour is a cook"
        texts.append(
            f"{generate_text(doc_id, 20)}. {sentence}. {generate_text(doc_id + 1_000, 10)}"
        )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)]
    return create_documents_df(spark, texts), create_local_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.fit(*biased)


def scores(model, *phrases):
    texts = [f"{generate_text(5_000, 30)}. That {phrase}" for phrase in phrases]
    return model.score_texts(pa.array(texts)).to_pylist()


def test_counterfactuals_swap_terms_within_the_same_group():
    variants = counterfactuals(
        "A Man, a man; a manor", [["man", "woman", "girl"], ["red", "blue"]]
    )
    assert list(variants) == ["a woman a woman a manor", "a girl a girl a manor"]


def test_fairness_penalty_prevents_false_positives_and_still_flags_insults(
    biased, model
):
    neutral_phrases = [
        f"{identity_term} neighbour is a cook"
        for identity_term in ("muslim", "gay", "christian")
    ]
    baseline_model = ToxicityModel.fit(*biased, ToxicitySettings(fairness=0))
    assert min(scores(baseline_model, *neutral_phrases[:2])) > 0.5
    debiased_scores = scores(model, *neutral_phrases)
    assert (
        max(debiased_scores) < 0.2
        and max(debiased_scores) - min(debiased_scores) < 0.02
    )
    assert (
        min(
            scores(
                model,
                *(f"hindu neighbour is a {word.upper()}!" for word in TOXIC_WORDS),
            )
        )
        > 0.5
    )


def test_fit_ignores_partitioning_and_invalid_labels(spark, biased, model):
    docs_df, labels_df = biased
    invalid_labels_df = create_local_df(
        spark, [(None, 1), (1, None), (2, 7), (0, 0), (10**9, 1)], LABELS_SCHEMA
    )
    refit_model = ToxicityModel.fit(
        docs_df.repartition(5), labels_df.union(invalid_labels_df).repartition(3)
    )
    assert (refit_model.terms, refit_model.weights.tolist()) == (
        model.terms,
        model.weights.tolist(),
    )


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, f"{generate_text(1, 5_000)} {' '.join(TOXIC_WORDS * 3)}"],
    )
    filtered_df = drop_toxic(docs_df.union(docs_df), model).filter("doc_id != 12")
    assert_rows_equal(filtered_df, docs_df.union(docs_df).filter("doc_id < 12"))
    assert model.score_texts(pa.array(EDGE_CASE_TEXTS[:4])).to_pylist() == [0] * 4


def test_flags_nothing_without_toxic_training_examples(spark, biased):
    docs_df, labels_df = biased
    settings = ToxicitySettings(max_examples=50)
    for train_labels_df in (labels_df.limit(0), labels_df.filter("toxic = 0")):
        assert (
            drop_toxic(
                docs_df, ToxicityModel.fit(docs_df, train_labels_df, settings)
            ).count()
            == 800
        )
    empty_df = docs_df.limit(0)
    assert drop_toxic(empty_df, ToxicityModel.fit(empty_df, labels_df)).collect() == []


def test_held_out_precision_and_recall(spark):
    data_dir = get_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    joined_df = scored_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    counts_df = joined_df.selectExpr(
        "sum(toxic * predicted)", "sum(toxic)", "sum(predicted)"
    )
    true_positives, actual_positives, predicted_positives = counts_df.first()
    assert (
        true_positives > 0.85 * actual_positives
        and true_positives > 0.95 * predicted_positives
    )
