"""Tests for language identification, evaluated on held-out texts."""

from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rankcast.llm import queries
from rankcast.llm.language import LanguageModel, LanguageSettings, drop_unidentified
from tests.helpers import assert_rows_equal, get_data_dir, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [generate_text(doc_id, 40, LANGUAGES[doc_id % 3]) for doc_id in range(450)]
    return create_documents_df(spark, texts).withColumn(
        "lang", F.lit(LANGUAGES)[F.expr("int(doc_id % 3)")]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled)


def test_identifies_and_accepts_unseen_texts(model):
    labels = LANGUAGES * 50
    texts = [generate_text(1_000 + i, 25, lang) for i, lang in enumerate(labels)]
    predictions = model.predict_texts(pa.array(texts)).to_pylist()
    assert [(pred["lang"], pred["rejected"]) for pred in predictions] == [
        (lang, False) for lang in labels
    ]


def test_single_word_scores_are_calibrated(model):
    labels = LANGUAGES * 300
    texts = [generate_text(2_000 + i, 1, lang) for i, lang in enumerate(labels)]
    predictions = model.predict_texts(pa.array(texts)).to_pylist()
    accuracy = fmean(
        pred["lang"] == lang for pred, lang in zip(predictions, labels, strict=True)
    )
    assert fmean(pred["score"] for pred in predictions) == pytest.approx(
        accuracy, abs=0.08
    )


def test_predicts_from_full_text_and_rejects_unknown_scripts(spark, model):
    texts = [
        f"{generate_text(1, 3_000, 'de')} {generate_text(2, 30_000, 'fr')}",
        "это другой язык",
        "漢字かな",
    ]
    docs_df = create_documents_df(spark, texts)
    assert docs_df.select(model.predict("text")["lang"]).first()[0] == "fr"
    duplicated_df = docs_df.union(docs_df)
    assert_rows_equal(
        drop_unidentified(duplicated_df, model), duplicated_df.filter("doc_id = 0")
    )


def test_accepts_mixed_known_languages_but_rejects_mix_with_unknown_script(model):
    mixed = [
        f"{generate_text(1, n, 'en')}\n{generate_text(2, 300 - n, 'fr')}"
        for n in range(60, 240, 5)
    ]
    predictions = model.predict_texts(pa.array(mixed)).to_pylist()
    assert min(pred["score"] for pred in predictions) < model.threshold
    assert not any(pred["rejected"] for pred in predictions)
    mostly_cyrillic = f"{generate_text(1, 20)} {'это другой язык ' * 300}"
    batch_predictions = model.predict_texts(
        pa.array([None, mostly_cyrillic, *mixed, "", "язык"])
    )
    assert batch_predictions.field("rejected").tolist() == [
        True,
        True,
        *[False] * len(mixed),
        True,
        True,
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = (
        create_documents_df(spark, EDGE_CASE_TEXTS)
        .select("text", model.predict("text"))
        .collect()
    )
    for text, (lang, score, rejected) in rows:
        if any(map(str.isalpha, text or "")):
            assert lang in LANGUAGES and 0 < score <= 1
        else:
            assert (lang, score, rejected) == ("und", 0, True)


def test_fit_ignores_partitioning_and_invalid_rows(spark, labelled, model):
    invalid_df = create_documents_df(
        spark, {None: "word", 900: None, 901: "123", 902: "word"}
    )
    invalid_df = invalid_df.withColumn("lang", F.expr("if(doc_id = 902, NULL, 'xx')"))
    refitted = LanguageModel.fit(labelled.union(invalid_df).repartition(5))
    assert (
        refitted.languages == model.languages and refitted.threshold == model.threshold
    )
    assert np.array_equal(refitted.embeddings, model.embeddings)


def test_small_sample_includes_rare_languages(labelled):
    skewed_df = labelled.filter("lang = 'en' OR doc_id < 12")
    assert (
        len(LanguageModel.fit(skewed_df, LanguageSettings(max_examples=9)).languages)
        == 3
    )


def test_model_fitted_on_empty_data_rejects_all_documents(labelled):
    assert (
        drop_unidentified(labelled, LanguageModel.fit(labelled.limit(0))).collect()
        == []
    )


def test_held_out_accuracy(spark):
    data_dir = get_data_dir("sf0.01")
    labels = {row["doc_id"]: row["lang"] for row in read_records(data_dir, "documents")}
    rows = queries.language_predictions(spark, data_dir).filter("held_out").collect()
    assert fmean(row.lang_pred == labels[row.doc_id] for row in rows) > 0.98
    assert fmean(row.rejected for row in rows) < 0.02
