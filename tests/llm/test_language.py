"""Test the CRF against brute-force enumeration, and language identification on held-out and code-switched texts."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import crf, queries
from shelfcast.llm.corpus import read_documents
from shelfcast.llm.crf import ChainModel, Features
from shelfcast.llm.language import identify_languages, train_language_model

FEATURES = Features(
    ids=np.array([0, 1, 1, 2, 3]), owners=np.array([0, 0, 1, 1, 2]), n_items=4
)
ITEMS = np.array([0, 3, 1, 3, 3, 2, 0])
LABELS = np.array([0, 0, 1, 2, 2, 1, 0])
IS_START = np.array([True, False, False, False, False, True, False])


@pytest.fixture
def field():
    rng = np.random.default_rng(0)
    return ChainModel(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)) + 2 * np.eye(3))


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.fit_language_model_on_train_split(read_documents(spark, sample_dir))


def path_probabilities(crf_model):
    emission_scores = np.array(
        [
            crf_model.weights[:, FEATURES.ids[FEATURES.owners == item]].sum(axis=1)
            for item in ITEMS
        ]
    )
    paths = np.array(list(product(range(3), repeat=len(ITEMS))))
    transition_scores = (
        crf_model.transitions[paths[:, :-1], paths[:, 1:]] * ~IS_START[1:]
    )
    weights = np.exp(
        emission_scores[np.arange(len(ITEMS)), paths].sum(axis=1)
        + transition_scores.sum(axis=1)
    )
    return paths, weights / weights.sum()


@pytest.mark.parametrize("stretch", [128, 2, 1])
def test_marginals_match_brute_force_for_any_chunk_size(field, monkeypatch, stretch):
    monkeypatch.setattr(crf, "_STRETCH", stretch)
    paths, probabilities = path_probabilities(field)
    expected = [probabilities @ (paths == label) for label in range(3)]
    np.testing.assert_allclose(
        field.marginals(FEATURES, ITEMS, IS_START), expected, atol=1e-5
    )


def test_gradients_match_finite_differences(field):
    def log_likelihood():
        paths, probabilities = path_probabilities(field)
        return np.log(probabilities[(paths == LABELS).all(axis=1)].item())

    gradients = field.gradients(FEATURES, ITEMS, IS_START, LABELS)
    for params, gradient in zip((field.weights, field.transitions), gradients):
        for index in np.ndindex(params.shape):
            baseline = log_likelihood()
            params[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_identifies_language_of_held_out_documents(spark, larger_sample_dir):
    predictions_df = queries.document_languages(spark, larger_sample_dir)
    rows = predictions_df.join(
        read_documents(spark, larger_sample_dir), "doc_id"
    ).toPandas()
    assert 0.2 < rows.held_out.mean() < 0.3 and rows.score.between(0, 1).all()
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.98


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, model
):
    relabelled = F.expr("if(crc32(CAST(doc_id AS STRING)) % 4 = 2, 'other', lang)")
    retrained = queries.fit_language_model_on_train_split(
        read_documents(spark, sample_dir).withColumn("lang", relabelled).repartition(5)
    )
    np.testing.assert_array_equal(retrained.chain.weights, model.chain.weights)


def test_segments_code_switched_text_by_language(spark, larger_sample_dir, model):
    docs = read_documents(spark, larger_sample_dir).where(
        "doc_id > 500 AND n_chars > 3000 AND text NOT RLIKE '[|!%]'"
    )
    words_by_lang = {row.lang: row.text.split()[100:] for row in docs.collect()}
    lengths = {"de": 30, "en": 90, "fr": 30}
    text = " ".join(
        word
        for lang, length in lengths.items()
        for word in words_by_lang[lang][:length]
    )
    (prediction,) = model.label(pa.array([text])).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == (
        "en",
        pytest.approx(0.6, abs=0.03),
    )
    assert [segment["lang"] for segment in prediction["segments"]] == list(lengths)
    np.testing.assert_allclose(
        [segment["first_word"] for segment in prediction["segments"]],
        [0, 30, 120],
        atol=2,
    )


def test_edge_case_rows_without_letters_are_undetermined(odd_docs, model):
    for row in identify_languages(odd_docs, model).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.segments) == ("und", 0, [])


@pytest.mark.parametrize("texts", [[], [None], ["", " "], ["12"]])
def test_handles_batch_without_letters(model, texts):
    assert model.label(pa.array(texts, pa.string())).field("lang_pred").to_pylist() == [
        "und"
    ] * len(texts)


def test_all_rows_are_undetermined_without_training_labels(odd_docs):
    predictions_df = identify_languages(
        odd_docs, train_language_model(odd_docs.where("lang IS NULL"))
    )
    assert predictions_df.select("lang_pred", "score").distinct().collect() == [
        ("und", 0)
    ]
