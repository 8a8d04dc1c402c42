from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    normalize_rows,
    with_conflicting_columns,
)
from tillhouse.llm import language, queries
from tillhouse.llm.byte_network import ByteNetwork, fit_network, extract_windows

# Syllables for two synthetic languages.
SYLLABLES = {
    "north": ("kr", "ost", "vik", "tjä", "rn"),
    "south": ("la", "mi", "ño", "ele", "ua"),
}


def labelled_docs(spark):
    rows = [
        (n, generate_text(n, 60, SYLLABLES[lang]), lang, "web", 0)
        for n, lang in enumerate(["north"] * 90 + ["south"] * 9)
    ]
    edge_cases = [
        (100, None, "north", None, None),
        (101, "123", "digits", "web", 3),
        (None, "text", None, "web", 4),
    ]
    return spark.createDataFrame(rows + edge_cases + rows[:1] * 50, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    return language.train_language_model(
        with_conflicting_columns(labelled_docs(spark)), sample_size=30, steps=120
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    classes = np.array([0, 1, 2, 0])
    data = rng.integers(0, 256, 400).astype(np.uint8)
    offsets = np.arange(0, 401, 100)
    network = ByteNetwork(
        *(values.astype(float) for values in fit_network(data, offsets, classes, 2, 0))
    )
    windows = extract_windows(data, offsets[:-1], offsets[:-1], offsets[1:])

    def loss(perturbed: ByteNetwork) -> float:
        return -np.log(perturbed.probabilities(windows)[np.arange(4), classes]).mean()

    for name, values, gradient in zip(
        network._fields, network, network.gradients(windows, classes)
    ):
        step = 1e-7 * rng.normal(size=values.shape) * (values != 0)
        loss_delta = loss(network._replace(**{name: values + step})) - loss(
            network._replace(**{name: values - step})
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_learns_rare_language_from_small_sample(model):
    assert model.languages == ("north", "south")
    for lang, syllables in SYLLABLES.items():
        predictions = model.predict(
            pa.array([generate_text(seed, 6, syllables) for seed in range(500, 540)])
        ).to_pylist()
        assert {row["lang_pred"] for row in predictions} == {lang}


def test_prediction_uses_full_text_not_just_prefix(model):
    text = (
        generate_text(1, 10_000, SYLLABLES["north"])
        + " "
        + generate_text(2, 40_000, SYLLABLES["south"])
    )
    [prediction] = model.predict(pa.array([text])).to_pylist()
    assert prediction == {"lang_pred": "south", "score": pytest.approx(0.78, abs=0.05)}


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, model
):
    rows = make_edge_case_rows(generate_text(1, 20, SYLLABLES["south"]))
    predictions = language.identify_languages(
        with_conflicting_columns(create_texts_df(spark, rows)), model
    ).collect()
    assert normalize_rows(
        (row.doc_id, row.text, row.language) for row in predictions
    ) == normalize_rows((*row, "mine") for row in rows)
    for row in predictions:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_drops_undetermined_and_evenly_mixed_texts(spark, model):
    north, south = (
        generate_text(7, 200, syllables) for syllables in SYLLABLES.values()
    )
    docs = create_texts_df(
        spark, enumerate([north, south, f"{north} {south}", "42", None])
    )
    assert sorted(
        language.filter_by_language(docs, model, min_score=0.7).collect()
    ) == [(0, north), (1, south)]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = language.train_language_model(
        spark.createDataFrame([], DOCUMENT_SCHEMA)
    )
    assert language.identify_languages(
        create_texts_df(spark, [(1, "word")]), empty_model
    ).collect() == [(1, "word", "und", 0)]
    assert (
        language.identify_languages(create_texts_df(spark, []), empty_model).collect()
        == []
    )


def test_training_ignores_ids_sources_and_row_order(spark, model):
    modified_df = (
        labelled_docs(spark)
        .withColumns({"doc_id": F.lit(1), "source": F.lit("books")})
        .repartition(5)
    )
    retrained = language.train_language_model(modified_df, sample_size=30, steps=120)
    assert all(
        np.array_equal(expected, actual)
        for expected, actual in zip(model.network, retrained.network)
    )


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    labels = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    predictions = queries.language_predictions(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
