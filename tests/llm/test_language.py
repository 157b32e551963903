"""Tests for language identification, including finite-difference gradient checks and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from lakeway.llm import queries
from lakeway.llm.byte_network import ByteNetwork, TrainingConfig, train_network
from lakeway.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from lakeway.sources.tables import read_table
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    corpus,
    create_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)

SHORT_TRAINING_CONFIG = TrainingConfig(steps=120)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(80, seed, language), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    rows += [
        (None, "aa"),
        ("", "bb"),
        ("12 34", "dd"),
        (generate_text(50, 1), None),
    ] + [rows[0]] * 200
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(
        labelled, max_windows=900, training=SHORT_TRAINING_CONFIG
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 40, (5, 12))
    labels = rng.integers(0, 3, 5)
    trained_network = train_network(
        windows,
        labels,
        3,
        TrainingConfig(filters_per_width=2, embedding_size=3, steps=2),
    )
    network = ByteNetwork(
        *(weights.astype(float) for weights in trained_network.parameters)
    )

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        direction = rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), abs=1e-4
        )


def test_scores_are_independent_of_batching(model):
    texts = pa.array(
        [
            generate_text(1 + 7 * seed, seed, language)
            for language in SYLLABLES
            for seed in range(60)
        ]
    )
    unbatched_scores = [
        model.predict(texts[i : i + 1])["score"][0] for i in range(len(texts))
    ]
    assert model.predict(texts)["score"].tolist() == unbatched_scores


def test_training_preserves_filter_widths(model):
    effective_widths = (model.network.filters != 0).sum(
        axis=0
    ) // SHORT_TRAINING_CONFIG.embedding_size
    assert sorted(set(effective_widths)) == list(SHORT_TRAINING_CONFIG.widths)


def test_classifies_unseen_texts_and_picks_dominant_language_of_mixed_text(model):
    assert model.languages == tuple(SYLLABLES)
    texts = [generate_text(12, "unseen", language) for language in SYLLABLES]
    predictions = model.predict(
        pa.array([*texts, f"{generate_text(3000, 1)} {generate_text(6000, 1, 'cc')}"])
    )
    assert predictions["lang_pred"].tolist() == [*SYLLABLES, "cc"]
    assert min(predictions["score"][:3]) > 0.9 > predictions["score"][3]


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.repartition(5), max_windows=900, training=SHORT_TRAINING_CONFIG
    )
    assert np.array_equal(retrained_model.network.filters, model.network.filters)


def test_handles_edge_case_rows(spark, model):
    predictions_df = identify_languages(create_edge_case_corpus(spark), model)
    rows = predictions_df.collect()
    assert [
        row[:2] for row in rows
    ] == EDGE_CASE_ROWS and "Exchange" not in get_physical_plan(predictions_df)
    assert [row.lang_pred for row in rows[:9] + rows[10:]] == ["und"] * 3 + [
        "aa"
    ] * 5 + ["und", "aa"]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1 for row in rows
    )
    assert (
        model.predict(pa.array(["12 €!", "ж"]))["lang_pred"].tolist().count("und") == 1
    )


def test_filtering_keeps_rows_unchanged_and_predicts_once(spark, model):
    docs = with_conflicting_columns(
        corpus(
            spark,
            {1: generate_text(30, 1), 2: generate_text(30, 1, "bb"), 3: None, 4: "123"},
        )
    )
    filtered_df = filter_by_language(docs, model, 0.5)
    assert (
        filtered_df.collect() == docs.collect()[:2]
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert [
        row.doc_id for row in filter_by_language(docs, model, 0.5, ["bb"]).collect()
    ] == [2]


def test_model_without_training_data_predicts_undetermined(spark, labelled, model):
    untrained_model = train_language_model(labelled.limit(0))
    assert identify_languages(corpus(spark, {1: "text"}), untrained_model).first()[
        2:
    ] == ("und", 0.0)
    assert filter_by_language(
        corpus(spark, {1: "text"}), untrained_model, 0.0
    ).isEmpty()
    assert identify_languages(corpus(spark, []), model).isEmpty()


def test_held_out_accuracy_on_documents_table(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir)
    assert predictions_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("lang_pred", "string"),
        ("score", "double"),
    ]
    rows = (
        predictions_df.join(read_table(spark, data_dir, "documents"), "doc_id")
        .filter("held_out")
        .dropna()
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
