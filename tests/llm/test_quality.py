"""Test the quality rules against DuckDB and handwritten cases, and the quality classifier on held-out data."""

import base64
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from lakeway.llm import queries
from lakeway.llm.quality_classifier import (
    FeatureHasher,
    Ftrl,
    score_quality,
    train_quality_model,
)
from lakeway.llm.quality_rules import apply_quality_rules
from lakeway.sources.tables import read_table
from tests.helpers import assert_matches_sql, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    create_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
    generate_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_quality_metrics_match_reference_sql(spark, data_dir):
    verdicts_df = queries.rule_verdicts(spark, data_dir)
    assert "Exchange" not in get_physical_plan(verdicts_df)
    assert_matches_sql(
        verdicts_df.select(*METRIC_COLUMNS), queries.WORD_COUNTS_SQL, data_dir
    )
    assert verdicts_df.filter("kept AND base_failed").isEmpty()


def test_compression_thresholds_keep_high_quality_docs(spark, data_dir):
    high_quality_df = read_table(spark, data_dir, "labels").filter("quality = 1")
    assert (
        queries.rule_verdicts(spark, data_dir)
        .join(high_quality_df, "doc_id")
        .filter("NOT kept AND NOT base_failed")
        .isEmpty()
    )


def test_edge_case_metrics_match_reference_sql(spark, tmp_path):
    texts = [text for _, text in EDGE_CASE_ROWS[:-1]] + [
        "a b c d e a b c d e f",
        "x x x x x x",
        "a#\n\n \na#\n \na# \n<b>",
    ]
    with_conflicting_columns(corpus(spark, list(enumerate(texts)))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(
        queries.rule_verdicts(spark, tmp_path).select(*METRIC_COLUMNS),
        queries.WORD_COUNTS_SQL,
        tmp_path,
    )


def test_reports_each_rejection_reason(spark):
    # Synthetic test data: random bytes and generated log lines.
    noise = " ".join(
        base64.b85encode(random.Random(seed).randbytes(48)).decode()
        for seed in range(150)
    )
    log_text = " ".join(f"request served without errors {i}" for i in range(400))
    texts = {
        None: generate_text(3000, 1),
        "too_short": generate_text(9, 2),
        "repeated_words": generate_text(70, 3) + f" {generate_text(10, 4)}" * 2,
        "repetitive": log_text,
        "incompressible": noise,
        "repetitive chunks": f"{generate_text(3000, 5)} {log_text}",
        "incompressible chunks": f"{noise} {generate_text(2000, 6)}",
    }
    rows = (
        apply_quality_rules(corpus(spark, list(enumerate(texts.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.reason, row.kept) for row in rows] == [
        (name and name.split()[0], not name) for name in texts
    ]
    assert 0.2 < rows[-2].compression_ratio < rows[-1].compression_ratio < 0.63


def generate_fake_keys(alphabet, count):
    """Return `count` space-separated random strings that resemble keys, as synthetic test data."""
    rng = random.Random(count)
    return " ".join("".join(rng.choices(alphabet, k=9)) for _ in range(count))


def test_rejects_random_text_regardless_of_length_or_alphabet_size(spark):
    alphabets = (
        f"{string.ascii_letters}{string.digits}+/",
        "0123456789abcdef",
        string.ascii_lowercase,
    )
    texts = [
        generate_fake_keys(alphabet, count)
        for alphabet in alphabets
        for count in (20, 60, 300, 10_000)
    ]
    rows = apply_quality_rules(corpus(spark, list(enumerate(texts)))).collect()
    assert [row.reason for row in rows] == ["incompressible"] * len(texts)


def test_rejects_long_document_with_one_low_quality_span(spark):
    # Synthetic test data: generated log lines.
    log_text = " ".join(f"request served without errors {i}" for i in range(150))
    span_by_reason = {
        None: "",
        "incompressible": generate_fake_keys("0123456789abcdef", 420),
        "repetitive": log_text,
    }
    texts = [
        f"{generate_text(5000, 1)} {span} {generate_text(5000, 2)}"
        for span in span_by_reason.values()
    ]
    rows = apply_quality_rules(corpus(spark, list(enumerate(texts)))).collect()
    assert [row.reason for row in rows] == list(span_by_reason)


def test_rules_handle_edge_cases_and_empty_input(spark):
    rows = apply_quality_rules(create_edge_case_corpus(spark)).collect()
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS and all(
        row["a.b"] == row.score == "extra" for row in rows
    )
    assert [row.kept for row in rows] == [False] * 3 + [True] * 5 + [False, False, True]
    assert (rows[0].n_words, rows[0].compression_ratio, rows[0].reason) == (
        0,
        None,
        "too_short",
    )
    assert rows[-1].n_words == len(EDGE_CASE_ROWS[-1][1].split())
    assert apply_quality_rules(corpus(spark, [])).isEmpty()


def generate_labelled_examples(seeds):
    """Yield synthetic (text, label) pairs: prose labelled 1 and three kinds of deliberately corrupted text labelled 0."""
    for seed in seeds:
        yield generate_text(20 + seed % 200, seed), 1
        words = generate_words(40, -seed)
        yield [" ".join(words[:4] * 20), "!! ".join(words).upper(), "$$ ".join(words)][
            seed % 3
        ], 0


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_examples(range(150)),
        (None, 0),
        ("unlabelled", None),
        *[(generate_text(50, "copied"), 0)] * 300,
    ]
    return train_quality_model(
        spark.createDataFrame(rows, "text string, quality int"), shard_bytes=50_000
    )


def test_shard_averaged_model_generalises_despite_duplicate_examples(spark, model):
    scored_df = score_quality(
        spark.createDataFrame(
            list(generate_labelled_examples(range(500, 560))),
            "text string, quality int",
        ),
        model,
    )
    assert scored_df.filter(
        "predicted <> quality"
    ).isEmpty() and "Exchange" not in get_physical_plan(scored_df)


def test_end_of_long_text_affects_score(model):
    prefix = generate_text(2000, "start")
    clean_score, spam_score = model.probabilities(
        pa.array([prefix, f"{prefix} {'BUY!! NOW!! ' * 8000}"])
    )
    assert clean_score > 0.5 > spam_score


def test_scoring_handles_edge_cases_and_empty_input(spark, model):
    rows = score_quality(create_edge_case_corpus(spark), model).collect()
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS and all(
        row.kept == "extra" for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert rows[0].score == rows[1].score and rows[3].score == rows[4].score
    untrained_model = train_quality_model(
        with_conflicting_columns(corpus(spark, [])), label="doc_id"
    )
    assert {
        row[2:]
        for row in score_quality(
            corpus(spark, EDGE_CASE_ROWS[:4]), untrained_model
        ).collect()
    } == {(0.5, 1)}
    assert score_quality(corpus(spark, []), model).isEmpty()


def test_ftrl_update_matches_published_formula_and_applies_l1_threshold():
    optimiser = Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=0.2, epochs=1)
    weights = optimiser.fit([(np.array([0, 2]), np.array([2.0, 0.1]), 1.0)], 3)
    assert weights.tolist() == pytest.approx(
        [(1.0 - 0.1) / ((1.0 + 1.0) / 0.5 + 0.2), 0, 0]
    )


def test_feature_vector_is_independent_of_other_rows_in_batch():
    features, values, offsets = FeatureHasher().vectors(
        pa.array(["a b", "", "c d c d c"])
    )
    single_row = FeatureHasher().vectors(pa.array(["c d c d c"]))
    assert np.array_equal(features[offsets[2] :], single_row[0]) and np.array_equal(
        values[offsets[2] :], single_row[1]
    )


def test_held_out_accuracy_on_documents_table(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_rows = (
        scores_df.join(read_table(spark, data_dir, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if row.quality == label
                ]
            )
            > 0.85
        )
