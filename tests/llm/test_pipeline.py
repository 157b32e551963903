"""Tests for each corpus pipeline stage, using a corpus seeded with known bad documents."""

from collections import Counter

import pytest

import corpus_pipeline
from lakeway.workspace import write_scratch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_edge_case_corpus,
    generate_text,
    replace_random_words,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text(30, "question")
FOOTER = generate_text(60, "footer")
CLEAN_DOCS = {
    number: (generate_text(150, number, language), language)
    for number, language in enumerate(list(SYLLABLES) * 12)
}
DIRTY_DOCS = {
    100: (None, "aa"),
    101: ("12345 67890 !!!", "aa"),
    102: (CLEAN_DOCS[0][0], "aa"),
    103: (f"{generate_text(40, 103)}\n{FOOTER}", "aa"),
    104: (f"{FOOTER}.\n{generate_text(40, 104)}", None),
    105: (replace_random_words(CLEAN_DOCS[3][0], 2, 1), "aa"),
    106: (f"{generate_text(40, 106)} {QUESTION} {generate_text(40, 107)}", "aa"),
}
DROPPED_IDS_BY_STAGE = {
    "language_id": {100, 101},
    "line_dedup": {102},
    "near_duplicates": {105},
    "decontamination": {106},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, lang, None, text and len(text))
        for doc_id, (text, lang) in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame([(0, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_drops_expected_docs_per_stage_and_packs_the_rest(
    spark, folder, monkeypatch
):
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(session, docs_df, data_dir):
            stage_inputs.append({row.doc_id: row for row in docs_df.collect()})
            assert docs_df.dtypes == spark.createDataFrame([], DOCUMENT_SCHEMA).dtypes
            return stage(session, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(spark, folder).collect()
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    assert {
        name: set(before) - set(after)
        for name, before, after in zip(stage_names, stage_inputs, stage_inputs[1:])
    } == DROPPED_IDS_BY_STAGE
    final_docs = stage_inputs[-1]
    assert (final_docs[104].text, final_docs[104].n_chars) == (
        generate_text(40, 104),
        len(generate_text(40, 104)),
    )
    assert all(
        row == stage_inputs[0][doc_id]
        for doc_id, row in final_docs.items()
        if doc_id != 104
    )
    assert {piece.doc_id for piece in pieces} == set(final_docs)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    docs_df = create_edge_case_corpus(spark).selectExpr(
        "*", "if(doc_id = 4, NULL, 'aa') AS lang", "bigint(NULL) AS n_chars"
    )
    result_df = write_scratch(stage(spark, docs_df, folder)).frame
    if name == "packing":
        assert Counter(
            row.doc_id for row in result_df.filter("start = 0").collect()
        ) == Counter(row[0] for row in EDGE_CASE_ROWS)
    else:
        expected = [
            row
            for row in docs_df.collect()
            if name != "language_id" or (row.text or "").strip()
        ]
        if name == "near_duplicates":
            expected = set(expected)
        assert result_df.columns == docs_df.columns and Counter(
            result_df.collect()
        ) == Counter(expected)
    assert stage(spark, docs_df.limit(0), folder).isEmpty()


def test_language_filter_without_labels_drops_only_texts_without_letters(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
        "doc_id", "text", "string(NULL) AS lang"
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, folder)
    assert {row.doc_id for row in filtered_df.collect()} == {
        *CLEAN_DOCS,
        *DIRTY_DOCS,
    } - DROPPED_IDS_BY_STAGE["language_id"]
