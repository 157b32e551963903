"""Tests for joining annotations back to a corpus when they are too large to broadcast."""

from collections import Counter

import pytest

from lakeway import workspace
from lakeway.llm.corpus import join_annotations, keyed_texts, exclude_rows
from lakeway.sources.catalog import create_isolated_session
from lakeway.workspace import write_scratch
from tests.llm.corpora import EDGE_CASE_ROWS, create_edge_case_corpus


@pytest.fixture
def docs(spark, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", -1)
    session = create_isolated_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return write_scratch(create_edge_case_corpus(session)).frame


def test_exclude_rows_matches_on_id_and_text(docs):
    rejected = write_scratch(
        keyed_texts(docs).filter("text = '' OR doc_id = 4").drop("text")
    )
    filtered_df = exclude_rows(docs, rejected)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        row for row in EDGE_CASE_ROWS if row[1] and row[0] != 4
    )


def test_unused_text_column_is_pruned_before_shuffle(docs):
    joined_df, annotation_col = join_annotations(
        docs, write_scratch(keyed_texts(docs).drop("text")), "left"
    )
    plan = joined_df.select("doc_id", annotation_col)._jdf.queryExecution().sparkPlan()
    while plan.nodeName() != "SortMergeJoin":
        plan = plan.child()
    assert "text" not in list(plan.left().schema().fieldNames())
