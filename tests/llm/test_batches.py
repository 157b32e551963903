"""Tests that Arrow batches sent to Python are limited to a few megabytes, regardless of partition size."""

import pytest

from lakeway.llm.corpus import keyed_texts
from lakeway.llm.language import LanguageModel, identify_languages, filter_by_language
from lakeway.llm.tokenizing import in_stream_order

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ROWS = 600
TEXT_BYTES = 20_000
MOST_BYTES = 4 << 20


@pytest.fixture
def docs(spark):
    """Return a single partition of long texts in a fresh session that no operator has used yet."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session.range(ROWS, numPartitions=1).selectExpr(
        "id AS doc_id", f"rpad(id, {TEXT_BYTES}, ' ka') AS text"
    )


def get_batch_sizes(texts_df):
    def measure_batches(batches):
        for batch in batches:
            yield batch.from_pydict(
                {"size": [sum(map(len, batch["text"].to_pylist()))]}
            )

    return [
        row.size
        for row in texts_df.mapInArrow(measure_batches, "size bigint").collect()
    ]


@pytest.mark.parametrize("read", [keyed_texts, in_stream_order])
def test_reads_all_texts_within_batch_size_limit(docs, read):
    sizes = get_batch_sizes(read(docs))
    assert max(sizes) <= MOST_BYTES and sum(sizes) == ROWS * TEXT_BYTES


@pytest.mark.parametrize("keep", [False, True])
def test_language_prediction_respects_batch_size_limit(docs, keep):
    class BatchSizeCheckingModel(LanguageModel):
        def predict(self, texts):
            within_limit = texts.get_total_buffer_size() <= MOST_BYTES
            return {
                "lang_pred": ["aa"] * len(texts),
                "score": [float(within_limit)] * len(texts),
            }

    model = BatchSizeCheckingModel(("aa",), None)
    result_df = (
        filter_by_language(docs, model, 1.0)
        if keep
        else identify_languages(docs, model).filter("score = 1")
    )
    assert result_df.count() == ROWS


def test_preserves_session_limit_without_splitting_oversized_texts(docs):
    docs.sparkSession.conf.set(MAX_BATCH_BYTES_KEY, "1k")
    assert get_batch_sizes(keyed_texts(docs)) == [TEXT_BYTES] * ROWS
    assert docs.sparkSession.conf.get(MAX_BATCH_BYTES_KEY) == "1k"
