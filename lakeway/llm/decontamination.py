"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Overlapping document windows and item passages are projected into a shared latent space. A window with high cosine
similarity to a passage is a candidate. Candidates are verified at the word level, using the longest common
subsequence with the item and the presence of its answer. The corpus is read once and never shuffled.

The benchmark is processed in size-limited blocks, each against the whole corpus. Items that are too short for
retrieval are matched exactly, which takes one extra pass for each block that contains any.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeway.llm.arrays import to_binary_array, split_batches, flatten
from lakeway.llm.benchmark_items import OverlapMetrics, ItemIndex, ShortItemIndex
from lakeway.llm.corpus import (
    ROW_KEY,
    annotate,
    join_annotations,
    keyed_texts,
    text_or_empty,
    exclude_rows,
)
from lakeway.llm.latent import (
    CHUNK_BYTES,
    TERM_TYPE,
    LatentSpace,
    fit_latent_space,
    term_counts,
)
from lakeway.workspace import write_scratch

BLOCK_BYTES = 4 << 20

# Windows span three strides and advance by one, so any passage is fully contained in at least one window.
_STRIDE_WORDS = 8
_WINDOW_STRIDES = 3
_WINDOW_WORDS = _STRIDE_WORDS * _WINDOW_STRIDES
_PASSAGE_WORDS = _WINDOW_WORDS - _STRIDE_WORDS
_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for retrieving candidate windows and confirming them as leaks.

    A candidate must reach ``min_cosine`` similarity to a passage in a ``rank``-dimensional space and cover at least
    ``min_coverage`` of it. Items with fewer than ``min_item_words`` words must match exactly, because unrelated text
    can resemble them by chance.
    """

    rank: int = 128
    min_cosine: float = 0.4
    min_coverage: float = 0.4
    min_item_words: int = 5
    min_lcs_share: float = 0.5
    min_run_words: int = 10
    min_word_share: float = 0.8
    min_word_share_with_answer: float = 0.5

    def is_leak(self, metrics: OverlapMetrics) -> bool:
        """Return whether the LCS share, longest run or unordered word share meets its threshold.

        The lower ``min_word_share_with_answer`` threshold applies when the answer is also present.
        """
        threshold = (
            self.min_word_share_with_answer
            if metrics.has_answer
            else self.min_word_share
        )
        is_ordered_match = (
            metrics.lcs_share >= self.min_lcs_share
            or metrics.longest_run >= self.min_run_words
        )
        return is_ordered_match or metrics.word_share >= threshold


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    config: ContaminationConfig = ContaminationConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per (``docs`` row, leaked item) pair, with the metrics of the best match.

    ``benchmark`` must contain ``item_id``, ``text`` and, if given, the column named by ``answer_col``. The result has
    the row key (``doc_id``, ``text_hash``), ``item_id``, ``cosine`` and the fields of ``OverlapMetrics``. Exact matches
    from ``ShortItemIndex`` have a cosine of 1.
    """
    answers = text_or_empty(answer_col) if answer_col else lit("")
    items = write_scratch(
        benchmark.select(
            "item_id", text_or_empty().alias("text"), answers.alias("answer")
        ).distinct()
    )
    schema = StructType.fromDDL(
        f"""doc_id bigint, text_hash bigint, item_id {dict(items.frame.dtypes)["item_id"]}, cosine double,
        word_share double, lcs_share double, longest_run int, has_answer boolean"""
    )
    leak_dfs = [docs.sparkSession.createDataFrame([], schema).limit(0)]
    n_blocks = math.ceil(items.size_bytes / block_bytes)
    for block_id in range(n_blocks):
        rows = items.frame.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        sorted_rows = rows.sort_by([(name, "ascending") for name in rows.column_names])
        item_index = ItemIndex.of(sorted_rows, _PASSAGE_WORDS, config.min_item_words)
        if item_index.ids:
            leak_dfs.append(
                _search_block(keyed_texts(docs), item_index, config, schema)
            )
        short_item_index = ShortItemIndex.of(sorted_rows, config.min_item_words)
        if short_item_index.phrases:
            leak_dfs.append(
                _search_short_items(keyed_texts(docs), short_item_index, schema)
            )
    items.release()
    return reduce(DataFrame.unionByName, leak_dfs)


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted ``item_ids`` of leaked items, and the maximum ``lcs_share`` to each row.

    Null and empty texts are clean, as is every text if the benchmark is empty. Null and duplicate items have no effect.
    Long texts and items are not truncated. Duplicate rows get the same results regardless of ID. Existing columns with
    these names are replaced and all others are preserved. An empty input returns an empty result.
    """
    leaks = find_leaks(docs, benchmark, answer_col, config).groupBy(*ROW_KEY)
    summary_df = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("lcs_share").alias("lcs_share"),
    )
    joined_df, struct_col = join_annotations(docs, write_scratch(summary_df), "left")
    contamination = struct(
        col(struct_col).isNotNull().alias("contaminated"),
        coalesce(f"{struct_col}.item_ids", array()).alias("item_ids"),
        coalesce(f"{struct_col}.lcs_share", lit(0.0)).alias("lcs_share"),
    )
    return annotate(joined_df, contamination).drop(struct_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` that ``mark_contaminated`` would flag, leaving the rest unchanged."""
    return exclude_rows(
        docs,
        write_scratch(find_leaks(docs, benchmark, answer_col, config).select(*ROW_KEY)),
    )


def _search_short_items(
    texts: DataFrame, items: ShortItemIndex, schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            leaks = [
                {name: chunk[name][row].as_py() for name in ROW_KEY}
                | {"item_id": item_id, "cosine": 1.0, **metrics._asdict()}
                for (row, item_id), metrics in items.copies(chunk["text"]).items()
            ]
            if leaks:
                yield pa.RecordBatch.from_pylist(leaks, arrow_schema)

    return texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        search_partition, schema
    )


def _search_block(
    texts: DataFrame, items: ItemIndex, config: ContaminationConfig, schema: StructType
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            yield chunk.select(ROW_KEY).append_column(
                "terms", to_binary_array(*items.number(chunk["text"]))
            )

    sanitized_df = texts.withColumn("text", make_valid_utf8("text"))
    corpus = write_scratch(
        sanitized_df.mapInArrow(
            encode_partition, "doc_id bigint, text_hash bigint, terms binary"
        )
    )
    n_terms = len(items.vocabulary) + 1
    space = fit_latent_space(
        corpus.frame, items.passage_counts(), n_terms, _PASSAGE_WORDS, config.rank
    )
    searcher = _BlockSearcher(items, space, config)
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "terms", CHUNK_BYTES):
            leaks = [
                {name: chunk[name][row].as_py() for name in ROW_KEY} | leak
                for row, leak in searcher.leaks(*flatten(chunk["terms"], TERM_TYPE))
            ]
            if leaks:
                yield pa.RecordBatch.from_pylist(leaks, arrow_schema)

    leaks = write_scratch(corpus.frame.mapInArrow(search_partition, schema))
    corpus.release()
    return leaks.frame


class _BlockSearcher:
    """Searches texts for one block of benchmark items."""

    def __init__(
        self, items: ItemIndex, space: LatentSpace, config: ContaminationConfig
    ):
        self._items = items
        self._space = space
        self._rules = config
        passage_vectors = space.project(items.passage_counts())
        norms = np.maximum(np.linalg.norm(passage_vectors, axis=1), np.float32(1e-12))
        self._directions = np.ascontiguousarray(passage_vectors.T / norms)
        self._least_reach = config.min_coverage * norms

    def leaks(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, dict]]:
        """Yield the text index of each leak, with a dict of its item ID, cosine similarity and overlap metrics."""
        best_matches: dict[tuple[int, int], tuple[float, OverlapMetrics, float]] = {}
        for row, passage, start, cosine in self._candidates(terms, offsets):
            key = (row, self._items.owners[passage])
            text = terms[offsets[row] : offsets[row + 1]]
            if key in best_matches and best_matches[key][0] == 1:
                continue
            metrics = self._items.evidence(
                passage, text, start, start + _WINDOW_WORDS, self._space.idf
            )
            if self._rules.is_leak(metrics):
                match = metrics.lcs_share, metrics, cosine
                best_matches[key] = max(best_matches.get(key, match), match)
        for (row, item), (_, metrics, cosine) in best_matches.items():
            yield row, {
                "item_id": self._items.ids[item],
                "cosine": round(cosine, 4),
                **metrics._asdict(),
            }

    def _candidates(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, passage index, start offset, cosine) for windows with enough similarity and coverage."""
        counts, stride_offsets = term_counts(
            terms, offsets, _STRIDE_WORDS, gap=_WINDOW_STRIDES - 1
        )
        for window, passage, cosine in self._close_windows(self._space.project(counts)):
            row = np.searchsorted(stride_offsets, window, "right") - 1
            # A window that begins in the gap before a text contains the start of that text.
            row += window >= stride_offsets[row + 1] - (_WINDOW_STRIDES - 1)
            start = np.maximum(window - stride_offsets[row], 0) * _STRIDE_WORDS
            window_terms = terms.take(
                (offsets[row] + start)[:, None] + np.arange(_WINDOW_WORDS), mode="clip"
            )
            is_covered = (
                self._items.passage_shares(passage, window_terms, self._space.idf)
                >= self._rules.min_coverage
            )
            yield from zip(
                *(
                    values[is_covered].tolist()
                    for values in (row, passage, start, cosine)
                )
            )

    def _close_windows(
        self, strides: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of similar window-passage pairs as (first stride indices, passage indices, cosines)."""
        batch_size = max(_SCORES_PER_BATCH // len(self._least_reach), 64)
        for start in range(0, len(strides) - _WINDOW_STRIDES + 1, batch_size):
            count = min(batch_size, len(strides) - _WINDOW_STRIDES + 1 - start)
            windows = sum(
                strides[start + shift : start + shift + count]
                for shift in range(_WINDOW_STRIDES)
            )
            projections = windows @ self._directions
            window, passage = np.divmod(
                np.flatnonzero(projections >= self._least_reach), projections.shape[1]
            )
            cosine = (
                projections[window, passage]
                / np.sqrt(np.einsum("ij,ij->i", windows, windows))[window]
            )
            is_similar = cosine >= self._rules.min_cosine
            yield window[is_similar] + start, passage[is_similar], cosine[is_similar]
