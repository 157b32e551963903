"""Latent semantic analysis of passages using a distributed randomised SVD of their TF-IDF matrix.

Texts are sequences of term ids, where 0 marks an out-of-vocabulary word. The matrix ``A`` has one row per passage
and is never materialised. Each task computes ``A.T @ (A @ probes)`` for its own rows, and the products are summed.
This single pass yields a sketch from which the leading right singular vectors are recovered (Halko et al., 2011;
Tropp et al., 2017). Only arrays whose size depends on the vocabulary and the rank are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeway.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    split_batches,
    unique_counts,
    flatten,
    concat_ranges,
    run_starts,
)

TERM_TYPE = np.dtype("<u4")
# If the vocabulary is larger than this, multiple terms map to the same matrix column.
MAX_COLUMNS = 1 << 15
CHUNK_BYTES = 1 << 17

_OVERSAMPLING = 8
_CELLS_PER_BATCH = 1 << 11
_SUM_BLOCK_SIZE = 1 << 12


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``height`` rows, stored in coordinate (COO) format and sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self.height, dense.shape[1]), dense.dtype)
        row_starts = run_starts(self.rows)
        row_nnz = np.diff(row_starts, append=len(self.rows))
        # Group rows with the same number of non-zeros into a batched dense multiplication.
        for nnz in np.unique(row_nnz):
            starts = row_starts[row_nnz == nnz]
            for batch_starts in np.array_split(
                starts, min(len(starts), -(-len(starts) * nnz // _CELLS_PER_BATCH))
            ):
                indices = batch_starts[:, None] + np.arange(nnz)
                batch_product = self.values[indices][:, None] @ dense.take(
                    self.columns[indices], axis=0
                )
                product[self.rows[batch_starts]] = batch_product[:, 0]
        return product

    def transposed(self, n_columns: int) -> SparseMatrix:
        """Return the transpose of this matrix, given that it has ``n_columns`` columns."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        return SparseMatrix(
            self.columns[order], self.rows[order], self.values[order], n_columns
        )

    def normalised(self) -> SparseMatrix:
        """Return the matrix with L2-normalised rows."""
        norms = np.sqrt(np.bincount(self.rows, self.values**2), dtype=np.float32)
        return SparseMatrix(
            self.rows, self.columns, self.values / norms[self.rows], self.height
        )


def term_counts(
    terms: np.ndarray, offsets: np.ndarray, passage_words: int, gap: int = 0
) -> tuple[SparseMatrix, np.ndarray]:
    """Return the term counts for each passage of ``passage_words`` words, and the row offsets of each text.

    Every text is followed by ``gap`` empty rows.
    """
    text_lengths = np.diff(offsets)
    row_offsets = sizes_to_offsets(-(-text_lengths // passage_words) + gap)
    rows = (
        concat_ranges(row_offsets[:-1] * passage_words, text_lengths) // passage_words
    )
    keys, counts = unique_counts((rows << 32 | terms)[terms > 0])
    return (
        SparseMatrix(
            keys >> 32, keys & 0xFFFFFFFF, counts.astype(np.float32), row_offsets[-1]
        ),
        row_offsets,
    )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted space with per-term ``idf`` weights and the right singular vectors as the columns of ``basis``."""

    idf: np.ndarray
    basis: np.ndarray

    def project(self, counts: SparseMatrix) -> np.ndarray:
        """Project each row of term counts into the latent space."""
        return _tf_idf(counts, self.idf) @ self.basis


def _tf_idf(counts: SparseMatrix, idf: np.ndarray) -> SparseMatrix:
    return SparseMatrix(
        counts.rows,
        counts.columns % MAX_COLUMNS,
        counts.values * idf[counts.columns],
        counts.height,
    )


def fit_latent_space(
    corpus: DataFrame,
    queries: SparseMatrix,
    n_terms: int,
    passage_words: int,
    rank: int,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space to all passages in the ``terms`` column of ``corpus`` and in ``queries``.

    The corpus and the queries get equal total weight. Otherwise the much larger corpus would dominate the space.
    """

    def count_doc_freqs(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        counts, _ = term_counts(terms, offsets, passage_words)
        doc_freqs = np.bincount(counts.columns, minlength=n_terms)
        doc_freqs[0] = counts.height
        return doc_freqs

    doc_freqs = sum_over_texts(corpus, count_doc_freqs, (n_terms,))
    n_passages = max(doc_freqs[0], 1)
    doc_freqs += np.bincount(queries.columns, minlength=n_terms)
    idf = np.log1p((n_passages + queries.height) / np.maximum(doc_freqs, 1)).astype(
        np.float32
    )

    n_columns = min(n_terms, MAX_COLUMNS)
    gaussian = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns)), np.float32
    )
    probes = np.ascontiguousarray(np.linalg.qr(gaussian)[0])

    def gram_product(counts: SparseMatrix) -> np.ndarray:
        matrix = _tf_idf(counts, idf).normalised()
        return matrix.transposed(n_columns) @ (matrix @ probes)

    sketch = sum_over_texts(
        corpus,
        lambda *chunk: gram_product(term_counts(*chunk, passage_words)[0]),
        probes.shape,
    )
    sketch = sketch / n_passages + gram_product(queries) / max(queries.height, 1)
    return LatentSpace(idf, singular_vectors(sketch, probes, rank))


def singular_vectors(sketch: np.ndarray, probes: np.ndarray, rank: int) -> np.ndarray:
    """Return up to ``rank`` leading right singular vectors of ``A``, given ``sketch = A.T @ A @ probes``."""
    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ sketch)
    is_significant = eigenvalues > 1e-7 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.ascontiguousarray(
        np.linalg.svd(factor, full_matrices=False)[0][:, :rank], np.float32
    )


def sum_over_texts(
    corpus: DataFrame,
    map_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``map_fn(terms, offsets)`` over all chunks of ``corpus``.

    Each task sums its own chunks, and the partial sums are merged block by block in a shuffle.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for chunk in split_batches(batches, "terms", 8 * CHUNK_BYTES):
            total += map_fn(*flatten(chunk["terms"], TERM_TYPE))
        starts = np.arange(0, total.size, _SUM_BLOCK_SIZE)
        if total.any():
            yield pa.record_batch(
                {
                    "start": starts,
                    "block": to_binary_array(
                        total.ravel(), np.append(starts, total.size)
                    ),
                }
            )

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            flatten(batch["block"], np.float64)[0]
            .reshape(batch.num_rows, -1)
            .sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"start": [key[0].as_py()], "block": [total.tobytes()]})

    schema = "start bigint, block binary"
    summed = (
        corpus.select("terms")
        .mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(merge_sums, schema)
    )
    blocks = [np.frombuffer(block) for _, block in sorted(summed.collect())]
    return np.concatenate(blocks).reshape(shape) if blocks else np.zeros(shape)
