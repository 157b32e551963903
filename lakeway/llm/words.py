"""Split batches of texts into words, and compute 64-bit hashes of words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakeway.llm.arrays import (
    sizes_to_offsets,
    flatten,
    concat_ranges,
    offsets_to_row_indices,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry lookup table that is true for the bytes in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


@dataclass(frozen=True)
class Words:
    """Word spans for a batch. Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split texts into maximal runs of bytes not in ``separators``. ``texts`` must not contain nulls."""
        data, text_offsets = flatten(texts)
        is_word_byte = (~byte_mask(separators)).take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        lane_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            lane_view[self.starts] & _LANE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)

        long_words = np.flatnonzero(sizes > 8)
        n_extra_lanes = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_lanes)
        lane_offsets = 8 * concat_ranges(1, n_extra_lanes)
        lanes = (
            lane_view[self.starts[word_idx] + lane_offsets]
            & _LANE_MASKS[np.minimum(sizes[word_idx] - lane_offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(lanes ^ mix64(lane_offsets)))
        return hashes


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, in order, and the per-text offsets into them.

    A text with fewer than ``n`` words yields no hash. With ``keep_short``, it yields one for all its words, if any.
    """
    word_counts = np.diff(offsets)
    ngram_counts = np.maximum(
        word_counts - n + 1, np.minimum(word_counts, 1) if keep_short else 0
    )
    # Separate texts with zeros, which also pad the n-gram of a short text.
    starts = offsets[:-1] + np.arange(len(word_counts)) * (n - 1)
    padded = np.zeros(len(hashes) + (len(word_counts) + 1) * (n - 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes
    ngram_hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for i in range(n):
        ngram_hashes = mix64(ngram_hashes + padded[i : i + len(ngram_hashes)])
    return ngram_hashes[concat_ranges(starts, ngram_counts)], sizes_to_offsets(
        ngram_counts
    )


def repeated_ngram_starts(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> np.ndarray:
    """Return the first word index of each n-gram repeated within its text, unordered and possibly with duplicates."""
    ngram_hashes, ngram_offsets = hash_ngrams(hashes, offsets, n)
    salted_hashes = ngram_hashes + mix64(offsets_to_row_indices(ngram_offsets))
    order = np.argsort(salted_hashes)
    equals_next = np.flatnonzero(np.diff(salted_hashes[order]) == 0)
    return concat_ranges(offsets[:-1], np.diff(ngram_offsets))[
        order[np.append(equals_next, equals_next + 1)]
    ]
