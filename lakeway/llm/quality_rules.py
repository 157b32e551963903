"""Rule-based quality filtering using word counts and compression ratio bands.

The compression ratio of prose depends mostly on its length. Text far below the expected band is repetitive, and text
above it is random, such as keys or encoded files. Fixed-size chunks are also checked, to catch low-quality sections
in a long document whose overall ratio is acceptable.

Random text that is short or has a small alphabet, such as hex, compresses as well as prose. It is detected by its
uniform character distribution, which no natural language has.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lakeway.llm.arrays import (
    sizes_to_offsets,
    flatten,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
)
from lakeway.llm.corpus import annotate, map_text_batches
from lakeway.llm.words import WHITE_SPACE, Words, byte_mask, repeated_ngram_starts

# Accepted ratios of compressed to raw size for prose, as (text size in bytes, min ratio, max ratio).
COMPRESSION_BANDS = (
    (64, 0.55, 1.50),
    (256, 0.38, 1.00),
    (1_024, 0.28, 0.74),
    (4_096, 0.22, 0.68),
    (16_384, 0.18, 0.64),
    (65_536, 0.15, 0.62),
)
_SYMBOLS = byte_mask(b"#*$%&|<>")
# A text's alphabet is the union of the ranges that contain at least one of its bytes.
_ALPHABET_RANGES = np.array(
    [
        byte_mask(bytes(range(first, last + 1)))
        for first, last in (b"09", b"af", b"gz", b"AF", b"GZ", b"\x80\xff")
    ]
)
_RANGE_SIZES = _ALPHABET_RANGES.sum(axis=1)
_IN_ALPHABET = _ALPHABET_RANGES.any(axis=0)
_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, reason string, compression_ratio double,
    n_chunks bigint, n_repetitive_chunks bigint, n_incompressible_chunks bigint
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document. ``bands`` are only valid for the given ``compression_level``.

    ``min_coincidence`` is the minimum index of coincidence, which is 1 for random text and about 1.7 or more for prose.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    compression_level: int = 3
    bands: tuple[tuple[int, float, float], ...] = COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_bad_chunk_share: float = 0.0
    min_coincidence: float = 1.4

    def band(self, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max ratio for ``size`` bytes. Text shorter than the first band has no limits."""
        sizes, min_ratios, max_ratios = np.array(self.bands).T
        log_size = np.log(np.maximum(size, 1))
        log_sizes = np.log(sizes)
        return np.interp(log_size, log_sizes, min_ratios, left=0), np.interp(
            log_size, log_sizes, max_ratios, left=np.inf
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a filter result for each document's full ``text``, without a shuffle.

    * ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    * ``n_symbols`` and ``n_dup_lines``: the number of symbols, and of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by an n-gram of ``repeat_window`` words that occurs more than once in the text.
    * ``base_failed``: whether there are too few words or too many repeated words.
    * ``compression_ratio``, ``n_chunks``, and counts of chunks below their band and of chunks above it or random.
    * ``kept`` and the first rejection ``reason``: too_short, repeated_words, repetitive or incompressible.

    Null text is treated as empty: zero counts, a null ratio, and too short. Rows are evaluated independently regardless
    of length or id, so duplicates get identical results. Columns with these names are replaced and others are kept.
    """
    return annotate(
        docs, map_text_batches(partial(_evaluate_rules, rules), _RESULT_SCHEMA)
    )


def _evaluate_rules(rules: QualityRules, texts: pa.Array) -> dict:
    data, offsets = flatten(texts)
    raw_texts = [data[start:end].tobytes() for start, end in pairwise(offsets)]
    words = Words.of(texts)
    n_repeat_words = _count_repeated_words(words, rules.repeat_window)
    compression_metrics, is_repetitive, is_incompressible = (
        _compute_compression_metrics(rules, raw_texts)
    )
    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": is_repetitive,
        "incompressible": is_incompressible,
    }
    reason = np.select(list(failures.values()), list(failures), "")

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    continuation_bytes = count_per_text(data & 0xC0 == 0x80)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": count_per_text(_SYMBOLS.take(data)),
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reason == "",
        "reason": pa.array(reason, mask=reason == ""),
        **compression_metrics,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    ngram_starts = repeated_ngram_starts(words.hashes(), words.bounds, ngram_size)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[ngram_starts[:, None] + np.arange(ngram_size)] = True
    return row_sums(is_repeated, words.bounds)


def _is_random(text: bytes, min_coincidence: float) -> bool:
    """Return whether the index of coincidence of the letters and digits is significantly below the threshold.

    The index is the probability that two of them match, relative to two uniform draws from the text's alphabet.
    """
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) * _IN_ALPHABET
    total = int(counts.sum())
    alphabet_size = int(_RANGE_SIZES @ (_ALPHABET_RANGES @ counts > 0))
    if total < 2:
        return False
    n_pairs = total * (total - 1)
    ioc = alphabet_size * (int(counts @ counts) - total) / n_pairs
    std_error = (2 * (alphabet_size - 1) / n_pairs) ** 0.5
    # Clamp to 1: a lower index is sampling noise, not stronger evidence of randomness.
    return max(ioc, 1) + 3 * std_error < min_coincidence


def _compute_compression_metrics(
    rules: QualityRules, texts: list[bytes]
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return each text's compression metrics, plus masks of the repetitive and the incompressible texts."""
    compress = zstandard.ZstdCompressor(rules.compression_level).compress
    step = rules.chunk_bytes
    sizes = np.array([len(text) for text in texts])
    ratio = np.array([len(compress(text)) for text in texts]) / np.maximum(sizes, 1)

    # The last chunk overlaps the previous one, so that every chunk is full and every byte is covered.
    n_chunks = np.where(sizes >= step, -(-sizes // step), 0)
    chunk_rows = offsets_to_row_indices(sizes_to_offsets(n_chunks))
    starts = np.minimum(concat_ranges(0, n_chunks) * step, sizes[chunk_rows] - step)
    chunk_ratio = (
        np.array(
            [
                len(compress(texts[row][pos : pos + step]))
                for row, pos in zip(chunk_rows, starts)
            ]
        )
        / step
    )
    (low, high), (chunk_low, chunk_high) = rules.band(sizes), rules.band(step)
    n_below = row_sums(chunk_ratio < chunk_low, sizes_to_offsets(n_chunks))
    is_random = partial(_is_random, min_coincidence=rules.min_coincidence)
    random_chunks = np.array(
        [
            is_random(texts[row][pos : pos + step])
            for row, pos in zip(chunk_rows, starts)
        ],
        bool,
    )
    n_above = row_sums(
        (chunk_ratio > chunk_high) | random_chunks & (chunk_ratio >= chunk_low),
        sizes_to_offsets(n_chunks),
    )
    is_noise = (ratio > high) | np.array([is_random(text) for text in texts], bool)

    chunks_failed = n_below + n_above > rules.max_bad_chunk_share * n_chunks
    metrics = {
        "compression_ratio": pa.array(ratio, mask=sizes == 0),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_below,
        "n_incompressible_chunks": n_above,
    }
    return (
        metrics,
        (ratio < low) | chunks_failed & (n_below >= n_above),
        is_noise | chunks_failed & (n_above > n_below),
    )
