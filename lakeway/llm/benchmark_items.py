"""Indexes for a block of benchmark items, and exact overlap checks between a text span and an item."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeway.llm.arrays import (
    sizes_to_offsets,
    unique_counts,
    concat_ranges,
    offsets_to_row_indices,
)
from lakeway.llm.latent import TERM_TYPE, SparseMatrix, term_counts
from lakeway.llm.words import WHITE_SPACE, Words, hash_ngrams

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# No-break space, guillemets, inverted marks, the General Punctuation block, and the ideographic space, comma and stop.
_OTHER_SEPARATORS = r"[\xA0«»¡¿\x{2000}-\x{206F}\x{3000}-\x{3002}]"
# If an item has no answer, this many of its trailing words are used as the answer.
_SUFFIX_WORDS = 4
# Maximum number of context words from the item to include on each side when verifying a passage.
_CONTEXT_WORDS = 64
# Matches one character of a script that is written without spaces.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
)
# Maximum number of leading words used as the lookup key for a short item.
_PREFIX_WORDS = 4
# Maximum number of words, such as "the answer is", allowed between a short item and its answer.
_LINKING_WORDS = 8


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        _SEPARATORS,
    )


def _tokenize_fine_grained(texts: pa.Array) -> Words:
    """Like ``_tokenize``, but split on all punctuation and treat each character of an unspaced script as a word."""
    return _tokenize(
        pc.replace_substring_regex(
            pc.replace_substring_regex(texts, r"\p{P}", " "),
            _UNSPACED_SCRIPT_PATTERN,
            r" \1 ",
        )
    )


class OverlapMetrics(NamedTuple):
    """Overlap between an item and a text span. Shares are IDF-weighted so that common words contribute little."""

    word_share: float
    lcs_share: float
    longest_run: int
    has_answer: bool


@dataclass(frozen=True)
class ItemIndex:
    """Items and their answers as flat arrays of term IDs (1-based indices into the ``vocabulary`` of word hashes).

    Each item is split into passages that overlap by at least half, so any quotation from it covers a large part of
    one passage. ``passages`` holds each passage's start and end offsets in ``terms``, and ``owners`` its item index.
    """

    ids: list
    vocabulary: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    answer_terms: np.ndarray
    answer_bounds: np.ndarray
    passages: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, passage_words: int, min_words: int) -> ItemIndex:
        """Index the (``item_id``, ``text``, ``answer``) rows whose text has at least ``min_words`` words."""
        table = table.filter(
            _tokenize(table["text"].combine_chunks()).counts >= min_words
        )
        texts, answers = (
            _tokenize(table[name].combine_chunks()) for name in ("text", "answer")
        )
        vocabulary, vocab_indices = np.unique(
            np.append(texts.hashes(), answers.hashes()), return_inverse=True
        )
        terms, answer_terms = np.split(
            (vocab_indices + 1).astype(TERM_TYPE), [texts.bounds[-1]]
        )

        sizes = np.minimum(texts.counts, passage_words)
        excess = texts.counts - sizes
        n_strides = -(-excess // (passage_words // 2))
        item_idx = offsets_to_row_indices(sizes_to_offsets(n_strides + 1))
        starts = (
            texts.bounds[item_idx]
            + concat_ranges(0, n_strides + 1)
            * excess[item_idx]
            // np.maximum(n_strides, 1)[item_idx]
        )
        ids = table["item_id"].to_pylist()
        passages = np.stack([starts, starts + sizes[item_idx]], axis=1)
        return cls(
            ids,
            vocabulary,
            terms,
            texts.bounds,
            answer_terms,
            answers.bounds,
            passages,
            item_idx,
        )

    def passage_counts(self) -> SparseMatrix:
        """Return the term counts of each passage."""
        starts, ends = self.passages.T
        sizes = ends - starts
        return term_counts(
            self.terms[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes),
            int(sizes.max()),
        )[0]

    def number(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as term IDs and offsets, ignoring case and punctuation. Out-of-vocabulary words map to 0."""
        words = _tokenize(texts)
        hashes = words.hashes()
        indices = np.minimum(
            np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1
        )
        return (
            np.where(self.vocabulary[indices] == hashes, indices + 1, 0).astype(
                TERM_TYPE
            ),
            words.bounds,
        )

    def passage_shares(
        self, passages: np.ndarray, windows: np.ndarray, idf: np.ndarray
    ) -> np.ndarray:
        """Return the IDF-weighted fraction of each passage's terms found in the corresponding row of ``windows``."""
        starts, ends = self.passages[passages].T
        indices = starts[:, None] + np.arange((ends - starts).max(initial=0))
        terms = self.terms.take(indices, mode="clip")
        weights = idf[terms] * (indices < ends[:, None])
        return (weights * (terms[:, :, None] == windows[:, None, :]).any(axis=2)).sum(
            axis=1
        ) / weights.sum(axis=1)

    def evidence(
        self, passage: int, text: np.ndarray, start: int, end: int, idf: np.ndarray
    ) -> OverlapMetrics:
        """Compute the overlap between a passage's item and the words around its match at ``text[start:end]``."""
        item, (passage_start, passage_end) = (
            self.owners[passage],
            self.passages[passage],
        )
        before, after = np.minimum(
            [passage_start - self.bounds[item], self.bounds[item + 1] - passage_end],
            _CONTEXT_WORDS,
        )
        excerpt = self.terms[passage_start - before : passage_end + after]
        answer = self.answer_terms[
            self.answer_bounds[item] : self.answer_bounds[item + 1]
        ]
        if not len(answer):
            answer = self.terms[self.bounds[item] : self.bounds[item + 1]][
                -_SUFFIX_WORDS:
            ]

        # A paraphrase may move the rest of the item to either side of the match.
        margin = before + after
        context = text[max(start - margin, 0) : end + margin + len(answer)]
        match_matrix = excerpt[:, None] == context
        weights = idf[excerpt] / idf[excerpt].sum(dtype=np.float64)
        return OverlapMetrics(
            round(float(weights @ match_matrix.any(axis=1)), 6),
            round(weighted_lcs(match_matrix, weights), 6),
            longest_common_substring_length(match_matrix),
            _contains_phrase(context, answer),
        )


@dataclass(frozen=True)
class ShortItemIndex:
    """An exact-match index for items that are too short for ``ItemIndex``.

    If an item reaches ``min_words`` when characters of unspaced scripts count as words, any occurrence is a leak.
    A shorter item must be followed by its answer, if it has one. A single word with no answer must be on its own line.

    ``phrases`` maps a sequence of word hashes to the IDs and answers of the matching items. ``lengths`` maps a prefix
    length, then a prefix hash, to the lengths of the items with that prefix.
    """

    phrases: dict[bytes, list[tuple[object, np.ndarray]]]
    lengths: dict[int, dict[int, set[int]]]
    min_words: int

    @classmethod
    def of(cls, table: pa.Table, min_words: int) -> ShortItemIndex:
        """Index the (``item_id``, ``text``, ``answer``) rows whose text has between 1 and ``min_words - 1`` words."""
        table = table.filter(
            _tokenize(table["text"].combine_chunks()).counts < min_words
        )
        texts, answers = (
            _tokenize_fine_grained(table[name].combine_chunks())
            for name in ("text", "answer")
        )
        hashes = (
            np.split(words.hashes(), words.bounds[1:-1]) for words in (texts, answers)
        )
        phrases, lengths = {}, {}
        for item_id, text, answer in zip(table["item_id"].to_pylist(), *hashes):
            if prefix_len := min(len(text), _PREFIX_WORDS):
                prefix_hash = hash_ngrams(
                    text[:prefix_len], np.array([0, prefix_len]), prefix_len
                )[0].item()
                lengths.setdefault(prefix_len, {}).setdefault(prefix_hash, set()).add(
                    len(text)
                )
                phrases.setdefault(text.tobytes(), []).append((item_id, answer))
        return cls(phrases, lengths, min_words)

    def copies(self, texts: pa.Array) -> dict[tuple[int, object], OverlapMetrics]:
        """Find exact matches, ignoring case and punctuation, and return their metrics by (text index, item ID)."""
        words, matches = _tokenize_fine_grained(texts), {}
        hashes = words.hashes()
        is_line_start = np.zeros(len(hashes) + 1, bool)
        is_line_start[
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        ] = True
        is_line_start[words.bounds] = True
        for row, start, end in self._candidates(hashes, words.bounds):
            remaining = hashes[end : words.bounds[row + 1]]
            length = end - start
            for item_id, answer in self.phrases.get(hashes[start:end].tobytes(), ()):
                has_answer = not len(answer) or _contains_phrase(
                    remaining[: _LINKING_WORDS + len(answer)], answer
                )
                is_distinctive = (
                    length + len(answer) > 1
                    or is_line_start[start]
                    and is_line_start[end]
                )
                if length >= self.min_words or has_answer and is_distinctive:
                    metrics = OverlapMetrics(1.0, 1.0, length, has_answer)
                    matches[row, item_id] = max(
                        matches.get((row, item_id), metrics), metrics
                    )
        return matches

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start, end) for each span that matches an item's prefix and length."""
        for prefix_len, lengths in self.lengths.items():
            ngram_hashes, ngram_offsets = hash_ngrams(hashes, offsets, prefix_len)
            hits = np.flatnonzero(
                pc.is_in(
                    ngram_hashes, pa.array(np.fromiter(lengths, ngram_hashes.dtype))
                )
            )
            rows = np.searchsorted(ngram_offsets, hits, "right") - 1
            starts = offsets[rows] + hits - ngram_offsets[rows]
            for row, start, prefix_hash in zip(
                rows.tolist(), starts.tolist(), ngram_hashes[hits].tolist()
            ):
                ends = (start + length for length in lengths[prefix_hash])
                yield from (
                    (row, start, end) for end in ends if end <= offsets[row + 1]
                )


def weighted_lcs(match_matrix: np.ndarray, weights: np.ndarray) -> float:
    """Return the maximum total weight of a common subsequence of two texts.

    ``match_matrix[i, j]`` is true if word ``i`` of the first text equals word ``j`` of the second.
    ``weights[i]`` is the weight of word ``i``.
    """
    scores = np.zeros(match_matrix.shape[1] + 1)
    for matches, weight in zip(match_matrix, weights):
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weight * matches)
        )
    return float(scores[-1])


def longest_common_substring_length(match_matrix: np.ndarray) -> int:
    """Return the length of the longest run of consecutive words shared by two texts."""
    rows, columns = np.nonzero(match_matrix)
    # Index matches along each diagonal so that matches in the same run get consecutive indices.
    indices = np.sort((columns - rows) * (len(match_matrix) + 1) + rows)
    return int(unique_counts(indices - np.arange(len(indices)))[1].max(initial=0))


def _contains_phrase(text: np.ndarray, phrase: np.ndarray) -> bool:
    return any(
        np.array_equal(text[i : i + len(phrase)], phrase)
        for i in np.flatnonzero(text == phrase[0])
    )
