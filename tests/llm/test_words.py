"""Test word splitting and hashing against a pure Python reference."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeway.llm.arrays import to_binary_array, split_batches, flatten
from lakeway.llm.words import Words, hash_ngrams

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=150
)
pieces = st.sampled_from(
    ["a", "b", "é", "\x00", "abcdefgh", " ", " ", "\n", "\x0b", " "]
)
text_lists = st.lists(
    st.lists(pieces, max_size=14).map("".join), min_size=1, max_size=6
)


@deterministic_settings
@given(text_lists, st.integers(1, 4), st.booleans())
def test_ngram_hashes_match_iff_words_match(texts, n, keep_short):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    hashes, offsets = hash_ngrams(words.hashes(), words.bounds, n, keep_short)
    ngram_hashes = set()
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
        ngram_hashes |= set(
            zip(
                ngrams or [tuple(tokens)] * (keep_short and bool(tokens)),
                hashes[start:end],
                strict=True,
            )
        )
    assert (
        len(ngram_hashes)
        == len({ngram for ngram, _ in ngram_hashes})
        == len({value for _, value in ngram_hashes})
    )


def test_split_batches_limits_chunk_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["abc", "", "de", "a long one", "f", "g"]})
    assert [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch, batch.slice(0, 0)], "text", 5)
    ] == [
        ["abc", "", "de"],
        ["a long one"],
        ["f", "g"],
    ]


def test_binary_array_round_trip():
    values, offsets = flatten(
        to_binary_array(np.arange(6, dtype="<u4"), np.array([0, 2, 2, 6]))[1:], "<u4"
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])
