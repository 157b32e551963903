"""Tokenize a corpus into a single stream of token ids in ``doc_id`` order."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, spark_partition_id
from tokenizers import Tokenizer

from lakeway.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    split_batches,
    flatten,
    concat_ranges,
)
from lakeway.llm.corpus import ROW_KEY, keyed_texts
from lakeway.llm.words import byte_mask

# Token id columns are binary: packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

CACHE_BYTES = 16 << 20
_PIECES_PER_CALL = 512
# Overhead per cached piece: a 32-bit offset for its bytes and a 64-bit offset for its ids.
_BOUND_BYTES = 12

_IS_LETTER = byte_mask(string.ascii_letters.encode())
_IS_VISIBLE = byte_mask(bytes(range(0x21, 0x7F)))
_ENDS_WORD = byte_mask(b".,;:!?\n")
# Leading bytes of characters that cannot be whitespace. Some UTF-8 whitespace starts with 0xC2 or 0xE1 to 0xE3.
_STARTS_VISIBLE = _IS_VISIBLE | byte_mask(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
_PROBE_TEXT = "It's 10:45, isn't it?\nYes.  Two spaces\n\nthen Émile's café, naïve ones; $5 (or 6)! 日本 語.\n End \n"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """Wraps a ``tokenizers`` tokenizer and caches the token ids of each distinct word.

    Texts are split only at boundaries that no token can span under common pre-tokenizer patterns. If splitting changes
    the ids of a probe text, the encoder falls back to whole texts. Special token strings are encoded as plain text.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._cache_bytes = cache_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = np.empty(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)
        self._cuts_words = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_words = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        data, text_offsets = flatten(texts)
        split_offsets = self._cuts(data, text_offsets)
        cache_indices = self._entries(to_binary_array(data, split_offsets))
        sizes = np.diff(self._bounds)[cache_indices]
        ids = self._ids[concat_ranges(self._bounds[cache_indices], sizes)]
        self._evict()
        return (
            ids,
            sizes_to_offsets(sizes)[np.searchsorted(split_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words and len(data) > 2:
            starts_visible = _STARTS_VISIBLE.take(data)
            is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_visible[1:]
            is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & _ENDS_WORD.take(data[1:])
            is_boundary[2:-1] |= (
                _IS_VISIBLE.take(data[:-2])
                & (data[1:-1] == ord("\n"))
                & starts_visible[2:]
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, adding any that are not cached yet."""
        dict_array = pieces.dictionary_encode()
        # Look up cached pieces in the chunk's small dictionary, so the cache needs no hash table of its own.
        matches = pc.index_in(self._pieces, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(dict_array.dictionary.take(misses))
        return cache_indices[dict_array.indices.to_numpy()]

    def _learn(self, pieces: pa.Array) -> None:
        ids, sizes = [self._ids], [np.diff(self._bounds)]
        for batch in batched(pieces.to_numpy(zero_copy_only=False), _PIECES_PER_CALL):
            words = [piece.decode(errors="replace") for piece in batch]
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, ID_TYPE))
            sizes.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
            )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids, self._bounds = np.concatenate(ids), sizes_to_offsets(
            np.concatenate(sizes)
        )

    def _evict(self) -> None:
        """Keep the older half of a full cache, since common words appear first. Cache size includes ids and offsets."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._bounds.nbytes
            > self._cache_bytes
        ):
            sizes = (
                np.diff(flatten(self._pieces)[1] + self._bounds * ID_TYPE.itemsize)
                + _BOUND_BYTES
            )
            n_retained = (
                int(
                    np.searchsorted(
                        sizes_to_offsets(sizes), self._cache_bytes // 2, "right"
                    )
                )
                - 1
            )
            self._pieces, self._bounds = (
                self._pieces.slice(0, n_retained),
                self._bounds[: n_retained + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]


class DocumentTokenizer:
    """A broadcast tokenizer and its end-of-document id, for use in Spark tasks.

    The tokenizer file is read on the driver, so executors do not need access to it.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield size-limited chunks of rows, each with the token ids of its ``text`` column and per-row offsets."""
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"])
        for chunk in split_batches(batches, "text"):
            ids, offsets = state["encoder"].encode(chunk["text"])
            yield chunk, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


def in_stream_order(docs: DataFrame) -> DataFrame:
    """Sort documents globally and return their ``doc_id``, ``text`` and ``partition`` id.

    Null ids sort first, and ties between rows with the same id are broken by a hash of their text.
    """
    return (
        keyed_texts(docs)
        .orderBy(*ROW_KEY)
        .select("doc_id", "text", spark_partition_id().alias("partition"))
    )


def partition_offset(df: DataFrame, size_col: str) -> Column:
    """Return the sum of ``size_col`` over rows with a lower ``partition``. Collects one total per partition."""
    totals = dict(df.groupBy("partition").agg(F.sum(size_col)).collect())
    prefix_sums = accumulate(
        (totals.get(partition, 0) for partition in range(max(totals, default=0))),
        initial=0,
    )
    return get(
        from_json(lit(json.dumps(list(prefix_sums))), "array<bigint>"), col("partition")
    )
