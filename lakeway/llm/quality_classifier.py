"""Quality scoring by logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Features include word n-grams, word-shape n-grams and repetition flags, so the model can generalise capitalisation,
symbol and repetition patterns to unseen words. Training uses all labelled rows: each task fits a shard of bounded
size, and the per-shard weights are averaged (Mann et al., 2009).
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, md5, pmod, xxhash64

from lakeway.llm.arrays import (
    split_batches,
    unique_counts,
    offsets_to_row_indices,
    mix64,
)
from lakeway.llm.corpus import annotate, map_text_batches, text_or_empty
from lakeway.llm.words import Words, byte_mask, hash_ngrams, repeated_ngram_starts
from lakeway.workspace import write_scratch

SHARD_BYTES = 16 << 20

# Byte classes that define a word's shape.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_BITS = sum(
    byte_mask(byte_class) << bit for bit, byte_class in enumerate(_BYTE_CLASSES)
).astype(np.uint8)
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of up to ``longest_ngram`` words into ``2 ** bits`` features."""

    bits: int = 20
    longest_ngram: int = 2

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one sparse vector per text in CSR form: (feature indices, values, row offsets).

        Each value is the square root of the feature count divided by the word count, which normalises for length.
        Every text also gets a bias feature and a feature for the order of magnitude of its word count.
        """
        words = Words.of(texts)
        hashes = words.hashes()
        row_offsets = np.arange(len(texts) + 1)
        feature_groups = [
            hash_ngrams(token_hashes, words.bounds, n)
            for token_hashes in (hashes, _word_shape_features(words))
            for n in range(1, self.longest_ngram + 1)
        ]
        feature_groups.append((_repetition_features(words, hashes), words.bounds))
        flat_indices, counts = unique_counts(
            np.concatenate([self._cells(*group) for group in feature_groups])
        )
        frequencies = counts / words.counts[flat_indices >> self.bits]

        magnitude = np.frexp(words.counts)[1].astype(np.int64)
        indicator_indices = [
            self._cells(mix64(-1 - code), row_offsets)
            for code in (np.zeros_like(magnitude), magnitude + 1)
        ]
        flat_indices = np.concatenate([flat_indices, *indicator_indices])
        order = np.argsort(flat_indices, kind="stable")
        flat_indices = flat_indices[order]
        values = np.sqrt(
            np.append(frequencies, np.ones(2 * len(texts))), dtype=np.float32
        )[order]
        return (
            (flat_indices & (1 << self.bits) - 1).astype(np.int32),
            values,
            np.searchsorted(flat_indices, row_offsets << self.bits),
        )

    def _cells(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return offsets_to_row_indices(offsets) << self.bits | (
            hashes >> np.uint64(64 - self.bits)
        ).astype(np.int64)


def _word_shape_features(words: Words) -> np.ndarray:
    """Hash each word's byte classes and bucketed length."""
    class_bits = np.bitwise_or.reduceat(
        _BYTE_CLASS_BITS.take(words.data), words.starts
    ).astype(np.int64)
    return mix64(class_bits | np.minimum((words.ends - words.starts) // 4, 5) << 8)


def _repetition_features(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash whether each word starts an n-gram repeated within its text, and whether it equals the previous word."""
    flags = np.zeros(len(hashes) + 1, np.int64)
    flags[1:-1] = hashes[1:] == hashes[:-1]
    flags[words.bounds] = 0
    flags[repeated_ngram_starts(hashes, words.bounds, _REPEAT_NGRAM_SIZE)] |= 2
    return mix64((flags[:-1] + 1) << 16)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1
    epochs: int = 3

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], num_features: int
    ) -> np.ndarray:
        """Train on each (features, values, label) example once per epoch and return the weights."""
        z = np.zeros(num_features)
        grad_sq_sum = np.zeros(num_features)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                features = features.astype(np.intp)
                prev_z = z[features]
                prev_sq_sum = grad_sq_sum[features]
                weights = self._weights(prev_z, prev_sq_sum)
                gradient = (_sigmoid(weights @ values) - label) * values
                new_sq_sum = prev_sq_sum + gradient * gradient
                z[features] = (
                    prev_z
                    + gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum))
                    / self.alpha
                    * weights
                )
                grad_sq_sum[features] = new_sq_sum
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature in ``space``."""

    space: FeatureHasher
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        features, values, offsets = self.space.vectors(texts)
        return _sigmoid(
            np.add.reduceat(
                self.weights[features] * values, offsets[:-1], dtype=np.float64
            )
        )


def train_quality_model(
    labelled_docs: DataFrame,
    label: str = "quality",
    hasher: FeatureHasher = FeatureHasher(),
    optimiser: Ftrl = Ftrl(),
    shard_bytes: int = SHARD_BYTES,
) -> QualityModel:
    """Train a classifier that predicts the 0/1 ``label`` column from ``text`` alone.

    Rows with a null label are skipped, and null text is treated as empty. Duplicate texts are merged into one example
    with their mean label, so they cannot dominate training or skew a shard. With no examples, all scores are 0.5.
    """
    training_rows = labelled_docs.select(
        text_or_empty().alias("text"), col(label).cast("double").alias("label")
    ).dropna()
    rows_by_digest = training_rows.groupBy(md5("text").alias("digest"))
    deduplicated = rows_by_digest.agg(
        F.min("text").alias("text"), avg("label").alias("label")
    )
    examples = write_scratch(deduplicated)
    num_shards = max(1, math.ceil(examples.size_bytes / shard_bytes))
    weight_sums = (
        examples.frame.withColumn(
            "shard", pmod(xxhash64("digest"), lit(num_shards)).cast("int")
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            _make_shard_trainer(hasher, optimiser), "feature bigint, weight_sum double"
        )
        .groupBy("feature")
        .agg(F.sum("weight_sum").alias("weight_sum"))
        .toArrow()
    )
    examples.release()
    weights = np.zeros(1 << hasher.bits, np.float32)
    weights[weight_sums["feature"].to_numpy()] = weight_sums[
        "weight_sum"
    ].to_numpy() / max(examples.rows, 1)
    return QualityModel(hasher, weights)


def _make_shard_trainer(hasher: FeatureHasher, optimiser: Ftrl):
    def iter_examples(
        shard: pa.Table,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        for chunk in split_batches(shard.sort_by("digest").to_batches(), "text"):
            features, values, offsets = hasher.vectors(chunk["text"])
            for (start, end), label in zip(
                pairwise(offsets), chunk["label"].to_pylist()
            ):
                yield features[start:end], values[start:end], label

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = optimiser.fit(list(iter_examples(shard)), 1 << hasher.bits)
        nonzero_features = np.flatnonzero(weights)
        return pa.table(
            {
                "feature": nonzero_features,
                "weight_sum": weights[nonzero_features] * shard.num_rows,
            }
        )

    return train_shard


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full ``text``, and ``predicted``: 1 if ``score >= threshold``, otherwise 0.

    Null text is scored as an empty string. Rows are scored independently, regardless of length or ID, so duplicate
    rows get identical results. Existing columns with these names are overwritten and all others are preserved.
    """
    return annotate(
        docs,
        map_text_batches(
            partial(_score_batch, model, threshold), "score double, predicted int"
        ),
    )


def _score_batch(model: QualityModel, threshold: float, texts: pa.Array) -> dict:
    scores = model.probabilities(texts)
    return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}
