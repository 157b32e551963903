"""Language identification using a byte-level convolutional network applied to every window of a text."""

from __future__ import annotations

import string
from collections.abc import Collection
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    create_map,
    explode,
    lit,
    octet_length,
    xxhash64,
)

from lakeway.llm.arrays import sizes_to_offsets, flatten, offsets_to_row_indices
from lakeway.llm.byte_network import PAD_ID, ByteNetwork, TrainingConfig, train_network
from lakeway.llm.corpus import (
    annotate,
    limit_arrow_batch_size,
    map_text_batches,
    text_or_empty,
)
from lakeway.llm.words import byte_mask
from lakeway.workspace import unique_name

UNDETERMINED = "und"
WINDOW_BYTES = 128
MAX_TRAINING_WINDOWS = 40_000
MAX_LANGUAGES = 1_000

# A window's vote is weighted by its count of ASCII letters and non-ASCII bytes. The last entry is for padding.
_MAY_BE_LETTER = np.append(
    byte_mask(string.ascii_letters.encode() + bytes(range(0x80, 0x100))), False
)
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over ``languages``. Without training data, ``languages`` is empty and ``network`` is None."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    window_bytes: int = WINDOW_BYTES

    def predict(self, texts: pa.Array) -> dict:
        """Return each text's ``lang_pred`` and ``score``, that language's weighted mean probability across windows."""
        if self.network is None:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, text_indices = _split_into_windows(texts, self.window_bytes)
        votes = np.zeros((len(texts), len(self.languages)))
        weights = _MAY_BE_LETTER.take(windows).sum(axis=1, keepdims=True)
        np.add.at(votes, text_indices, self.network.probabilities(windows) * weights)
        contains_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": np.where(
                contains_letter,
                np.array(self.languages, object)[votes.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": np.divide(
                votes.max(axis=1),
                votes.sum(axis=1),
                out=np.zeros(len(texts)),
                where=contains_letter,
            ),
        }


def _split_into_windows(
    texts: pa.Array, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into fixed-size byte windows, padding each text's last. Return the windows and their text indices."""
    data, offsets = flatten(texts)
    lengths = np.diff(offsets)
    window_offsets = sizes_to_offsets(-(-lengths // window_bytes))
    text_indices = offsets_to_row_indices(window_offsets)
    remaining = (
        lengths[text_indices]
        - (np.arange(len(text_indices)) - window_offsets[text_indices]) * window_bytes
    )
    windows = np.full((len(text_indices), window_bytes), PAD_ID, np.uint16)
    windows[np.arange(window_bytes) < remaining[:, None]] = data
    return windows, text_indices


def has_letter() -> Column:
    """Return a predicate for whether ``text`` contains a letter in any script."""
    return text_or_empty().rlike(r"\p{L}")


def train_language_model(
    labelled: DataFrame,
    label: str = "lang",
    max_windows: int = MAX_TRAINING_WINDOWS,
    window_bytes: int = WINDOW_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model to predict ``label`` from ``text`` alone, on a sample of at most ``max_windows`` windows.

    Windows are sampled by hash from all positions in all texts, with an equal quota per language, so the sample is
    deterministic. Duplicate windows count once. Rows with a null label or no letters are skipped.
    """
    training_rows = (
        labelled.select(
            col(label).cast("string").alias("lang"), text_or_empty().alias("text")
        )
        .filter(col("lang").isNotNull() & has_letter())
        .withColumn("n_windows", ceil(octet_length("text") / window_bytes).cast("int"))
    )
    window_counts = dict(
        training_rows.groupBy("lang")
        .agg(F.sum("n_windows"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(window_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column {label} has more than {MAX_LANGUAGES} values.")
    sample = (
        _sample_windows(training_rows, window_counts, max_windows, window_bytes)
        if window_counts
        else None
    )
    if not sample:
        return LanguageModel((), None, window_bytes)
    windows, _ = _split_into_windows(sample["window"].combine_chunks(), window_bytes)
    class_ids = pc.index_in(sample["lang"], pa.array(list(window_counts))).to_numpy()
    return LanguageModel(
        tuple(window_counts),
        train_network(windows, class_ids, len(window_counts), training),
        window_bytes,
    )


def _sample_windows(
    df: DataFrame, window_counts: dict[str, int], max_windows: int, window_bytes: int
) -> pa.Table:
    quota = max_windows / len(window_counts)
    thresholds = create_map(
        *map(
            lit,
            chain(
                *(
                    (lang, _SAMPLING_BUCKETS * quota / count)
                    for lang, count in window_counts.items()
                )
            ),
        )
    )
    sample_expr = f"filter(sequence(0, n_windows - 1), place -> pmod(xxhash64(seed, place), {_SAMPLING_BUCKETS}) < odds)"
    # Produce the seed with explode; otherwise Catalyst would inline it and hash the whole text once per window.
    seeded = df.select(
        "*",
        thresholds[col("lang")].alias("odds"),
        explode(array(xxhash64("text"))).alias("seed"),
    )
    windows = seeded.selectExpr(
        "lang", "binary(text) AS bytes", f"explode({sample_expr}) AS place"
    ).selectExpr(
        "lang",
        f"substring(bytes, place * {window_bytes} + 1, {window_bytes}) AS window",
    )
    return (
        windows.distinct()
        .orderBy(xxhash64("window", "lang"))
        .limit(max_windows)
        .toArrow()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based on each row's full ``text``, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Rows are classified independently, regardless of length or id, so duplicate rows
    get identical results. Existing columns with the output names are overwritten; others are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return annotate(docs, _prediction_column(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return rows classified as one of ``languages`` (default: all trained) with at least ``min_score``, unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    pred_col = unique_name("prediction")
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    condition = col(f"{pred_col}.lang_pred").isin(sorted(allowed)) & (
        col(f"{pred_col}.score") >= min_score
    )
    return (
        docs.withColumn(pred_col, _prediction_column(model))
        .filter(condition)
        .drop(pred_col)
    )


def _prediction_column(model: LanguageModel) -> Column:
    return map_text_batches(model.predict, "lang_pred string, score double")
