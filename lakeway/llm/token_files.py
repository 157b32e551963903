"""Token ids stored as Arrow stream files, for zero-copy random access to sequences during training.

A directory holds one shard per partition and a Parquet ``manifest``. Each row of a shard is a sequence:

* ``input_ids`` and ``attention_mask`` are fixed-size lists. Only a shard's last sequence has padding.
* ``documents`` lists the ``doc_id`` and ``offset`` of each document that starts in the sequence.

Each task attempt writes its own file, and the manifest lists only the files from attempts that Spark
accepted. A lost executor can therefore leave an orphaned file, but never an incorrect or partially written shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lakeway.llm.arrays import to_binary_array
from lakeway.llm.tokenizing import (
    ID_TYPE,
    DocumentTokenizer,
    in_stream_order,
    partition_offset,
)
from lakeway.workspace import resolve_hadoop_path, write_scratch

_MANIFEST_SCHEMA = "partition int, file string, n_tokens bigint, n_sequences bigint, batch_offsets array<bigint>"


@dataclass(frozen=True)
class ShardLayout:
    """The shape of the record batches in a shard."""

    sequence_length: int = 1024
    sequences_per_batch: int = 1024
    pad_id: int = 0

    def batches(
        self,
        encoded: Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
        id_type: np.dtype,
    ):
        """Regroup tokenized chunks of documents into record batches. Only the last batch may be partial."""
        capacity = self.sequence_length * self.sequences_per_batch
        ids = np.empty(0, id_type)
        starts = np.empty(0, np.int64)
        doc_ids = pa.array([], pa.int64())
        for chunk, chunk_ids, offsets in encoded:
            starts = np.concatenate([starts, len(ids) + offsets[:-1]])
            doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
            ids = np.concatenate([ids, chunk_ids.astype(id_type)])
            while len(ids) >= capacity:
                n_docs = int(np.searchsorted(starts, capacity))
                yield self._batch(ids[:capacity], starts[:n_docs], doc_ids[:n_docs])
                ids = ids[capacity:]
                starts = starts[n_docs:] - capacity
                doc_ids = doc_ids[n_docs:]
        if len(ids):
            yield self._batch(ids, starts, doc_ids)

    def _batch(
        self, ids: np.ndarray, starts: np.ndarray, doc_ids: pa.Array
    ) -> pa.RecordBatch:
        length = self.sequence_length
        padded = np.pad(ids, (0, -len(ids) % length), constant_values=self.pad_id)
        documents = pa.StructArray.from_arrays(
            [doc_ids, pa.array(starts % length, pa.int32())], ["doc_id", "offset"]
        )
        list_offsets = np.searchsorted(starts, np.arange(0, len(padded) + 1, length))
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded)) < len(ids), length
                ),
                "documents": pa.ListArray.from_arrays(
                    pa.array(list_offsets, pa.int32()), documents
                ),
            }
        )


class Shard:
    """Random-access reader for one shard, given its URI and its ``batch_offsets`` from the manifest.

    Local files are memory-mapped and never copied. From an object store, only the requested batch is fetched.
    """

    def __init__(self, uri: str, batch_offsets: Sequence[int]):
        filesystem, path = fs.FileSystem.from_uri(uri)
        self._file = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._offsets = batch_offsets
        self._schema = pa.ipc.read_schema(self._file)
        self._sequences_per_batch = self.batch(0).num_rows

    def __enter__(self) -> Shard:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def batch(self, index: int) -> pa.RecordBatch:
        """Read the record batch at ``index``."""
        self._file.seek(self._offsets[index])
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)

    def sequence(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return views of a sequence's token ids and attention mask, which is false for padding."""
        batch_index, row = divmod(index, self._sequences_per_batch)
        batch = self.batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the shard's documents in order, with the schema described in ``read_token_files``."""
        ids = np.empty(0, ID_TYPE)
        starts = np.empty(0, np.int64)
        doc_ids = pa.array([], pa.int64())
        for index in range(len(self._offsets)):
            batch = self.batch(index)
            new_docs = batch["documents"].flatten()
            rows = batch["documents"].value_parent_indices().to_numpy()
            positions = (
                rows * batch["input_ids"].type.list_size
                + new_docs.field("offset").to_numpy()
            )
            starts = np.concatenate([starts, len(ids) + positions])
            doc_ids = pa.concat_arrays([doc_ids, new_docs.field("doc_id")])
            unpadded_ids = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            ids = np.concatenate([ids, unpadded_ids.to_numpy()], dtype=ID_TYPE)

            # Unless this is the final batch, the last document may continue into the next one.
            offsets = (
                np.append(starts, len(ids))
                if index == len(self._offsets) - 1
                else starts
            )
            n_complete = len(offsets) - 1
            consumed = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[:n_complete],
                    "start": first_token + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )
            ids = ids[consumed:]
            starts = starts[n_complete:] - consumed
            doc_ids = doc_ids[n_complete:]
            first_token = first_token + consumed


def _write_shard(uri: str, batches: Iterator[pa.RecordBatch]) -> dict:
    """Write batches as one Arrow stream, and return the token and sequence counts and each batch's byte offset."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    first = next(batches)
    n_tokens, n_sequences, offsets = 0, 0, []
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first.schema
    ) as writer:
        for batch in chain([first], batches):
            writer.write_batch(batch)
            offsets.append(sink.tell() - pa.ipc.get_record_batch_size(batch))
            n_tokens += batch["attention_mask"].flatten().true_count
            n_sequences += batch.num_rows
    return {
        "n_tokens": [n_tokens],
        "n_sequences": [n_sequences],
        "batch_offsets": [offsets],
    }


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: DocumentTokenizer,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write the token ids of all documents to ``output_dir`` in ``doc_id`` order, and return the manifest.

    The manifest has one row per shard: ``partition``, ``file``, ``n_tokens``, ``n_sequences``, ``batch_offsets``,
    and the shard's global offsets ``first_token`` and ``first_sequence``. Ids are stored in 16 bits if they fit.

    Null or empty text yields only the end-of-document id. Long text can span sequences and batches but never shards.
    Every row is written, including duplicates and rows with a null id, in the order of ``in_stream_order``. Other
    columns are ignored, and empty input gives an empty manifest. Raises ``FileExistsError`` if ``output_dir`` exists.
    """
    filesystem, path = resolve_hadoop_path(docs.sparkSession, output_dir)
    if filesystem.exists(path):
        raise FileExistsError(f"{output_dir} exists already.")
    filesystem.mkdirs(path)
    uri = path.toUri().toASCIIString()
    id_type = (
        np.dtype("<u2")
        if max(tokenizer.largest_id, layout.pad_id) < 1 << 16
        else ID_TYPE
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            partition = first["partition"][:1]
            name = f"shard-{partition[0].as_py():06}-{uuid.uuid4().hex}.arrows"
            metadata = _write_shard(
                f"{uri}/{name}",
                layout.batches(tokenizer.encode(chain([first], batches)), id_type),
            )
            yield pa.record_batch({"partition": partition, "file": [name], **metadata})

    shards = write_scratch(
        in_stream_order(docs).mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    offset_cols = {
        f"first_{unit}": partition_offset(shards.frame, f"n_{unit}s")
        for unit in ("token", "sequence")
    }
    shards.frame.withColumns(offset_cols).write.parquet(f"{output_dir}/manifest")
    shards.release()
    return read_manifest(docs.sparkSession, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest from the output directory of a completed ``write_token_files`` call."""
    schema = f"{_MANIFEST_SCHEMA}, first_token bigint, first_sequence bigint"
    return spark.read.schema(schema).parquet(f"{input_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``, without padding."""
    uri = resolve_hadoop_path(spark, input_dir)[1].toUri().toASCIIString()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with Shard(f"{uri}/{entry['file']}", entry["batch_offsets"]) as shard:
                yield from shard.documents(entry["first_token"])

    manifest = read_manifest(spark, input_dir)
    partitioned_by_shard = manifest.repartitionByRange(
        max(manifest.count(), 1), "partition"
    )
    return partitioned_by_shard.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
