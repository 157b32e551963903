"""Exact round-trip tests for tokenization, packing and token files, with the tokenizers library as the reference."""

import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from lakeway.llm import queries
from lakeway.llm.packing import assemble_sequences, pack_documents
from lakeway.llm.token_files import (
    Shard,
    ShardLayout,
    read_token_files,
    write_token_files,
)
from lakeway.llm.tokenizing import (
    CachingEncoder,
    DocumentTokenizer,
    resolve_tokenizer_path,
)
from lakeway.sources.catalog import create_isolated_session
from tests import brute_force as brute
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    create_edge_case_corpus,
    generate_text,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXTS = {number: generate_text(number * 7 % 45, number) for number in range(60)}


@cache
def library(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def true_ids(name, text, end_id):
    return (*library(name).encode(text or "", add_special_tokens=False).ids, end_id)


@cache
def forgetful_encoder(name):
    return CachingEncoder(library(name).to_str(), cache_bytes=300)


def unpack_token_ids(ids):
    return tuple(np.frombuffer(ids, "<u4").tolist())


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with AQE coalescing disabled, so even tiny tables span multiple partitions."""
    session = create_isolated_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


edge_case_fragments = st.sampled_from(
    [*"aZsé1 \n\t.,!'  ́Σ😀日", " ", "\n", "'ll", "the", "<|endoftext|>"]
)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(derandomize=True, database=None, deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(edge_case_fragments, max_size=25).map("".join), min_size=1, max_size=4
    )
)
def test_caching_encoder_matches_full_text_encoding(name, texts):
    ids, offsets = forgetful_encoder(name).encode(pa.array(texts))
    assert [(*ids[start:end], 0) for start, end in pairwise(offsets)] == [
        true_ids(name, text, 0) for text in texts
    ]


def test_cache_size_limit_includes_ids_and_offsets():
    encoder = CachingEncoder(library(BYTES).to_str(), cache_bytes=20_000)
    for seed in range(30):
        text = generate_text(200, seed)
        assert (*encoder.encode(pa.array([text]))[0], 0) == true_ids(BYTES, text, 0)
        assert (
            0
            < sum(getattr(value, "nbytes", 0) for value in vars(encoder).values())
            <= 20_000
        )


def test_encoder_falls_back_to_full_text_when_word_caching_is_unsupported():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    tokenizer.normalizer = normalizers.Prepend("#")
    ids, _ = CachingEncoder(tokenizer.to_str()).encode(pa.array(["one two, three"]))
    assert ids.tolist() == tokenizer.encode("one two, three").ids


def test_packed_sequences_match_concatenated_documents(scattered):
    pieces_df = pack_documents(
        corpus(scattered, list(TEXTS.items())[::-1]),
        queries.packing_tokenizer(scattered),
        32,
    )
    expected_tokens = [
        token for text in TEXTS.values() for token in true_ids(BYTES, text, 0)
    ]
    sequences = assemble_sequences(pieces_df, 7, 32).orderBy("sequence_id").collect()
    assert [
        token for row in sequences for token in row.input_ids
    ] == expected_tokens + [7] * (-len(expected_tokens) % 32)
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    for row in sequences:
        offsets = list(
            accumulate((piece.length for piece in row.boundaries), initial=0)
        )
        assert offsets == [piece.offset for piece in row.boundaries] + [row.n_tokens]
        for offset, length, doc_id, start in row.boundaries:
            assert (
                tuple(row.input_ids[offset:][:length])
                == true_ids(BYTES, TEXTS[doc_id], 0)[start:][:length]
            )


def test_packing_handles_edge_cases(scattered):
    documents = []
    pieces_df = pack_documents(
        create_edge_case_corpus(scattered), queries.packing_tokenizer(scattered)
    )
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        if piece.start == 0:
            documents.append((piece.doc_id, []))
        documents[-1][1].extend(unpack_token_ids(piece.ids))
    expected = Counter(
        (doc_id, true_ids(BYTES, text, 0)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in documents) == expected


def test_token_files_support_zero_copy_random_access(scattered, tmp_path):
    output_dir = str(tmp_path / "token files")
    tokenizer = DocumentTokenizer(scattered, resolve_tokenizer_path(WORDS), 2)
    layout = ShardLayout(sequence_length=16, sequences_per_batch=3, pad_id=9)
    manifest = (
        write_token_files(corpus(scattered, TEXTS), output_dir, tokenizer, layout)
        .orderBy("partition")
        .collect()
    )
    assert len(manifest) > 1
    tokens, sequence_count = [], 0
    for entry in manifest:
        assert (entry.first_token, entry.first_sequence) == (
            len(tokens),
            sequence_count,
        )
        table = pa.ipc.open_stream(Path(output_dir, entry.file).read_bytes()).read_all()
        assert table.schema.field("input_ids").type == pa.list_(pa.uint16(), 16)
        with Shard(Path(output_dir, entry.file).as_uri(), entry.batch_offsets) as shard:
            bytes_before = pa.total_allocated_bytes()
            reversed_sequences = [
                shard.sequence(index) for index in reversed(range(entry.n_sequences))
            ]
            assert pa.total_allocated_bytes() == bytes_before and not any(
                ids.flags.owndata for ids, _ in reversed_sequences
            )
            assert [ids.tolist() for ids, _ in reversed_sequences[::-1]] == table[
                "input_ids"
            ].to_pylist()
            for ids, mask in reversed_sequences[::-1]:
                tokens += ids[mask.to_pylist()].tolist()
                assert set(ids[mask.true_count :]) <= {9}
        sequence_count += entry.n_sequences

    expected = {doc_id: true_ids(WORDS, text, 2) for doc_id, text in TEXTS.items()}
    assert tokens == [token for ids in expected.values() for token in ids]
    # Simulate a partially written file left by a failed task attempt.
    Path(output_dir, "shard-000000-lost.arrows").write_bytes(b"\xff\xff")
    stored_rows = read_token_files(scattered, output_dir).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in stored_rows] == list(
        expected.items()
    )
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected.values()))
    )
    with pytest.raises(FileExistsError):
        write_token_files(corpus(scattered, TEXTS), output_dir, tokenizer)


def test_token_files_round_trip_edge_cases_with_32_bit_ids(scattered, tmp_path):
    output_dir = str(tmp_path / "odd")
    tokenizer = DocumentTokenizer(scattered, resolve_tokenizer_path(BYTES), 70_000)
    write_token_files(
        create_edge_case_corpus(scattered),
        output_dir,
        tokenizer,
        ShardLayout(sequences_per_batch=8),
    )
    actual = Counter(
        (row.doc_id, unpack_token_ids(row.ids))
        for row in read_token_files(scattered, output_dir).collect()
    )
    assert actual == Counter(
        (doc_id, true_ids(BYTES, text, 70_000)) for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_corpus_produces_no_pieces_or_shards(spark, tmp_path):
    tokenizer = queries.packing_tokenizer(spark)
    assert pack_documents(corpus(spark, []), tokenizer).isEmpty()
    assert write_token_files(
        corpus(spark, []), str(tmp_path / "none"), tokenizer
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path / "none")).isEmpty()


def test_packed_pieces_match_reference_tokenizer(spark, data_dir):
    tokens_by_doc = {
        row["doc_id"]: true_ids(BYTES, row["text"], 0)
        for row in brute.table(data_dir, "documents")
    }
    position = 0
    for piece in (
        queries.packed_pieces(spark, data_dir).orderBy("doc_id", "start").collect()
    ):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            checksum(tokens[piece.start :][: piece.length]),
            len(tokens),
        )
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 1024
        ) and piece.offset + piece.length <= 1024
        position += piece.length
    assert position == sum(map(len, tokens_by_doc.values()))


def test_stored_token_ids_match_reference_tokenizer(spark, data_dir):
    tokens_by_doc = dict(
        sorted(
            (row["doc_id"], true_ids(WORDS, row["text"], 2))
            for row in brute.table(data_dir, "documents")
        )
    )
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), checksum(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), offsets)
    ]
    assert (
        queries.stored_token_ids(spark, data_dir).orderBy("doc_id").collect()
        == expected
    )
