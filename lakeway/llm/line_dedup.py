"""Corpus-wide removal of exact and near-duplicate lines, using a partition-based edit similarity join.

Each line is split into ``max_edits + 1`` segments and indexed by segment and length. Lines probe that index with
the few substrings that could match a segment. Text is fetched only for lines with a hit, and these candidates are
verified with banded bit-parallel edit distance. Identical lines count as one candidate, however often they occur.

Lines with a common prefix, such as templated lines, share a key. These groups are subdivided by a second lossless
filter, and groups that are still large are split into blocks of bounded size. A line is first compared with its own
block and its group's earliest line, and with the other blocks only if it is still unresolved. The cost of a cluster
of near-duplicates is therefore linear in its size. Candidate pairs are never materialised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lakeway.llm.arrays import sizes_to_offsets, split_batches
from lakeway.llm.corpus import ROW_KEY, join_annotations, keyed_texts
from lakeway.llm.edit_distance import (
    alphabet_keys,
    banded_distance,
    bigram_bitmap,
    probe_keys,
)
from lakeway.llm.words import WHITE_SPACE
from lakeway.workspace import ScratchTable, unique_name, write_scratch

TILE_LINES = 1024

# Line content is keyed by a 128-bit hash split across two columns. ``place`` is the sort key, with null IDs last.
_CONTENT_KEY = ["line", "line_check"]
_LINE_COLUMNS = [*_CONTENT_KEY, "place", "text"]
_POSITION_EXPR = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, line_no)"
_POSITION_TYPE = (
    "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint, line_no: int>"
)


@dataclass(frozen=True)
class LineMatchConfig:
    """Near-duplicate thresholds: lines of at least ``min_chars`` match if they are within ``max_edits`` edits.

    An edit is an insertion, deletion or substitution. Lengths and edits are counted in code points after trimming
    whitespace. Shorter lines must match exactly, since a few edits can turn them into unrelated lines. Blank lines
    are only paragraph separators and never match.
    """

    max_edits: int = 2
    min_chars: int = 20

    def __post_init__(self) -> None:
        if self.max_edits < 0 or self.min_chars <= 2 * self.max_edits:
            raise ValueError(
                "max_edits cannot be negative, and min_chars must be more than twice as large."
            )


def find_repeated_lines(
    docs: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    tile_lines: int = TILE_LINES,
    any_match: bool = False,
) -> DataFrame:
    """Return one row per line that matches an earlier line anywhere in the corpus, including its own document.

    The columns are the row key (``doc_id`` and ``text_hash``); ``line_no``, zero-based after splitting on line feeds;
    ``first_doc_id`` and ``first_line_no`` of the earliest matching line; and the edit ``distance`` to it. Lines are
    ordered by ``doc_id`` (nulls last), then by text hash, then by ``line_no``.

    ``any_match`` finds the same duplicates at lower cost, but the reported match may not be the earliest.
    """
    texts = keyed_texts(docs)
    hashed_lines = write_scratch(_hash_lines(texts, match))
    hits = write_scratch(_find_probe_hits(hashed_lines.frame, match))
    lines = write_scratch(
        hashed_lines.frame.selectExpr(*_CONTENT_KEY, f"{_POSITION_EXPR} AS place")
    ).frame
    hashed_lines.release()

    hit_keys = write_scratch(
        hits.frame.groupBy("line").agg(collect_set("key").alias("keys"))
    )
    hits.release()
    distinct_lines = lines.groupBy(*_CONTENT_KEY).agg(
        F.min("place").alias("place"), count("*").alias("copies")
    )
    candidates = write_scratch(
        distinct_lines.join(hit_keys.lookup, "line", "left").filter(
            "copies > 1 OR keys IS NOT NULL"
        )
    ).frame

    near_candidates = write_scratch(
        _attach_texts(candidates.dropna(subset="keys"), texts, match)
    )
    group_members = _build_candidate_groups(near_candidates.frame, tile_lines)
    near_candidates.release()
    near_matches = _find_near_matches(group_members.frame, match, tile_lines, any_match)
    exact_matches = candidates.filter("copies > 1").selectExpr(
        *_CONTENT_KEY, "place AS first", "0 AS distance"
    )
    earliest = F.min(struct("first", "distance")).alias("earliest")
    first_matches = write_scratch(
        exact_matches.unionByName(near_matches)
        .groupBy(*_CONTENT_KEY)
        .agg(earliest)
        .select(*_CONTENT_KEY, "earliest.*")
    )
    group_members.release()

    duplicates = lines.join(first_matches.lookup, _CONTENT_KEY).filter("first < place")
    return duplicates.selectExpr(
        "place.doc_id",
        "place.text_hash",
        "place.line_no",
        "first.doc_id AS first_doc_id",
        "first.line_no AS first_line_no",
        "distance",
    )


def remove_repeated_lines(
    docs: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    removed: str = "removed_lines",
) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` from ``text`` and list their numbers in column ``removed``.

    No rows are dropped. Null text stays null, and text with every line removed becomes empty. Long texts and lines
    are compared without truncation. Rows with the same ``doc_id`` and text count as one document and get the same
    result. An existing ``removed`` column is overwritten and all others are preserved. Empty input gives empty output.
    """
    duplicates = find_repeated_lines(docs, match, any_match=True)
    duplicates_by_doc = duplicates.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("line_no")).alias("numbers")
    )
    joined, annotations_col = join_annotations(
        docs, write_scratch(duplicates_by_doc), "left"
    )
    removed_line_nos = col(f"{annotations_col}.numbers")
    lines_col = unique_name("lines")
    # Wrap the split in explode, otherwise Catalyst would inline it and re-evaluate it for every line.
    split_docs = joined.withColumn(
        lines_col,
        explode(array(when(removed_line_nos.isNotNull(), split("text", "\n")))),
    )
    retained_line_nos = array_except(
        sequence(lit(0), array_size(lines_col) - 1), removed_line_nos
    )
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: col(lines_col)[line_no]), "\n"
    )
    return (
        split_docs.withColumn("text", coalesce(deduplicated_text, "text"))
        .drop(removed)
        .withColumn(removed, coalesce(removed_line_nos, array().cast("array<int>")))
        .drop(annotations_col, lines_col)
    )


def _split_and_trim_lines(text: bytes) -> list[bytes]:
    return [line.strip(WHITE_SPACE) for line in text.split(b"\n")]


def _hash_lines(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the position and content hash of each non-blank line.

    Probe ``keys`` are populated only for lines long enough for near matching, on their first occurrence in a chunk.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            records = [
                (
                    row_index,
                    line_no,
                    xxhash.xxh3_128_digest(line_bytes),
                    line_bytes.decode(errors="replace"),
                )
                for row_index, text in enumerate(
                    chunk["text"].cast(pa.binary()).to_pylist()
                )
                for line_no, line_bytes in enumerate(_split_and_trim_lines(text))
                if line_bytes
            ]
            if not records:
                continue
            row_indices, line_nos, digests, lines = zip(*records)
            line_hashes, check_hashes = (
                np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            )
            first_indices = np.sort(np.unique(line_hashes, return_index=True)[1])
            first_indices = first_indices[
                [len(lines[index]) >= match.min_chars for index in first_indices]
            ]
            keys = probe_keys(
                [lines[index] for index in first_indices], match.max_edits
            )
            key_offsets = sizes_to_offsets(
                np.bincount(first_indices, minlength=len(lines)) * keys.shape[1]
            )
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name].take(pa.array(row_indices))
                        for name in ROW_KEY
                    },
                    "line_no": pa.array(line_nos, pa.int32()),
                    "line": line_hashes,
                    "line_check": check_hashes,
                    "keys": pa.ListArray.from_arrays(
                        pa.array(key_offsets, pa.int32()), keys.ravel()
                    ),
                }
            )

    schema = "doc_id bigint, text_hash bigint, line_no int, line bigint, line_check bigint, keys array<bigint>"
    return texts.mapInArrow(hash_batches, schema)


def _find_probe_hits(hashed_lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return (``key``, ``line``) rows for both sides of each probe that hits another line's segment.

    The index stores only two lines per segment, so each probe joins to at most one row. The remaining lines are
    still reported, because every line also probes with its own segments.
    """
    segments = hashed_lines.selectExpr(
        "line", f"posexplode(slice(keys, 1, {match.max_edits + 1})) AS (segment, key)"
    )
    # Grouping by more than the join key forces a separate shuffle for the join, where skewed keys can be split.
    index = segments.groupBy("key", "segment").agg(
        F.min("line").alias("owner"), F.max("line").alias("last_owner")
    )
    probes = hashed_lines.selectExpr("line", "explode(keys) AS key")
    hits = probes.join(
        index.selectExpr("key", "owner", "owner <> last_owner AS crowded"), "key"
    )
    return hits.filter("crowded OR line <> owner").selectExpr(
        "key", "explode(array(line, owner)) AS line"
    )


def _attach_texts(
    candidates: DataFrame, texts: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Add each candidate line's ``text`` and the keys of the ``groups`` that may contain a match."""

    def trim_and_compute_keys(lines: pa.Array) -> pa.Array:
        trimmed_lines = [
            line.strip(WHITE_SPACE).decode(errors="replace")
            for line in lines.to_pylist()
        ]
        filter_keys = [alphabet_keys(text, match.max_edits) for text in trimmed_lines]
        return pa.StructArray.from_arrays(
            [pa.array(trimmed_lines), pa.array(filter_keys)], ["text", "parts"]
        )

    candidates_by_doc = candidates.groupBy("place.doc_id", "place.text_hash").agg(
        collect_list(struct(*_CONTENT_KEY, "place", "keys")).alias("wanted")
    )
    joined, annotations_col = join_annotations(
        texts, write_scratch(candidates_by_doc), "inner"
    )
    split_docs = joined.select(
        f"{annotations_col}.wanted", explode(array(split("text", "\n"))).alias("lines")
    )
    raw_line_expr = "struct(line, binary(lines[line.place.line_no]) AS raw)"
    raw_lines = split_docs.selectExpr(
        f"inline(transform(wanted, line -> {raw_line_expr}))"
    )
    enriched_lines = raw_lines.select(
        "line.*",
        arrow_udf(trim_and_compute_keys, "text string, parts array<bigint>")(
            "raw"
        ).alias("own"),
    )
    groups_expr = "flatten(transform(keys, key -> transform(own.parts, part -> xxhash64(key, part))))"
    return enriched_lines.selectExpr(
        *_CONTENT_KEY, "place", "own.text", f"{groups_expr} AS groups"
    )


def _build_candidate_groups(candidates: DataFrame, tile_lines: int) -> ScratchTable:
    """Return candidates that share a group, with ``met`` listing each such ``group`` and its number of ``blocks``.

    Matching lines usually share many groups, so groups with identical membership are deduplicated.
    """
    postings = candidates.selectExpr("line", "explode(groups) AS group")
    group_stats = postings.groupBy("group").agg(
        count("*").alias("members"),
        expr("struct(min(line), sum(cast(line AS decimal(20))))").alias("membership"),
    )
    distinct_groups = (
        group_stats.filter("members > 1")
        .groupBy("membership", "members")
        .agg(F.min("group").alias("group"))
    )
    groups = write_scratch(
        distinct_groups.selectExpr(
            "group", f"int(ceil(members / {tile_lines})) AS blocks"
        )
    )
    shared_groups = collect_set(struct("group", "blocks")).alias("met")
    groups_by_line = (
        postings.join(groups.lookup, "group").groupBy("line").agg(shared_groups)
    )
    return write_scratch(
        candidates.join(groups_by_line, "line").select(*_LINE_COLUMNS, "met")
    )


def _find_near_matches(
    group_members: DataFrame, match: LineMatchConfig, tile_lines: int, any_match: bool
) -> DataFrame:
    """Return each line's earlier near matches, if any. The earliest is always included unless ``any_match`` is set."""
    block_lines = group_members.selectExpr(*_LINE_COLUMNS, "inline(met)").withColumn(
        "block", expr("int(pmod(line_check, blocks))")
    )
    large_groups = block_lines.filter("blocks > 1")
    earliest = min_by(struct(*block_lines.columns), "place").alias("leader")
    leaders = write_scratch(
        large_groups.groupBy("group").agg(earliest).select("leader.*")
    )
    first_pass_lines = block_lines.unionByName(
        _replicate_to_other_blocks(leaders.frame)
    )
    matches = _compare_in_tiles(
        _assign_tiles(first_pass_lines, "0", asks=True, answers=True), match
    )
    if not leaders.rows:
        return matches

    first_pass_matches = write_scratch(matches).frame
    earliest_matches = first_pass_matches.groupBy(*_CONTENT_KEY).agg(
        F.min("first").alias("first")
    )
    non_leaders = large_groups.join(
        leaders.lookup.selectExpr("group", "place AS leader"), "group"
    ).filter("place > leader")
    # The leader is a group's earliest line, so the group cannot improve on a match at or before that position.
    could_improve = "first IS NULL" if any_match else "first IS NULL OR first > leader"
    unresolved = write_scratch(
        non_leaders.join(earliest_matches, _CONTENT_KEY, "left")
        .filter(could_improve)
        .select(*block_lines.columns)
    )
    if not unresolved.rows:
        return first_pass_matches
    return first_pass_matches.unionByName(
        _compare_in_tiles(
            _build_cross_block_tiles(unresolved.frame, large_groups, tile_lines), match
        )
    )


def _build_cross_block_tiles(
    unsettled: DataFrame, large_groups: DataFrame, tile_lines: int
) -> DataFrame:
    """Build tiles that pair bounded-size batches of each group's ``unsettled`` lines with its other blocks."""
    batch_counts = write_scratch(
        unsettled.groupBy("group").agg(
            expr(f"int(ceil(count(1) / {tile_lines})) AS batches")
        )
    )
    query_lines = _replicate_to_other_blocks(
        unsettled.join(batch_counts.lookup, "group")
    )
    reference_lines = large_groups.join(batch_counts.lookup, "group").withColumn(
        "batch", expr("explode(sequence(0, batches - 1))")
    )
    query_tiles = _assign_tiles(
        query_lines, "int(pmod(line, batches))", asks=True, answers=False
    )
    return query_tiles.unionByName(
        _assign_tiles(reference_lines, "batch", asks=False, answers=True)
    )


def _replicate_to_other_blocks(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "block", expr("explode(array_remove(sequence(0, blocks - 1), block))")
    )


def _assign_tiles(
    lines: DataFrame, batch_expr: str, asks: bool, answers: bool
) -> DataFrame:
    """Assign each line a ``tile`` and flag it as a query (``asks``) and/or a reference for later lines (``answers``)."""
    tile_expr = f"struct(group, block, {batch_expr} AS batch) AS tile"
    return lines.selectExpr(
        tile_expr, f"{asks} AS asks", f"{answers} AS answers", *_LINE_COLUMNS
    )


def _compare_in_tiles(tiles: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the position (``first``) and edit ``distance`` of each query line's earliest prior match in its tile."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        fields = [
            *map(first_batch.field, _CONTENT_KEY),
            first_batch.field("place").with_name("first"),
            ("distance", pa.int32()),
        ]
        rows = chain.from_iterable(
            chunk.to_pylist()
            for chunk in split_batches(chain([first_batch], batches), "text")
        )
        rows_by_tile = groupby(rows, itemgetter("tile"))
        matches = chain.from_iterable(
            _find_first_matches(tile_rows, match.max_edits)
            for _, tile_rows in rows_by_tile
        )
        for match_batch in batched(matches, 4096):
            yield pa.RecordBatch.from_pylist(list(match_batch), pa.schema(fields))

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "place")
    return sorted_tiles.mapInArrow(
        compare_partition,
        f"line bigint, line_check bigint, first {_POSITION_TYPE}, distance int",
    )


def _find_first_matches(tile_rows: Iterator[dict], max_edits: int) -> Iterator[dict]:
    """Compare each query line with the preceding reference lines in order, and yield its first match."""
    references: list[tuple[int, dict]] = []
    for row in tile_rows:
        bitmap = bigram_bitmap(row["text"])
        for reference_bitmap, reference in references if row["asks"] else ():
            if (bitmap ^ reference_bitmap).bit_count() <= 4 * max_edits:
                distance = banded_distance(row["text"], reference["text"], max_edits)
                if distance is not None:
                    yield {**row, "first": reference["place"], "distance": distance}
                    break
        if row["answers"]:
            references.append((bitmap, row))
