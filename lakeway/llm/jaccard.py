"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Under any global ordering of shingles, the *prefixes* of two similar sets share at least one shingle. Each ordering
therefore gives a prefix filter with no false negatives, and a pair must pass all of them (Rong et al., 2013):

1. Ascending hash. A set with too few shared shingles in an extended prefix (Wang et al., 2012) has no match.
   This needs no statistics and prunes most of a corpus.
2. Ascending frequency among the remaining sets. Sets that share a prefix shingle form a *bucket*.
3. Ascending and descending hash, applied to each candidate pair from a bucket before its full sets are compared.

A bucket is never expanded into all its pairs. Instead, a few pivots are compared with its other members and matches
are merged into connected components, whose members need no further comparison. This repeats with more pivots until
no cross-component pairs remain to be compared, so the groups are identical to those of an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lakeway.llm.arrays import sizes_to_offsets, split_batches, run_starts
from lakeway.llm.corpus import ROW_KEY, join_annotations, keyed_texts, exclude_rows
from lakeway.llm.words import Words, hash_ngrams
from lakeway.operators.graph.components import connected_components
from lakeway.parallel import task_count
from lakeway.workspace import MaterializedResult, ScratchTable, write_scratch

# The first filter extends the prefix by the set size divided by this value.
_PREFIX_EXTENSION = 14
# Number of 64-bit words in a set's parity bitmap. Hamming distance is a lower bound on the sets' symmetric difference.
_BITMAP_WORDS = 16
# Larger buckets and their pivots are split into blocks. Each pivot block is compared with each member block.
BLOCK_MEMBERS = 1024
# Minimum and maximum rows per task.
_BLOCK_ROWS_PER_TASK = (2_000, 100_000)
_PIVOTS_PER_BATCH = 32
_INITIAL_PIVOTS = 2
_PIVOT_GROWTH = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles have a Jaccard index >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, after ASCII lowercasing."""
        words = Words.of(pc.ascii_lower(texts))
        shingles, offsets = hash_ngrams(
            words.hashes(), words.bounds, self.shingle_words, keep_short=True
        )
        sorted_shingles = (
            np.sort(shingles[start:end].view(np.int64))
            for start, end in pairwise(offsets)
        )
        return [shingles[run_starts(shingles)] for shingles in sorted_shingles]

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap for a set of ``size`` to match, which is also a matching set's minimum size."""
        numer, denom = self.ratio
        return -(-size * numer // denom)

    def prefix_sql(self, size: str) -> str:
        """Return a SQL expression for a set's prefix length."""
        numer, denom = self.ratio
        return f"int({size} * {denom - numer} div {denom} + 1)"

    def linked_sql(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether two sets sharing ``overlap`` shingles meet the threshold."""
        numer, denom = self.ratio
        return f"({overlap}) * {numer + denom}L >= ({size} + {other_size}) * {numer}L"


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row of ``docs``.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, including its own. Words are split on
    ASCII whitespace, and shingles are compared by 64-bit hash. A text shorter than a shingle produces a single
    shingle of all its words. Null or empty texts have no shingles and never match. Long texts are not truncated.
    Duplicate rows match like any other copies, and null ids are ignored when choosing the component id. Other columns
    are ignored, and empty input produces empty output.
    """
    groups = _assign_groups(docs, similarity)
    return groups.selectExpr(
        "doc_id", "n_shingles", "head.doc_id AS component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the representative row of each group from ``find_near_duplicate_groups``, unchanged.

    Among rows with the same ``doc_id`` and text, an arbitrary one is kept.
    """
    is_head = expr(
        "bool_and(doc_id <=> head.doc_id AND text_hash = head.text_hash) AS is_head"
    )
    matched = _assign_groups(docs, similarity).filter("component_size > 1")
    keys = matched.groupBy(*ROW_KEY).agg(is_head, F.count("*").alias("n"))
    duplicate_keys = write_scratch(
        keys.filter("n > 1 OR NOT is_head").drop("n"),
        repeated_heads=count_if("is_head"),
    )
    deduplicated = exclude_rows(docs, duplicate_keys)
    if not duplicate_keys.metrics["repeated_heads"]:
        return deduplicated
    duplicates, key_col = join_annotations(docs, duplicate_keys, "inner")
    return deduplicated.union(
        duplicates.filter(f"{key_col}.is_head").dropDuplicates([key_col]).drop(key_col)
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from documents to their sets.

    The first DataFrame has ``doc_id`` and ``other_id``, the minimum ids of two matching sets, and their ``jaccard``
    index. The second maps each row's ``doc_id`` to its ``representative``, the minimum id with the same set.

    The number of pairs is quadratic in the size of a near-duplicate group, so use ``find_near_duplicate_groups``
    unless the pairs themselves are needed. Edge cases are handled as in that function.
    """
    rows, sets = _build_distinct_sets(docs, similarity)
    members = _build_buckets(sets.frame, similarity)
    members_with_stats = members.frame.join(
        write_scratch(_find_unresolved_buckets(members.frame)).lookup, "bucket"
    )
    pairs = _generate_candidate_pairs(
        members_with_stats.withColumn("pivot", lit(True)), similarity
    )
    edges = write_scratch(_verified(pairs.frame, sets.frame, similarity))
    for table in (members, pairs, sets):
        table.release()
    doc_ids = write_scratch(
        rows.frame.groupBy("vertex").agg(F.min("doc_id").alias("representative"))
    ).lookup
    doc_pairs = edges.frame.join(doc_ids.toDF("source", "a"), "source").join(
        doc_ids.toDF("target", "b"), "target"
    )
    return (
        doc_pairs.selectExpr(
            "if(b < a, b, a) AS doc_id", "if(b < a, a, b) AS other_id", "jaccard"
        ),
        rows.frame.join(doc_ids, "vertex").select("doc_id", "representative"),
    )


def _build_distinct_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[ScratchTable, ScratchTable]:
    """Return the row-to-``vertex`` mapping and the full shingle sets of the vertices that pass the first filter."""
    texts = keyed_texts(docs)
    sketches = write_scratch(
        _compute_sketches(texts, similarity).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rows = _assign_set_vertices(sketches.frame)
    candidates = _filter_candidates(sketches.frame, rows.frame)
    sketches.release()
    return rows, write_scratch(_build_shingle_sets(texts, candidates, similarity))


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``n_shingles``, group representative's key (``head``) and ``component_size``."""
    rows, sets = _build_distinct_sets(docs, similarity)
    components = _find_components(
        _build_buckets(sets.frame, similarity), sets.frame, similarity
    )
    sets.release()

    labelled = rows.frame.join(components.lookup, "vertex", "left").withColumns(
        {
            "component": coalesce("component", "vertex"),
            "own": expr("struct(doc_id IS NULL, doc_id, text_hash)"),
        }
    )
    representatives = labelled.groupBy("component").agg(
        F.min("own").alias("head"), F.count("*").alias("members")
    )
    # Materialise first, so the join is either a broadcast or a plain shuffle whose skewed partitions can be split.
    return labelled.join(
        write_scratch(representatives.filter("members > 1")).lookup, "component", "left"
    ).selectExpr(
        *ROW_KEY,
        "n_shingles",
        "coalesce(head, own) AS head",
        "coalesce(members, 1) AS component_size",
    )


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = sizes_to_offsets(np.array([len(row) for row in rows]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(rows))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's set ``digest``, extended ``prefix`` and the prefix overlap ``needed`` for a match."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            sets = similarity.sets(chunk["text"])
            sizes = np.array([len(shingles) for shingles in sets])
            min_overlaps = similarity.least_overlap(sizes)
            prefix_lengths = sizes - min_overlaps + 1 + sizes // _PREFIX_EXTENSION
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in ROW_KEY},
                    "n_shingles": sizes,
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                        mask=sizes == 0,
                    ),
                    "prefix": _to_list_array(
                        [
                            shingles[:length]
                            for shingles, length in zip(sets, prefix_lengths)
                        ]
                    ),
                    "needed": 1 + min_overlaps // _PREFIX_EXTENSION,
                }
            )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, prefix array<bigint>, needed bigint"
    return texts.mapInArrow(sketch_batches, schema)


def _assign_set_vertices(sketches: DataFrame) -> ScratchTable:
    """Assign each row a ``vertex``: the minimum ``row`` with an identical shingle set."""
    by_digest = sketches.dropna(subset="digest").groupBy("digest")
    digest_stats = by_digest.agg(F.min("row").alias("first"), F.count("*").alias("n"))
    duplicate_digests = write_scratch(digest_stats.filter("n > 1").drop("n"))
    joined = sketches.join(duplicate_digests.lookup, "digest", "left")
    return write_scratch(
        joined.selectExpr(
            *ROW_KEY, "n_shingles", "row", "coalesce(first, row) AS vertex"
        )
    )


def _filter_candidates(sketches: DataFrame, rows: DataFrame) -> ScratchTable:
    """Return the row key and ``vertex`` of each distinct set that passes the first filter."""
    duplicates = write_scratch(rows.filter("row <> vertex").select("row"))
    distinct = sketches.filter("n_shingles > 0").join(
        duplicates.lookup, "row", "left_anti"
    )
    unshared_counts = (
        distinct.selectExpr("explode(prefix) AS shingle", "row")
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("row").alias("row"))
        .filter("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("private"))
    )
    stats = distinct.selectExpr(*ROW_KEY, "row", "size(prefix) - needed AS spare").join(
        unshared_counts, "row", "left"
    )
    return write_scratch(
        stats.filter("coalesce(private, 0) <= spare").selectExpr(
            *ROW_KEY, "row AS vertex"
        )
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: MaterializedResult, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate's ``vertex``, ``size``, ``shingles`` and ``bitmap``."""
    n_bits = 64 * _BITMAP_WORDS

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            sets = similarity.sets(chunk["text"])
            parities = (
                np.bincount(shingles % n_bits, minlength=n_bits) & 1
                for shingles in sets
            )
            bitmaps = [np.packbits(parity).view(np.int64) for parity in parities]
            sizes = [len(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "vertex": chunk["vertex"],
                    "size": sizes,
                    "shingles": _to_list_array(sets),
                    "bitmap": _to_list_array(bitmaps),
                }
            )

    joined, candidate_col = join_annotations(texts, candidates, "inner")
    candidate_texts = joined.select(f"{candidate_col}.vertex", "text").dropDuplicates(
        ["vertex"]
    )
    return candidate_texts.mapInArrow(
        shingle_batches,
        "vertex bigint, size bigint, shingles array<bigint>, bitmap array<bigint>",
    )


def _build_buckets(sets: DataFrame, similarity: SimilarityConfig) -> ScratchTable:
    """Bucket sets by frequency-ordered prefix shingle, with ``left`` as the suffix length starting at that shingle.

    Near-duplicates share many prefix shingles, so buckets with identical members are deduplicated. The overlap of two
    sets is bounded by their suffix lengths in their first common bucket, and the smaller set's suffix must be long
    enough to match a set of its own size (Xiao et al., 2008). Buckets without such a member are dropped, as are
    members whose suffix is too short to match even the smallest set in the bucket.
    """
    occurrences = sets.selectExpr("vertex", "explode(shingles) AS shingle")
    shared = write_scratch(
        occurrences.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    rarest_first = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    ordered = (
        occurrences.join(shared.frame, "shingle")
        .groupBy("vertex")
        .agg(rarest_first.alias("shared"))
    )
    # Shingles unique to a set sort first, so they count towards the prefix length.
    prefix_expr = f"slice(shared, 1, int(greatest({similarity.prefix_sql('size')} - (size - size(shared)), 0)))"
    postings = write_scratch(
        ordered.join(sets.select("vertex", "size"), "vertex")
        .selectExpr(
            "vertex",
            "size",
            "size(shared) AS n_shared",
            f"posexplode({prefix_expr}) AS (place, bucket)",
        )
        .selectExpr("bucket", "vertex", "size", "n_shared - place AS left")
    )
    shared.release()

    bucket_stats = postings.frame.groupBy("bucket").agg(
        F.count("*").alias("members"),
        expr("struct(bit_xor(xxhash64(vertex)), bit_xor(xxhash64(1, vertex)))").alias(
            "membership"
        ),
        F.sum("left").alias("left"),
        F.min("size").alias("smallest"),
        expr(f"bool_or({similarity.linked_sql('left', 'size', 'size')})").alias(
            "promising"
        ),
    )
    by_membership = bucket_stats.filter("members > 1 AND promising").groupBy(
        "membership"
    )
    earliest = by_membership.agg(
        max_by("bucket", "left").alias("bucket"), F.min("smallest").alias("smallest")
    )
    buckets = write_scratch(earliest.drop("membership"))
    candidates = postings.frame.join(buckets.lookup, "bucket").filter(
        similarity.linked_sql("left", "size", "smallest")
    )
    members = candidates.drop("smallest").join(
        sets.select("vertex", "bitmap"), "vertex"
    )
    members_table = write_scratch(members.withColumn("component", col("vertex")))
    postings.release()
    return members_table


def _find_components(
    members_table: ScratchTable, sets: DataFrame, similarity: SimilarityConfig
) -> MaterializedResult:
    """Return the ``component`` of every ``vertex`` with at least one match, given the members of all buckets."""
    members = members_table.frame
    columns = members_table.frame.columns
    components = MaterializedResult(
        members.sparkSession.createDataFrame(
            [], "vertex bigint, component bigint"
        ).limit(0),
        0,
        0,
        {},
    )
    for step in count():
        unresolved = write_scratch(_find_unresolved_buckets(members))
        if not unresolved.rows:
            members_table.release()
            return components
        is_pivot = _is_pivot(step).alias("pivot")
        flagged = write_scratch(
            members.join(unresolved.lookup, "bucket").select(
                *columns, "blocks", is_pivot
            )
        )
        members_table.release()
        members_table = flagged
        members = flagged.frame.filter("NOT pivot").select(*columns)
        pairs = _generate_candidate_pairs(flagged.frame, similarity)
        if not pairs.rows:
            continue
        edges = write_scratch(
            _verified(pairs.frame, sets, similarity)
            .select("source", "target")
            .distinct()
        )
        pairs.release()
        if edges.rows:
            merges = connected_components(edges)
            components = write_scratch(
                _relabel_components(components.frame, merges)
                .unionByName(merges.frame)
                .distinct()
            )
            members = _relabel_components(members, merges)


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets whose members span more than one component.

    ``main`` is the largest component, ``leader`` is its representative, and ``outsiders`` counts members outside it.
    Ties go to the member with the least unique text, which is the most likely original among near-duplicates.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"),
        expr("max(struct(left / size, vertex))").alias("leader"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        expr("max(struct(members, leader, component))").alias("largest"),
        F.sum("members").alias("members"),
    )
    return buckets.filter("members > largest.members").selectExpr(
        "bucket",
        "largest.component AS main",
        "largest.leader.vertex AS leader",
        "members - largest.members AS outsiders",
        f"int(ceil(members / {BLOCK_MEMBERS})) AS blocks",
    )


def _is_pivot(step: int) -> Column:
    """Select each bucket's ``leader`` at step 0, then a growing sample outside ``main``, consistent across buckets."""
    if step == 0:
        return expr("vertex = leader")
    hash_fraction = pmod(xxhash64("vertex", lit(step)), lit(1 << 40)) / (1 << 40)
    return expr("component <> main") & (
        hash_fraction * col("outsiders") < float(_INITIAL_PIVOTS * _PIVOT_GROWTH**step)
    )


def _generate_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> ScratchTable:
    """Pair each pivot with members of other components in its bucket, pruning by size and bitmap."""
    counts = members.groupBy("bucket", "blocks").agg(
        F.count("*").alias("n"), count_if("pivot").alias("pivots")
    )
    total_rows = expr("sum(n * pivot_blocks + pivots * blocks)")
    buckets = write_scratch(
        counts.selectExpr("*", f"int(ceil(pivots / {BLOCK_MEMBERS})) AS pivot_blocks"),
        work=total_rows,
    )
    joined = members.join(
        buckets.lookup.filter("pivots > 0").select("bucket", "pivot_blocks"), "bucket"
    )
    columns = ("bucket", "vertex", "component", "size", "left", "bitmap", "pivot")
    pivot_rows = joined.filter("pivot").selectExpr(
        *columns,
        "pmod(hash(vertex), pivot_blocks) AS pivot_block",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    member_rows = joined.selectExpr(
        *columns, "explode(sequence(0, pivot_blocks - 1))", "pmod(hash(vertex), blocks)"
    )
    replicated = pivot_rows.withColumn("asks", lit(True)).union(
        member_rows.withColumn("asks", lit(False))
    )

    def compare_block(block: pa.Table) -> pa.Table:
        return _propose_in_block(block, similarity)

    # Blocks are small but compute-heavy, so their partitions must not be coalesced by size.
    n_tasks = task_count(
        members.sparkSession, buckets.metrics["work"] or 0, *_BLOCK_ROWS_PER_TASK
    )
    key = ("bucket", "pivot_block", "block")
    schema = "pivot bigint, member bigint, target bigint, source bigint"
    return write_scratch(
        replicated.repartition(n_tasks, *key)
        .groupBy(*key)
        .applyInArrow(compare_block, schema)
        .distinct()
    )


def _propose_in_block(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare probe rows (``asks``) with the other rows, reading bitmaps only for pairs that pass the size filter."""
    numer, denom = similarity.ratio
    columns = ("vertex", "component", "size", "left", "pivot", "asks")
    vertex, component, size, suffix_length, is_pivot, is_probe = (
        block[name].to_numpy() for name in columns
    )
    bitmaps = (
        pc.list_flatten(block["bitmap"])
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, _BITMAP_WORDS)
    )
    max_match_size = suffix_length * (numer + denom) // numer - size
    pivots = np.flatnonzero(is_probe)
    members = np.flatnonzero(~is_probe)
    candidates = [np.empty((2, 0), int)]
    for start in range(0, len(pivots), _PIVOTS_PER_BATCH):
        a = pivots[start : start + _PIVOTS_PER_BATCH, None]
        b = members
        eligible = (component[a] != component[b]) & (
            ~is_pivot[b] | (vertex[a] < vertex[b])
        )
        row, column = np.nonzero(
            eligible & (size[a] <= max_match_size[b]) & (size[b] <= max_match_size[a])
        )
        a, b = a[row, 0], b[column]
        size_sum = size[a] + size[b]
        hamming = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(axis=1, dtype=np.int64)
        candidates.append(
            np.stack([a, b])[
                :, (size_sum - hamming) // 2 * (numer + denom) >= size_sum * numer
            ]
        )
    a, b = np.concatenate(candidates, axis=1)
    return pa.table(
        {
            "pivot": vertex[a],
            "member": vertex[b],
            "target": component[a],
            "source": component[b],
        }
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the components and ``jaccard`` index of pairs that pass both hash-order filters and meet the threshold."""
    vertices = write_scratch(
        pairs.selectExpr("explode(array(pivot, member)) AS vertex").distinct()
    )
    sets = sets.join(vertices.lookup, "vertex", "left_semi")
    paired_sets = pairs.join(
        sets.selectExpr("vertex AS member", "shingles AS b"), "member"
    ).join(sets.selectExpr("vertex AS pivot", "shingles AS a"), "pivot")
    prefix_len_a, prefix_len_b = (
        similarity.prefix_sql(f"bigint(size({side}))") for side in "ab"
    )
    conditions = (
        f"arrays_overlap(slice(a, 1, {prefix_len_a}), slice(b, 1, {prefix_len_b}))",
        f"arrays_overlap(slice(a, -{prefix_len_a}, {prefix_len_a}), slice(b, -{prefix_len_b}, {prefix_len_b}))",
        similarity.linked_sql("size(array_intersect(a, b))", "size(a)", "size(b)"),
    )
    jaccard = "size(array_intersect(a, b)) / size(array_union(a, b)) AS jaccard"
    return paired_sets.filter(" AND ".join(conditions)).selectExpr(
        "source", "target", jaccard
    )


def _relabel_components(frame: DataFrame, merges: MaterializedResult) -> DataFrame:
    joined = frame.join(merges.lookup.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
