"""Tests for near-duplicate clustering, validated against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from lakeway.llm import jaccard, queries
from lakeway.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests import brute_force as brute
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)


def compute_expected_clusters(texts, shingle_size, threshold):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets[doc_id] = {
            hash(tuple(words[i : i + shingle_size]))
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    edges = [
        (a, b, 0, 0)
        for (a, x), (b, y) in combinations(
            sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
        )
        if x
        and denominator * len(x) >= numerator * len(y)
        and (numerator + denominator) * len(x & y) >= numerator * (len(x) + len(y))
    ]
    clusters = brute.strongly_connected_components(texts, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(cluster), len(cluster))
        for doc_id, cluster in clusters.items()
    ]


def assign_random_ids(texts):
    return dict(zip(random.Random(0).sample(range(10 * len(texts)), len(texts)), texts))


def test_clusters_match_brute_force_for_near_duplicates_chains_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 50)
    base_text = generate_text(150, "family")
    passage = generate_text(120, "passage")
    texts = [replace_random_words(base_text, 1 + i % 5, i) for i in range(260)] + [
        base_text.upper()
    ] * 80
    texts += [f"{passage} {generate_text(3 + i % 25, i)}" for i in range(120)]
    chain_text = generate_text(200, "chain")
    texts += [
        chain_text := replace_random_words(chain_text, 3, step) for step in range(30)
    ]
    texts += [
        "one",
        "ONE\n",
        "one two",
        "two one",
        "É a",
        "é a",
        "a a a a a",
        "a a a a",
        None,
        "",
        " ",
    ]
    texts = assign_random_ids(texts)
    assert_rows_equal(
        find_near_duplicate_groups(corpus(spark, texts), SimilarityConfig(4, 0.85)),
        compute_expected_clusters(texts, 4, "0.85"),
    )


def test_small_sets_with_many_pairs_exactly_at_threshold(spark):
    rng = random.Random(3)
    texts = assign_random_ids(
        [
            " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 9)))
            for _ in range(300)
        ]
    )
    assert_rows_equal(
        find_near_duplicate_groups(corpus(spark, texts), SimilarityConfig(1, 0.6)),
        compute_expected_clusters(texts, 1, "0.6"),
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(4)
    shingle_sets = {
        doc_id: frozenset(rng.sample("abcdefghijkl", rng.randint(1, 8)))
        for doc_id in range(200)
    }
    first_id_by_set = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    scored_pairs = (
        (*sorted((first_id_by_set[a], first_id_by_set[b])), len(a & b) / len(a | b))
        for a, b in combinations(first_id_by_set, 2)
    )
    texts = {doc_id: " ".join(shingles) for doc_id, shingles in shingle_sets.items()}
    pairs_df, membership_df = find_similar_pairs(
        corpus(spark, texts), SimilarityConfig(1, 0.75)
    )
    assert_rows_equal(pairs_df, [pair for pair in scored_pairs if pair[2] >= 0.75])
    assert_rows_equal(
        membership_df,
        [
            (doc_id, first_id_by_set[shingles])
            for doc_id, shingles in shingle_sets.items()
        ],
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    texts = {
        doc_id: replace_random_words(generate_text(200, "large"), 1, doc_id)
        for doc_id in range(1500)
    }
    assert find_near_duplicate_groups(corpus(spark, texts)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(candidate_counts) < 4 * len(texts)


def test_buckets_exclude_documents_that_cannot_reach_threshold(spark):
    similarity = SimilarityConfig(1, 0.85)
    shared_text = " ".join(f"shared{i}" for i in range(89))
    texts = {
        doc_id: " ".join([shared_text, *(f"own{doc_id}.{i}" for i in range(11))])
        for doc_id in range(300)
    }
    suffix = " ".join(f"ending{i}" for i in range(10))
    texts |= {
        doc_id: f"{shared_text} {suffix} own{doc_id}" for doc_id in range(300, 310)
    }
    # Make the suffix shingles the most frequent, so the near duplicates share bucket keys with the below-threshold texts.
    texts |= {doc_id: f"{suffix} own{doc_id}" for doc_id in range(310, 620)}
    _, shingle_sets = jaccard._build_distinct_sets(corpus(spark, texts), similarity)
    members_df = jaccard._build_buckets(shingle_sets.frame, similarity).frame
    assert members_df.filter("size = 100").select("vertex").distinct().count() == 10


def test_block_size_is_bounded_without_losing_pairs(spark, monkeypatch):
    original_propose = jaccard._propose_in_block

    def propose_with_size_check(block, similarity):
        assert len(block) <= 80
        return original_propose(block, similarity)

    monkeypatch.setattr(jaccard, "BLOCK_MEMBERS", 20)
    monkeypatch.setattr(jaccard, "_propose_in_block", propose_with_size_check)
    pairs_df, _ = find_similar_pairs(
        corpus(
            spark,
            {
                doc_id: f"{generate_text(100, 'blocks')} own{doc_id}"
                for doc_id in range(120)
            },
        )
    )
    assert_rows_equal(
        pairs_df.select("doc_id", "other_id"), list(combinations(range(120), 2))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, f"{LONG_TEXT} tail"),
        (9, generate_text(35, "no id").upper()),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    expected = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (4, 4),
        (5, 5),
        (5, 5),
        (None, 9),
        (None, None),
        (-7, -7),
    ]
    assert_rows_equal(
        find_near_duplicate_groups(docs).select("doc_id", "component_id"),
        [*expected, (2**62, 8), (8, 8), (9, 9)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(rows) - Counter(
        row[:2] for row in deduplicated_df.collect()
    ) == Counter(EDGE_CASE_ROWS[i] for i in (3, 7, -1))


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in brute.table(data_dir, "documents")}
    assert_rows_equal(
        queries.near_duplicates(spark, data_dir),
        compute_expected_clusters(texts, 4, "0.85"),
    )
