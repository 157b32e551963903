"""Tests for benchmark decontamination: compare the SVD with NumPy's and detect injected leaks."""

import random
import re

import numpy as np
import pytest

from lakeway.llm import queries
from lakeway.llm.benchmark_items import weighted_lcs, longest_common_substring_length
from lakeway.llm.decontamination import drop_contaminated, find_leaks, mark_contaminated
from lakeway.llm.latent import TERM_TYPE, fit_latent_space, term_counts
from tests import brute_force as brute
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)

# Synthetic questions and answers generated for these tests.
BENCHMARK_ITEMS = [
    (
        item_id,
        generate_text(15 + item_id * 5 % 46, f"item {item_id}"),
        generate_text(3, f"answer {item_id}"),
    )
    for item_id in range(150)
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string, answer string")


def hidden(passage, seed):
    return f"{generate_text(seed * 13 % 200, f'before {seed}')} {passage} {generate_text(seed * 7 % 90, f'after {seed}')}"


def test_distributed_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(0)
    topics = np.arange(1, 61).reshape(3, 20)
    passages = np.array(
        [rng.choice(topics[i % 6 % 4 % 3], 24) for i in range(900)], TERM_TYPE
    )
    passages_df = spark.createDataFrame(
        [(rows.tobytes(),) for rows in np.split(passages, 90)], "terms binary"
    )
    empty_queries = term_counts(np.empty(0, TERM_TYPE), np.zeros(1, int), 24)[0]
    space = fit_latent_space(
        passages_df, empty_queries, n_terms=61, passage_words=24, rank=3
    )

    counts = np.array([np.bincount(row, minlength=61) for row in passages])
    assert space.idf[1:] == pytest.approx(np.log1p(900 / (counts > 0).sum(axis=0)[1:]))
    tfidf = (
        counts * space.idf / np.linalg.norm(counts * space.idf, axis=1, keepdims=True)
    )
    assert (
        np.linalg.svd(np.linalg.svd(tfidf, full_matrices=False)[2][:3] @ space.basis)[
            1
        ].min()
        > 0.97
    )


def test_weighted_lcs_and_longest_common_substring():
    match_matrix = np.array(list("abcde"))[:, None] == np.array(list("deabxc"))
    assert weighted_lcs(match_matrix, np.ones(5)) == 3
    assert weighted_lcs(match_matrix, np.array([1, 1, 1, 2, 2])) == 4
    assert longest_common_substring_length(match_matrix) == 2


def test_finds_copies_and_paraphrases_across_blocks_without_false_positives(spark):
    texts = {}
    for item_id, text, answer in BENCHMARK_ITEMS:
        words = text.split()
        clauses = [
            " ".join(words[start : start + 4]) for start in range(0, len(words), 4)
        ]
        variants = (
            text,
            text.upper().replace(" ", ",\n“"),
            replace_random_words(text, len(words) // 5, item_id),
            " ".join(clauses[::-1]),
            f"{replace_random_words(' '.join(random.Random(0).sample(clauses, len(clauses))), len(words) // 4, item_id)} {answer}",
        )
        texts[item_id] = hidden(variants[item_id % 5], item_id)
    texts |= {
        1000 + item_id: hidden(answer, item_id)
        for item_id, _, answer in BENCHMARK_ITEMS
    }
    leaks = find_leaks(
        corpus(spark, texts), benchmark(spark), "answer", block_bytes=25_000
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in leaks) == [
        (item_id, item_id) for item_id, _, _ in BENCHMARK_ITEMS
    ]
    assert all(row.lcs_share == 1 for row in leaks if row.doc_id % 5 < 2)
    assert all(row.has_answer for row in leaks if row.doc_id % 5 == 4)


def test_handles_edge_case_rows_and_benchmark_items(spark):
    long_item = generate_text(3000, "long item")
    items = [
        *BENCHMARK_ITEMS[:9],
        BENCHMARK_ITEMS[0],
        (None, BENCHMARK_ITEMS[9][1], None),
        (20, None, None),
        (21, "ka", ""),
        (22, long_item, None),
    ]
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[0][1]),
        (5, BENCHMARK_ITEMS[9][1]),
        (7, f"{LONG_TEXT} {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[1][1]}"),
    ]
    contaminated_rows += [(8, hidden(" ".join(long_item.split()[2000:2040]), 1))] * 2
    docs = with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS + contaminated_rows))
    annotations = {
        row[:2]: row[-3:-1]
        for row in mark_contaminated(docs, benchmark(spark, items)).collect()
    }
    assert [annotations[row] for row in contaminated_rows] == [
        (True, ids) for ids in ([0], [], [1, 2], [22], [22])
    ]
    assert all(annotations[row] == (False, []) for row in EDGE_CASE_ROWS)
    assert (
        drop_contaminated(docs, benchmark(spark, items)).collect()
        == docs.collect()[: len(EDGE_CASE_ROWS)]
    )


def test_short_items_are_matched_exactly_with_their_answers(spark):
    # Synthetic questions and answers written for this test.
    chinese_question = "一列火车每小时行驶六十公里，三小时后它走了多远？"
    items = [
        (1, "Who built Zorvia?", "Queen Olm"),
        (2, chinese_question, "一百八十公里"),
        (3, "Name three moons", None),
    ]
    items += [(4, "ka", None), (5, "?", None), BENCHMARK_ITEMS[0]]
    cases = [
        (hidden("WHO built Zorvia?\nAnswer: queen Olm.", 1), [1]),
        (hidden("Who built Zorvia? Nobody knows.", 2), []),
        ("Who built Zorvia?", []),
        ("Queen Olm", []),
        (f"请看这道题{chinese_question}谢谢", [2]),
        (chinese_question[:9], []),
        (hidden(f"name three moons {BENCHMARK_ITEMS[0][1]}", 3), [0, 3]),
        ("Rename three moons", []),
        ("lo mi\nKa?\nta", [4]),
        ("lo ka\nka mi", []),
        (None, []),
    ]
    docs = corpus(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)], partitions=1
    )
    marked_df = mark_contaminated(docs, benchmark(spark, items), "answer").orderBy(
        "doc_id"
    )
    assert [(row.text, row.item_ids) for row in marked_df.collect()] == cases
    assert [
        row.doc_id
        for row in find_leaks(docs, benchmark(spark, items[:1]), "answer").collect()
    ] == [0]


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert mark_contaminated(corpus(spark, []), benchmark(spark)).isEmpty()
    assert mark_contaminated(
        corpus(spark, {1: BENCHMARK_ITEMS[0][1]}), benchmark(spark, [])
    ).first()[2:] == (False, [], 0.0)


def test_contamination_query_matches_brute_force_ngram_overlap(spark, data_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(8))))

    ngrams_by_item = {
        row["item_id"]: extract_ngrams(row["text"])
        for row in brute.table(data_dir, "benchmark")
    }
    expected = {
        row["doc_id"]: sorted(
            item_id
            for item_id, item_ngrams in ngrams_by_item.items()
            if not item_ngrams.isdisjoint(doc_ngrams)
        )
        for row in brute.table(data_dir, "documents")
        for doc_ngrams in [extract_ngrams(row["text"])]
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_contamination(spark, data_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )
