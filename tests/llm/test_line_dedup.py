"""Tests for line deduplication, validated against brute-force pairwise edit distances."""

import random
import string
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeway.llm import line_dedup, queries
from lakeway.llm.edit_distance import (
    alphabet_keys,
    banded_distance,
    bigram_bitmap,
    probe_keys,
)
from lakeway.llm.line_dedup import (
    LineMatchConfig,
    find_repeated_lines,
    remove_repeated_lines,
)
from tests import brute_force as brute
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    with_conflicting_columns,
)

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=400
)


def levenshtein(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def apply_random_edits(line, edit_count, rng, alphabet="abé😀"):
    for _ in range(edit_count):
        pos = rng.randrange(len(line))
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(alphabet), line[pos] + rng.choice(alphabet)])
            + line[pos + 1 :]
        )
    return line


@deterministic_settings
@given(st.text("ab😀", max_size=10), st.text("ab😀", max_size=10), st.integers(0, 5))
def test_banded_distance_matches_full_levenshtein(left, right, max_edits):
    distance = levenshtein(left, right)
    assert banded_distance(left, right, max_edits) == (
        distance if distance <= max_edits else None
    )


@deterministic_settings
@given(st.text("abcdeé😀", min_size=14, max_size=90), st.integers(0, 4), st.integers())
def test_candidate_filters_have_no_false_negatives(line, max_edits, seed):
    shorter, longer = sorted(
        [line, apply_random_edits(line, max_edits, random.Random(seed))], key=len
    )
    index_keys, lookup_keys = probe_keys([shorter, longer], max_edits)
    assert set(index_keys[: max_edits + 1]) & set(lookup_keys)
    assert set(alphabet_keys(shorter, max_edits)) & set(
        alphabet_keys(longer, max_edits)
    )
    assert (bigram_bitmap(shorter) ^ bigram_bitmap(longer)).bit_count() <= 4 * max_edits


def compute_expected_duplicates(texts, match):
    """Compute the expected duplicate lines with DuckDB. Texts must be ASCII because DuckDB counts edits in bytes."""
    rows = [
        {"doc_id": doc_id, "line_no": line_no, "line": line.strip()}
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
        if line.strip()
    ]
    sql = f"""
        SELECT b.doc_id, b.line_no, unnest(min({{'d': a.doc_id, 'l': a.line_no, 'e': levenshtein(a.line, b.line)}}))
        FROM lines a JOIN lines b ON (a.doc_id, a.line_no) < (b.doc_id, b.line_no)
        WHERE levenshtein(a.line, b.line) <= {match.max_edits}
            AND (a.line = b.line OR least(len(a.line), len(b.line)) >= {match.min_chars})
        GROUP BY b.doc_id, b.line_no"""
    return duckdb.from_arrow(pa.Table.from_pylist(rows)).query("lines", sql).fetchall()


@pytest.mark.parametrize(
    "match, tile_lines", [(LineMatchConfig(), 8), (LineMatchConfig(3, 12), 1024)]
)
def test_finds_duplicates_among_edited_and_templated_lines(spark, match, tile_lines):
    rng = random.Random(1)
    lines = [
        apply_random_edits(
            generate_text(rng.choice([2, 4, 8]), rng.randrange(25)),
            rng.randrange(5),
            rng,
            "xyz",
        )
        for _ in range(400)
    ]
    lines += [
        f"Posted in the forum as message {rng.randrange(10**5)}" for _ in range(150)
    ]
    lines += ["  A line that a third of all pages have\r"] * 150 + ["", "short"] * 10
    rng.shuffle(lines)
    texts = {100 - i: "\n".join(lines[i::60]) for i in range(60)}
    duplicates_df = find_repeated_lines(corpus(spark, texts), match, tile_lines)
    assert_rows_equal(
        duplicates_df.drop("text_hash"), compute_expected_duplicates(texts, match)
    )


def test_comparison_cost_scales_linearly_with_cluster_size(spark, monkeypatch):
    tile_row_counts = []
    original_compare = line_dedup._compare_in_tiles

    def compare_spy(tiles, match):
        tile_row_counts.append(tiles.count())
        return original_compare(tiles, match)

    monkeypatch.setattr(line_dedup, "_compare_in_tiles", compare_spy)
    rng = random.Random(2)
    base_line = generate_text(8, "family")
    cost_per_line = {}
    for size in (150, 600):
        texts = {
            doc_id: apply_random_edits(base_line, 1, rng, string.ascii_letters)
            for doc_id in range(size)
        }
        duplicates_df = find_repeated_lines(corpus(spark, texts), tile_lines=8)
        assert_rows_equal(
            duplicates_df.drop("text_hash"),
            compute_expected_duplicates(texts, LineMatchConfig()),
        )
        cost_per_line[size] = sum(tile_row_counts) / size
        tile_row_counts.clear()
    assert cost_per_line[600] < 1.25 * cost_per_line[150]


def test_any_match_finds_same_duplicates_and_reports_valid_matches(spark):
    rng = random.Random(3)
    texts = {
        doc_id: f"Posted in the forum as message {rng.randrange(10**5)}"
        for doc_id in range(400)
    }
    duplicates = find_repeated_lines(
        corpus(spark, texts), tile_lines=8, any_match=True
    ).collect()
    assert sorted(row.doc_id for row in duplicates) == sorted(
        row[0] for row in compute_expected_duplicates(texts, LineMatchConfig())
    )
    assert all(row.first_doc_id < row.doc_id for row in duplicates)
    assert all(
        levenshtein(texts[row.doc_id], texts[row.first_doc_id]) == row.distance <= 2
        for row in duplicates
    )


def test_deduplicates_short_lines_by_exact_match_and_keeps_blank_lines(spark):
    texts = {1: "Home\n\nYes.\n×\nYes.", 2: " Home\r\n\nYet.\n \n×", 3: "Home\nHome"}
    expected = [(1, "Home\n\nYes.\n×", [4]), (2, "\nYet.\n ", [0, 4]), (3, "", [0, 1])]
    assert (
        sorted(map(tuple, remove_repeated_lines(corpus(spark, texts)).collect()))
        == expected
    )


def test_handles_edge_case_rows(spark):
    base_line = generate_text(9, "own")
    long_line = LONG_TEXT[:200_000].replace("\n", " ")
    extra_rows = [
        (6, f"{base_line}\n\nshort\n{base_line}é\nshort\n{EDGE_CASE_ROWS[3][1]}"),
        (7, long_line),
        (8, f"x{long_line}y"),
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*EDGE_CASE_ROWS, *extra_rows, (None, EDGE_CASE_ROWS[5][1])])
    )
    result_df = remove_repeated_lines(docs)
    assert sorted(result_df.columns) == sorted(docs.columns)
    expected = [(*row, ()) for row in (*EDGE_CASE_ROWS, extra_rows[1])]
    expected += [
        (6, f"{base_line}\n\nshort", (3, 4, 5)),
        (8, "", (0,)),
        (None, "", (0,)),
    ]
    assert Counter(
        (row.doc_id, row.text, tuple(row.removed_lines)) for row in result_df.collect()
    ) == Counter(expected)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert remove_repeated_lines(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        LineMatchConfig(max_edits=3, min_chars=6)


def test_line_dedup_query_keeps_only_first_occurrences_and_unique_lines(
    spark, data_dir
):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"]) for row in brute.table(data_dir, "documents")
        )
    )
    lines_by_length, seen, expected = {}, set(), []
    for doc_id, text in texts.items():
        retained_lines = []
        for raw_line in (text or "").split("\n"):
            line = raw_line.strip()
            words = frozenset(line.split())
            length_matches = (
                other
                for length in range(len(line) - 2, len(line) + 3)
                for other in lines_by_length.get(length, ())
            )
            # An edit changes at most two words.
            candidates = (
                other
                for other, other_words in length_matches
                if len(words - other_words) <= 4
            )
            is_near_duplicate = len(line) >= 20 and any(
                banded_distance(line, other, 2) is not None for other in candidates
            )
            if line not in seen and not is_near_duplicate:
                retained_lines.append(raw_line)
            if line:
                seen.add(line)
            if len(line) >= 20:
                lines_by_length.setdefault(len(line), set()).add((line, words))
        expected.append((doc_id, text and "\n".join(retained_lines)))
    assert dict(expected) != texts
    assert_rows_equal(
        queries.texts_without_repeated_lines(spark, data_dir).select("doc_id", "text"),
        expected,
    )
