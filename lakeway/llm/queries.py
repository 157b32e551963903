"""Predefined queries that apply each corpus operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Token ids are reported as checksums; the operators return the ids themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32

from lakeway.llm.decontamination import mark_contaminated
from lakeway.llm.html_text import extract_main_text
from lakeway.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from lakeway.llm.language import identify_languages, train_language_model
from lakeway.llm.licenses import scan_licenses
from lakeway.llm.line_dedup import remove_repeated_lines
from lakeway.llm.packing import pack_documents
from lakeway.llm.quality_classifier import score_quality, train_quality_model
from lakeway.llm.quality_rules import apply_quality_rules
from lakeway.llm.token_files import read_token_files, write_token_files
from lakeway.llm.tokenizing import DocumentTokenizer, resolve_tokenizer_path
from lakeway.sources.tables import read_table
from lakeway.workspace import new_folder_path, write_scratch

# DuckDB equivalent of the counts in ``rule_verdicts``.
WORD_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
        unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS phrase
    FROM split
), covered AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS word
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(DISTINCT word) AS repeated FROM covered GROUP BY doc_id) USING (doc_id)
"""


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to ``fold`` out of ``n_folds``, based on a checksum of its id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ``ids`` column with its checksum, ``ids_crc32``."""
    return tokens.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packing_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    """Load the byte-level tokenizer for sequence packing, with id 0 as the end-of-document token."""
    return DocumentTokenizer(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of 1,024 tokens and return the position of each document segment."""
    return with_checksums(
        pack_documents(
            read_table(spark, data_dir, "documents"),
            packing_tokenizer(spark, tokenizer_dir),
        )
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as Arrow stream files, then read them back as one row per document."""
    output_dir = output_dir or new_folder_path(spark, "tokens")
    tokenizer = DocumentTokenizer(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, tokenizer)
    return with_checksums(read_token_files(spark, output_dir))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a quality classifier and score each document. A fifth of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(0, 5).alias("held_out")
    )
    labels = write_scratch(
        read_table(spark, data_dir, "labels")
        .filter(~in_fold(0, 5))
        .select("doc_id", "quality")
    )
    model = train_quality_model(docs.join(labels.lookup, "doc_id"))
    return score_quality(docs, model, threshold).drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", in_fold(2, 4).alias("held_out")
    )
    return identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    ).drop("text", "lang")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and report the benchmark items they match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and compression ratios, and whether it passes the quality rules."""
    return apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, threshold),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_removed_lines", array_size("removed_lines").cast("bigint")
    )
