"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages except the last preserve the columns of ``docs``. The first stage drops null and empty
texts. Rows with a null id get no special handling, extra columns pass through, and empty input gives empty output.
Rows with the same id and text count as one document and are deduplicated in the third stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, crc32, when

from lakeway.llm.decontamination import drop_contaminated
from lakeway.llm.jaccard import SimilarityConfig, drop_near_duplicates
from lakeway.llm.language import has_letter, filter_by_language, train_language_model
from lakeway.llm.line_dedup import remove_repeated_lines
from lakeway.llm.packing import pack_documents
from lakeway.llm.queries import packing_tokenizer
from lakeway.sources.tables import read_table
from lakeway.workspace import unique_name, write_scratch

MIN_LANGUAGE_SCORE = 0.4
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=5, threshold=0.8)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts with no letters or a low language score.

    Rows with a null label are classified by their text. If no row is labeled, all texts containing a letter are kept.
    """
    model = train_language_model(docs)
    return (
        filter_by_language(docs, model, MIN_LANGUAGE_SCORE)
        if model.languages
        else docs.filter(has_letter())
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, update ``n_chars`` and drop documents that become blank.

    Documents with no duplicate lines, including those with null or empty text, are unchanged.
    """
    removed_col = unique_name("removed")
    is_unchanged = array_size(removed_col) == 0
    deduped_df = remove_repeated_lines(docs, removed=removed_col).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return deduped_df.drop(removed_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks of packed sequences. Null or empty text yields only the EOS token."""
    return pack_documents(docs, packing_tokenizer(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = write_scratch(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs = stage_output.frame
        previous_output = stage_output
    return docs
