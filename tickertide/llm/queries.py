"""Queries that run the corpus operators on an input directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tickertide.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    line_dedup,
    mixing,
    pii,
    simhash,
    substring_dedup,
    token_counts,
)
from tickertide.llm.documents import read_corpus_table
from tickertide.llm.pii_patterns import PII_KINDS
from tickertide.llm.vocabularies import Vocabulary


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items with at least 80% of their five-word shingles in one document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contained_items(
        read_corpus_table(spark, data_dir), benchmark
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing repeated substrings of at least 400 bytes."""
    return substring_dedup.remove_repeated_substrings(
        read_corpus_table(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and line sequences from each document."""
    return line_dedup.remove_repeated_lines(read_corpus_table(spark, data_dir))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, dropping navigation, ads, comments and markup."""
    return html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked at Hamming distance <= 4."""
    return simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def section_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str = ""
) -> DataFrame:
    """Count each document's tokens once and attribute them to its title and body lines."""
    docs = read_corpus_table(spark, data_dir)
    return token_counts.count_tokens_by_section(docs, Vocabulary.read(vocabulary))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_duplicate_groups(read_corpus_table(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = read_corpus_table(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % 3
    model = language_id.train_language_model(docs.filter(fold != 1))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        fold.eqNullSafe(1).alias("held_out"),
        "lang_pred",
        "score",
        size("spans").cast("long").alias("n_language_spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect emails, IPs, card and phone numbers in each document using regexes and a tagger."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base_spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_corpus_table(spark, data_dir)
    return pii.detect_pii(docs, pii.train_tagger(pii.label_with_patterns(docs))).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-length training order, weighting sources by the square root of their size."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir))
