"""Build an ordered training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output, and the input directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickertide.llm import decontamination, exact_dedup, language_id, mixing, simhash
from tickertide.llm.documents import read_corpus_table
from tickertide.sources.storage import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that have at least half their words in one of the labelled languages.

    The model is trained on the ``lang`` column and also classifies unlabelled documents.
    Null texts and texts with no letters are dropped. If no document has a label, only those
    texts are dropped.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return language_id.filter_languages(docs, model)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest document, or the first on a tie.

    Duplicate rows are reduced to one. Null texts are treated as empty, and null ids sort last.
    """
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when their SimHashes over four-word shingles are within Hamming
    distance 4. Null and blank texts form one cluster, duplicate rows are reduced to one, and
    null ids sort last.
    """
    return simhash.drop_near_copies(
        docs, simhash.SimHashSettings(shingle_words=4, radius=4)
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80 percent of a benchmark item's five-word shingles.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document occurrence a ``position`` in the training mix.

    Sources are weighted by the square root of their size, so small sources are upsampled and
    the largest is downsampled. Null is treated as a separate source.
    """
    return mixing.mix_sources(
        docs, keep=("doc_id", "text", "lang", "source", "n_chars")
    )


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet.

    Stages ignore unknown columns, and an empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
