"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Every input partition starts as one run of digests. In each round of a binomial tree, ``fan_in``
adjacent runs are merged into one, which keeps a single entry per text: its canonical document and
its group size. The merged run is range-partitioned by digest across the participating partitions,
so the ranges narrow as the runs grow and no task holds more than about one partition's entries.
A text contributes at most ``fan_in`` entries to a merge, however many duplicates it has.

To guard against hash collisions, entries are merged only if their length and a second, independent
hash also match. After the last round, each duplicate's text is compared with the canonical text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tickertide.llm.documents import (
    KEY_COLUMNS,
    key_to_doc_id,
    keep_documents,
    build_key_columns,
    text_or_empty,
)
from tickertide.llm.skew import collapse_duplicates, salted_join
from tickertide.operators.distribution import broadcast_if_small, repartition_if_small
from tickertide.sources.storage import materialize

_DEDUP_KEY = ["digest", "n_bytes", "witness"]
_RANGE_BITS = 32

DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY normal) AS group_size,
       row_number() OVER best = 1 AS kept,
       sha256(normal) AS text_sha256
FROM texts
WINDOW best AS (PARTITION BY normal ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def find_duplicate_groups(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Group exact duplicates and return ``doc_id, keep_id, group_size, kept, text_sha256`` per row.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty.
    The longest original text is kept, with ties broken by smallest id, nulls last. Repeated rows
    count as duplicates, and exactly one row per group is marked ``kept``. Other columns are
    ignored, and an empty input gives an empty result.
    """
    return _flag_rows_to_keep(docs, fan_in).select(
        key_to_doc_id().alias("doc_id"),
        key_to_doc_id("best.key_id").alias("keep_id"),
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, with all columns unchanged."""
    return keep_documents(docs, _flag_rows_to_keep(docs, fan_in).filter("kept"))


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merge the numbered runs of a materialized table into one entry per text."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    n_runs = (entries.agg(F.max("run")).first()[0] or 0) + 1
    digest_prefix = conv(F.hex(substring("digest", 1, _RANGE_BITS // 8)), 16, 10).cast(
        "long"
    )
    runs = _merge_entries(
        entries.withColumns({"best": _build_ranking_key(), "group_size": lit(1)})
    )
    merge_width = 1
    while merge_width < n_runs:
        merge_width *= fan_in
        first_partition = col("run") - col("run") % merge_width
        n_partitions = least(n_runs - first_partition, lit(merge_width))
        target_partition = first_partition + shiftright(
            digest_prefix * n_partitions, _RANGE_BITS
        )
        runs = _merge_entries(
            runs.withColumn("run", target_partition.cast("int")).repartitionById(
                n_runs, "run"
            )
        )
    return runs.drop("run")


def identity(normalized_text: Column) -> list[Column]:
    """Build the deduplication key: a digest, plus a length and second hash to detect collisions."""
    return [
        unhex(sha2(normalized_text, 256)).alias("digest"),
        octet_length(normalized_text).alias("n_bytes"),
        xxhash64(normalized_text).alias("witness"),
    ]


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Aggregate to one entry per text and run.

    Taking the minimum of a struct makes Spark use a sort aggregate, which merges in digest order.
    """
    return entries.groupBy("run", *_DEDUP_KEY).agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    )


def _flag_rows_to_keep(docs: DataFrame, fan_in: int) -> DataFrame:
    texts = repartition_if_small(
        docs.select(*build_key_columns(), text_or_empty()), *KEY_COLUMNS
    )
    entries = texts.select(
        *KEY_COLUMNS, length("text").alias("n_chars"), _normalize_text()
    ).select(
        *KEY_COLUMNS,
        "n_chars",
        *identity(col("normal")),
        spark_partition_id().alias("run"),
        monotonically_increasing_id().alias("row_no"),
    )
    entries = materialize(entries, "digests")
    merged = materialize(merge_runs(entries, fan_in), "merged-digests")
    members = salted_join(entries, merged, _DEDUP_KEY, "group_size", ["row_no"])
    verified = _verify_duplicates(materialize(members, "digest-groups"), texts)
    return verified.withColumn("kept", col("row_no") == col("best.row_no"))


def _verify_duplicates(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare each duplicate with its canonical text and regroup any hash collisions by text."""
    duplicates = members.filter("group_size > 1")
    rows_per_key = materialize(duplicates.groupBy(*KEY_COLUMNS).count(), "copy-keys")
    duplicate_texts = collapse_duplicates(texts, KEY_COLUMNS, rows_per_key).join(
        broadcast_if_small(rows_per_key), KEY_COLUMNS
    )
    normalized_texts = duplicate_texts.select(
        *KEY_COLUMNS, "count", _normalize_text()
    ).distinct()
    duplicates = salted_join(
        duplicates,
        materialize(normalized_texts, "copy-texts"),
        KEY_COLUMNS,
        "count",
        ["row_no"],
    )
    canonical_texts = duplicates.filter("row_no = best.row_no").select(
        *_DEDUP_KEY,
        col("group_size").alias("n_copies"),
        col("normal").alias("kept_text"),
    )
    compared = salted_join(
        duplicates,
        materialize(canonical_texts, "kept-texts"),
        _DEDUP_KEY,
        "n_copies",
        ["row_no"],
    )
    compared = compared.select(
        *members.columns, nullif("normal", "kept_text").alias("other")
    )
    compared = materialize(compared, "compared-copies")

    collisions = compared.filter(col("other").isNotNull())
    if not collisions.isEmpty():
        compared = compared.withColumn("same_text", struct(*_DEDUP_KEY, "other"))
        groups = compared.groupBy("same_text").agg(
            F.min(_build_ranking_key()).alias("best"), count("*").alias("group_size")
        )
        compared = compared.drop("best", "group_size")
        groups = materialize(groups, "regrouped")
        compared = salted_join(
            compared, groups, ["same_text"], "group_size", ["row_no"]
        )
    return members.filter("group_size = 1").unionByName(
        compared.select(*members.columns)
    )


def _normalize_text() -> Column:
    return regexp_replace("text", r"[\x20\x09-\x0D]+", "").alias("normal")


def _build_ranking_key() -> Column:
    """Build a sort key whose minimum identifies the canonical row of a group."""
    return struct((-col("n_chars")).alias("brevity"), *KEY_COLUMNS, "row_no")
