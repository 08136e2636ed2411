"""Deduplicate repeated runs of lines using a suffix array over line ids.

A unique line cannot be part of a duplicate run, so documents are split into segments of repeated
lines, and identical segments are sorted only once. In the suffix array of these segments, an
interval whose adjacent suffixes share a prefix of at least ``min_lines`` ids lists all occurrences
of one run. The minimum longest common prefix (LCP) in the interval is that run's full length.
The first occurrence is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    flatten,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tickertide.llm.cuts import extract_outside_spans, merge_cuts
from tickertide.llm.documents import (
    KEY_COLUMNS,
    key_to_doc_id,
    build_key_columns,
    text_or_empty,
)
from tickertide.llm.skew import (
    collapse_duplicates,
    salted_join,
    expand_duplicates,
    with_exclusive_prefix_sum,
)
from tickertide.llm.suffix_array import RANK_BAND_BITS, suffix_array
from tickertide.operators.distribution import repartition_if_small
from tickertide.sources.storage import materialize

_PADDING = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and ``n_lines, n_removed, spans`` for each row.

    A line is removed if it belongs to a run of ``min_lines`` lines that also starts earlier, either
    in a document with a smaller id or in the same document. By default, this removes every later
    duplicate of a line, however short. Comparison ignores leading and trailing whitespace. Blank
    lines neither count towards a run nor break it, and are only removed inside a deleted run.
    ``spans`` lists the removed zero-based line ranges as ``start`` and exclusive ``end``.

    Null text is treated as one empty line, and null ids sort last. Rows with the same id and text
    are treated as one document and get the same result; different texts with the same id are
    ordered by hash. Other columns are ignored, and empty input produces an empty result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    unique_docs = collapse_duplicates(
        docs.select(*build_key_columns(), text_or_empty()), KEY_COLUMNS
    )
    doc_lines = unique_docs.select(
        *KEY_COLUMNS, "copies", split("text", "\n").alias("lines")
    )
    segments = materialize(
        _find_repeated_stretches(
            repartition_if_small(doc_lines, *KEY_COLUMNS), min_lines
        ),
        "stretches",
    )
    first_occurrence = F.min(
        struct(*KEY_COLUMNS, "line_nos", "sequence", "symbols")
    ).alias("first")
    unique_segments = materialize(
        segments.groupBy("digest").agg(first_occurrence).select("first.*"), "firsts"
    )
    duplicate_segments = segments.join(unique_segments, "sequence", "left_anti").select(
        *KEY_COLUMNS,
        array_min("line_nos").alias("start"),
        (array_max("line_nos") + 1).alias("end"),
    )
    suffixes = materialize(suffix_array(unique_segments), "suffix-array")
    duplicate_runs = _find_duplicate_runs(unique_segments, suffixes, min_lines)
    if min_lines == 1:
        # Removing a duplicate passage line by line would leave its blank lines behind.
        duplicate_runs = duplicate_runs.unionByName(
            _find_duplicate_runs(unique_segments, suffixes, 2)
        )
    removal_spans = merge_cuts(duplicate_segments.unionByName(duplicate_runs))

    rows = doc_lines.join(removal_spans, KEY_COLUMNS, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    retained_slices = extract_outside_spans(
        "spans", size("lines"), lambda start, n: F.slice("lines", start, n)
    )
    return expand_duplicates(rows).select(
        key_to_doc_id().alias("doc_id"),
        array_join(flatten(retained_slices), "\n").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce("n_removed", lit(0)).alias("n_removed"),
        "spans",
    )


def _find_repeated_stretches(doc_lines: DataFrame, min_lines: int) -> DataFrame:
    """Return the maximal segments of repeated lines, with their line ids and line numbers."""

    def to_line_struct(line: Column, line_no: Column) -> Column:
        return struct(
            line_no.alias("line_no"), btrim(line, lit(_PADDING)).alias("text")
        )

    non_blank_lines = F.filter(
        transform("lines", to_line_struct), lambda line: line["text"] != ""
    )
    lines = doc_lines.select(
        *KEY_COLUMNS, posexplode(non_blank_lines).alias("position", "line")
    ).select(
        *KEY_COLUMNS,
        "position",
        "line.line_no",
        unhex(md5("line.text")).alias("digest"),
    )
    lines = materialize(lines, "lines")

    repeated_digests = lines.groupBy("digest").count().filter("count > 1")
    line_ids = materialize(
        repeated_digests.withColumn("symbol", monotonically_increasing_id()), "line-ids"
    )
    repeated_lines = salted_join(
        lines, line_ids, ["digest"], "count", [*KEY_COLUMNS, "position"]
    )
    segment_key = col("position") - dense_rank().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("position")
    )
    return (
        repeated_lines.withColumn("stretch", segment_key)
        .groupBy(*KEY_COLUMNS, "stretch")
        .agg(sort_array(collect_set(struct("line_no", "symbol"))).alias("lines"))
        .filter(size("lines") >= min_lines)
        .select(
            *KEY_COLUMNS,
            monotonically_increasing_id().alias("sequence"),
            col("lines.line_no").alias("line_nos"),
            col("lines.symbol").alias("symbols"),
            unhex(md5(col("lines.symbol").cast("string"))).alias("digest"),
        )
    )


def _find_duplicate_runs(
    segments: DataFrame, suffixes: DataFrame, min_lines: int
) -> DataFrame:
    """Return the line ranges of repeated runs in the segments, excluding each first occurrence."""
    suffixes = suffixes.withColumn("opens", (col("common") < min_lines).cast("long"))
    numbered_suffixes = with_exclusive_prefix_sum(
        suffixes, [], ["rank"], "opens", RANK_BAND_BITS
    )
    start = col("line_nos")[col("offset")].alias("start")
    occurrences = numbered_suffixes.join(segments, "sequence").select(
        "sequence",
        "offset",
        (col("before") + col("opens")).alias("interval"),
        when(col("opens") == 0, col("common")).alias("common"),
        struct(*KEY_COLUMNS, start).alias("place"),
    )
    occurrences = materialize(occurrences, "interval-members")
    intervals = occurrences.groupBy("interval").agg(
        F.min("place").alias("earliest"),
        F.min("common").alias("run"),
        count("*").alias("size"),
    )
    intervals = materialize(intervals.filter("size > 1"), "intervals")

    duplicates = salted_join(
        occurrences, intervals, ["interval"], "size", ["sequence", "offset"]
    )
    duplicates = duplicates.filter("place != earliest").join(segments, "sequence")
    end = col("line_nos")[col("offset") + col("run") - 1] + 1
    return duplicates.select("place.*", end.alias("end"))
