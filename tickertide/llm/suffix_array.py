"""Build a suffix array and LCP array over many symbol sequences by distributed prefix doubling.

A suffix's rank is the number of suffixes known to be smaller. Each iteration breaks ties on the
first k symbols using the rank of the suffix k positions ahead (Manber and Myers, 1993). Unique
ranks are final, so only ties are regrouped, and sequences without ties exit the loop. Identical
rank pairs are counted before the shuffle to avoid skew from very common prefixes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lead,
    lit,
    posexplode,
    struct,
    zip_with,
)

from tickertide.llm.skew import salted_join, with_exclusive_prefix_sum
from tickertide.sources.storage import materialize

RANK_BAND_BITS = 16
_SUFFIX_COLUMNS = ["sequence", "offset", "behind"]


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of a materialized table of non-negative ``sequence`` ids and ``symbols``.

    Returns ``sequence, offset``, the zero-based ``rank``, and ``common``, the length of the longest
    common prefix (LCP) with the previous suffix in rank order. Prefixes never span sequences.
    """
    active = sequences.select(
        "*", posexplode("symbols").alias("offset", "next")
    ).select(
        "sequence",
        "offset",
        get("symbols", col("offset") - 1).alias("behind"),
        lit(0).cast("long").alias("rank"),
        lit(True).alias("tied"),
        "next",
    )
    prefix_length, finished, lcp_bounds = 0, [], []
    while True:
        pairs = active.filter("tied").groupBy("rank", "next").count()
        pairs = with_exclusive_prefix_sum(
            pairs, ["rank"], ["next"], "count", RANK_BAND_BITS
        )
        pairs = materialize(pairs, "rank-pairs")
        new_rank = (col("rank") + col("before")).alias("rank")
        lcp_bounds.append(
            pairs.filter("before > 0").select(
                new_rank, lit(prefix_length).alias("least")
            )
        )

        refined = salted_join(
            active.filter("tied"), pairs, ["rank", "next"], "count", _SUFFIX_COLUMNS
        )
        refined = refined.select(
            *_SUFFIX_COLUMNS, new_rank, (col("count") > 1).alias("tied")
        )
        prefix_length = max(2 * prefix_length, 1)
        ranked = _with_lookahead(
            refined.unionByName(active.filter("NOT tied").drop("next")), prefix_length
        )
        finished.append(ranked.filter("NOT live").select(*_SUFFIX_COLUMNS, "rank"))
        active = ranked.filter("live").drop("live")
        if active.isEmpty():
            suffixes = reduce(DataFrame.union, finished)
            return _with_common_prefixes(
                suffixes, reduce(DataFrame.union, lcp_bounds), sequences
            )


def _with_lookahead(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Add the rank ``prefix_length`` positions ahead and flag sequences that still have ties.

    Positions past the end get a sentinel unique to the sequence, so all ties eventually resolve.
    """
    sequence_window = Window.partitionBy("sequence")
    next_rank = lead("rank", prefix_length).over(sequence_window.orderBy("offset"))
    lookahead_columns = {
        "next": coalesce(next_rank, -1 - col("sequence")),
        "live": F.max("tied").over(sequence_window),
    }
    return materialize(suffixes.withColumns(lookahead_columns), "suffix-ranks")


def _with_common_prefixes(
    suffixes: DataFrame, lcp_bounds: DataFrame, sequences: DataFrame
) -> DataFrame:
    """Add each suffix's LCP length with the previous suffix in rank order.

    Adjacent suffixes last tied on ``least`` symbols have an LCP of less than twice that. Only
    pairs with different preceding symbols are compared further. For all others, the LCP is one
    less than that of the previous suffix in the sequence (Karkkainen et al., 2009).
    """
    previous = suffixes.select(
        (col("rank") + 1).alias("rank"), struct(*_SUFFIX_COLUMNS).alias("other")
    )
    pairs = suffixes.join(lcp_bounds, "rank", "left").join(previous, "rank", "left")
    pairs = materialize(pairs.fillna({"least": 0}), "suffix-neighbours")

    def with_tail(df: DataFrame, column_prefix: str, output_column: str) -> DataFrame:
        symbols = sequences.select(col("sequence").alias("owner"), "symbols")
        tail = F.slice(
            "symbols",
            col(f"{column_prefix}offset") + col("least") + 1,
            col("least") - 1,
        )
        joined = df.join(symbols, col(f"{column_prefix}sequence") == col("owner"))
        return joined.select(*df.columns, tail.alias(output_column))

    needs_comparison = (col("least") > 1) & coalesce(
        expr("behind != other.behind"), lit(True)
    )
    tails = with_tail(
        with_tail(pairs.filter(needs_comparison), "other.", "theirs"), "", "ours"
    )
    matches = zip_with("ours", "theirs", lambda left, right: left.eqNullSafe(right))
    tail_lcp = array_position(array_append(matches, False), False) - 1
    exact_lcps = tails.select(*pairs.columns, (col("least") + tail_lcp).alias("common"))
    lower_bound_lcps = pairs.filter(~needs_comparison).withColumn(
        "common", col("least")
    )

    running_window = Window.partitionBy("sequence").orderBy("offset")
    lcp = F.max(col("offset") + col("common")).over(running_window) - col("offset")
    return exact_lcps.unionByName(lower_bound_lcps).select(
        "sequence", "offset", "rank", lcp.cast("int").alias("common")
    )
