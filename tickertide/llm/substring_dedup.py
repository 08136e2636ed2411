"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWT).

A window is a substring of ``min_bytes`` bytes. Its anchor is its minimizer: the smallest hash among
its shorter fixed-length substrings. Identical windows have the same anchor, so the search can be
partitioned into independent tasks without missing a duplicate:

1. Texts are split into pieces, each a run of consecutive windows with the same anchor. A piece
   whose anchor occurs only once contains no duplicate. Identical pieces are shuffled once, with a
   copy count.
2. Pieces are partitioned by anchor and packed into shards. A task builds the BWT of each shard,
   merges them (see ``bwt``), and finds the repeated windows from the intervals of the merged suffix
   order whose longest common prefix (LCP) covers a whole window.
3. A skewed anchor has too many distinct pieces for one merge, e.g. at the boundary of a passage
   quoted by a third of the corpus. It is salted into buckets that are merged separately, which
   finds the duplicates within each bucket. To find duplicates across buckets, each bucket's
   distinct windows go through the same steps with longer anchors. The longest anchor is the window
   itself, which leaves one piece per anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tickertide.llm import bwt
from tickertide.llm.batches import (
    concat_ranges,
    slice_by_size,
    find_run_starts,
    split_batches,
    rebatch_by_key,
)
from tickertide.llm.cuts import merge_cuts
from tickertide.llm.documents import (
    KEY_COLUMNS,
    key_to_doc_id,
    build_key_columns,
    text_or_empty,
)
from tickertide.llm.skew import collapse_duplicates, salted_join, expand_duplicates
from tickertide.operators.distribution import (
    broadcast_if_small,
    repartition_if_small,
    estimate_task_count,
)
from tickertide.sources.storage import materialize

_PIECE_KEY = ["piece_high", "piece_low"]
_PIECE_COLUMNS = [
    *KEY_COLUMNS,
    "copies",
    "start",
    "length",
    "anchor",
    "uses",
    *_PIECE_KEY,
]
_RANGE_COLUMNS = [*_PIECE_KEY, "first", "stop"]
_WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
# The text index, start offset and end offset of each run of windows.
_Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SubstringSettings:
    """The minimum duplicate length to remove, and memory limits that do not affect the result."""

    min_bytes: int = 400
    shard_bytes: int = 1 << 15
    shards_per_merge: int = 4
    crowded_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            min(
                self.min_bytes,
                self.shard_bytes,
                self.shards_per_merge,
                self.crowded_bytes,
            )
            < 1
        ):
            raise ValueError("all sizes must be positive")

    @property
    def merge_bytes(self) -> int:
        """The approximate number of text bytes processed per merge."""
        return self.shard_bytes * self.shards_per_merge

    def anchor_lengths(self) -> list[int]:
        """Return the anchor length for each pass: about 1/3, 15/16 and all of a window."""
        window = self.min_bytes
        return sorted({(window + 2) // 3, window - window // 16, window})


def remove_repeated_substrings(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id, n_bytes, n_removed, spans, kept`` per row.

    Texts are processed as UTF-8 bytes. A byte is removed if it lies in a ``min_bytes`` substring
    that also occurs elsewhere in the input, including the same text; all occurrences are removed.
    ``spans`` lists the maximal removed ranges as ``start`` and exclusive ``end``. ``kept`` holds
    the remaining bytes, and is binary because a range may split a multi-byte character.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Identical rows
    count as duplicates of each other. Ids may be null or non-unique, other columns are ignored, and
    empty input produces an empty result.
    """
    texts = docs.select(
        *build_key_columns(), text_or_empty().cast("binary").alias("data")
    )
    texts = collapse_duplicates(texts, KEY_COLUMNS)
    repeated_ranges = _find_repeated_ranges(texts, settings.anchor_lengths(), settings)
    with_spans = expand_duplicates(
        texts.join(merge_cuts(repeated_ranges), KEY_COLUMNS, "left")
    ).select(
        key_to_doc_id().alias("doc_id"),
        F.length("data").cast("long").alias("n_bytes"),
        coalesce("n_removed", lit(0)).alias("n_removed"),
        coalesce("spans", array()).alias("spans"),
        "data",
    )
    return with_spans.withColumn(
        "kept", arrow_udf(_remove_spans, "binary")("data", "spans")
    ).drop("data")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given byte spans from each text.

    Runs as a UDF because Spark would copy the whole binary value for every slice it extracts.
    """

    def remove_from_text(text: pa.Scalar, text_spans: pa.Scalar) -> bytes:
        data = text.as_py()
        bounds = [
            0,
            *(offset for span in text_spans.as_py() for offset in span.values()),
            len(data),
        ]
        return b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(map(remove_from_text, texts, spans), pa.binary())


def _find_repeated_ranges(
    texts: DataFrame, anchor_lengths: Sequence[int], settings: SubstringSettings
) -> DataFrame:
    """Return possibly overlapping ``start, end`` ranges that cover each text's repeated windows."""
    anchor_length, *remaining_lengths = anchor_lengths
    pieces = materialize(
        _split_into_pieces(texts, anchor_length, settings.min_bytes), "pieces"
    )
    anchor_counts = pieces.groupBy("anchor").agg(
        F.sum(col("uses") * col("copies")).alias("n_uses")
    )
    anchor_counts = materialize(anchor_counts.filter("n_uses > 1"), "shared-anchors")
    candidates = salted_join(
        pieces.drop("uses"),
        anchor_counts,
        ["anchor"],
        "n_uses",
        [*KEY_COLUMNS, "start"],
    )
    candidates = materialize(candidates.drop("n_uses"), "shared-pieces")

    distinct_pieces = candidates.groupBy(*_PIECE_KEY, "anchor", "length").agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*KEY_COLUMNS, "start")).alias("place"),
    )
    distinct_pieces = materialize(
        distinct_pieces.select("*", "place.*").drop("place"), "distinct-pieces"
    )
    anchor_sizes = distinct_pieces.groupBy("anchor").agg(F.sum("length").alias("load"))
    skewed_anchors = materialize(
        anchor_sizes.filter(col("load") > settings.crowded_bytes), "crowded-anchors"
    )

    # A sort-merge join reads each text once for all its pieces and shares the final join's shuffle.
    if not remaining_lengths or skewed_anchors.isEmpty():
        ranges = _merge_shards(
            _extract_piece_bytes(distinct_pieces.hint("merge"), texts), settings
        )
    else:
        with_load = salted_join(
            distinct_pieces, skewed_anchors, ["anchor"], "load", _PIECE_KEY, "left"
        )
        ranges = _merge_skewed_anchors(
            with_load.filter("load IS NOT NULL"), texts, remaining_lengths, settings
        )
        unskewed_pieces = _extract_piece_bytes(
            with_load.filter("load IS NULL").hint("merge"), texts
        )
        ranges = ranges.unionByName(_merge_shards(unskewed_pieces, settings))

    # A piece may have one range per window, so merge them into one row before joining to its copies.
    merged_ranges = merge_cuts(ranges.toDF(*KEY_COLUMNS, "start", "end"))
    spans = merged_ranges.select(*KEY_COLUMNS, "spans").toDF(*_PIECE_KEY, "spans")
    counts = distinct_pieces.select(*_PIECE_KEY, "copies")
    occurrences = salted_join(
        candidates, spans, _PIECE_KEY, "copies", [*KEY_COLUMNS, "start"], counts=counts
    )
    occurrences = occurrences.withColumn("span", explode("spans"))
    start = col("start") + col("span.start")
    end = col("start") + col("span.end")
    return occurrences.select(*KEY_COLUMNS, start.alias("start"), end.alias("end"))


def _merge_skewed_anchors(
    pieces: DataFrame,
    texts: DataFrame,
    remaining_lengths: Sequence[int],
    settings: SubstringSettings,
) -> DataFrame:
    """Compute the ``_merge_shards`` ranges for anchors whose ``load`` is too large for one merge.

    Longer anchors split a text into many more pieces, so a common passage is forwarded to the next
    pass once per salt bucket rather than once per text that contains it.
    """
    salt = pmod("piece_high", ceil(col("load") / settings.merge_bytes))
    salted_pieces = materialize(
        pieces.withColumn("anchor", xxhash64("anchor", salt)), "heavy-pieces"
    )
    ranges = _merge_shards(
        _extract_piece_bytes(broadcast_if_small(salted_pieces), texts),
        settings,
        pass_on=True,
    )
    ranges = materialize(ranges, "heavy-ranges")

    range_start = col("first")
    range_key = [col("piece_high"), expr("piece_low ^ first")]
    forwarded = ranges.filter("NOT repeated").withColumns(
        dict(zip(KEY_COLUMNS, range_key), copies=lit(1))
    )
    cross_bucket = _find_repeated_ranges(forwarded, remaining_lengths, settings).join(
        forwarded.select(*KEY_COLUMNS, *_RANGE_COLUMNS), KEY_COLUMNS
    )
    cross_bucket = cross_bucket.select(
        *_PIECE_KEY, range_start + col("start"), range_start + col("end")
    )
    return ranges.filter("repeated").select(*_RANGE_COLUMNS).union(cross_bucket)


def _split_into_pieces(texts: DataFrame, anchor_length: int, window: int) -> DataFrame:
    """Return each piece's position, anchor, local anchor count and 128-bit digest."""

    def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            indexed_pieces = [
                (row_idx, _compute_piece_arrays(data, offset, anchor_length, window))
                for row_idx, data in enumerate(batch["data"].to_pylist())
                for offset in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE)
            ]
            if indexed_pieces:
                row_indices, pieces = zip(*indexed_pieces)
                parent_indices = np.repeat(
                    row_indices, [len(columns[0]) for columns in pieces]
                )
                parent_columns = (
                    batch.select([*KEY_COLUMNS, "copies"]).take(parent_indices).columns
                )
                piece_columns = [np.concatenate(column) for column in zip(*pieces)]
                yield pa.record_batch([*parent_columns, *piece_columns], _PIECE_COLUMNS)

    texts = texts.select(*KEY_COLUMNS, col("copies").cast("long"), "data")
    schema = ", ".join(f"{name} long" for name in _PIECE_COLUMNS)
    return repartition_if_small(texts, *KEY_COLUMNS).mapInArrow(split_texts, schema)


def _compute_piece_arrays(
    data: bytes, offset: int, anchor_length: int, window: int
) -> list[np.ndarray]:
    data = data[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
    hashes = np.frombuffer(data, np.uint8) * _HASH_MULTIPLIER
    for step in _doubling_steps(anchor_length):
        left = hashes[:-step]
        hashes = (left ^ left >> np.uint64(29)) * _HASH_MULTIPLIER + hashes[step:]
    minimizers = hashes = hashes.view(np.int64)
    for step in _doubling_steps(window - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    starts = find_run_starts(minimizers)
    ends = np.append(starts[1:], len(minimizers)) + window - 1
    anchors = minimizers[starts]
    sorted_hashes = np.sort(hashes)
    anchor_counts = sorted_hashes.searchsorted(
        anchors, "right"
    ) - sorted_hashes.searchsorted(anchors)
    digests = [
        xxhash.xxh3_128_digest(data[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    digest_halves = np.frombuffer(b"".join(digests), np.int64)
    return [
        starts + offset,
        ends - starts,
        anchors,
        anchor_counts,
        digest_halves[::2],
        digest_halves[1::2],
    ]


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a rolling aggregate from width 1 to ``length`` by doubling."""
    width = 1
    while width < length:
        step = min(width, length - width)
        yield step
        width += step


def _extract_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each piece's bytes. Duplicate rows repeat a piece, which does not affect the result."""
    data = col("data").substr((col("start") + 1).cast("int"), col("length").cast("int"))
    joined = texts.select(*KEY_COLUMNS, "data").join(pieces, KEY_COLUMNS)
    return joined.select(*_PIECE_KEY, "anchor", "copies", "length", data.alias("data"))


def _merge_shards(
    pieces: DataFrame, settings: SubstringSettings, pass_on: bool = False
) -> DataFrame:
    """Return the ``first, stop`` ranges within each piece that cover its repeated windows.

    With ``pass_on``, these are flagged as ``repeated``, and additional ranges are returned with
    their ``data`` to cover the first occurrence of every window in each merge.
    """

    def find_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "anchor", settings.merge_bytes, "length"):
            texts, copies = table["data"].to_pylist(), table["copies"].to_numpy()
            repeated_runs, first_seen_runs = find_window_runs(texts, copies, settings)
            outputs = [(True, repeated_runs, [None] * len(repeated_runs[0]))]
            if pass_on:
                outputs.append(
                    (
                        False,
                        first_seen_runs,
                        [texts[i][a:b] for i, a, b in zip(*first_seen_runs)],
                    )
                )
            for is_repeated, (piece_indices, starts, ends), data in outputs:
                key_arrays = [
                    table[name].to_numpy()[piece_indices] for name in _PIECE_KEY
                ]
                extra_arrays = [
                    np.full(len(piece_indices), is_repeated),
                    pa.array(data, pa.binary()),
                ]
                yield pa.record_batch(
                    [*key_arrays, starts, ends, *extra_arrays],
                    [*_RANGE_COLUMNS, "repeated", "data"],
                )

    partitioned = pieces.repartition(estimate_task_count(pieces), "anchor")
    partitioned = partitioned.dropDuplicates(
        ["anchor", *_PIECE_KEY]
    ).sortWithinPartitions("anchor")
    schema = ", ".join(f"{name} long" for name in _RANGE_COLUMNS)
    ranges = partitioned.mapInArrow(
        find_ranges, f"{schema}, repeated boolean, data binary"
    )
    return ranges if pass_on else ranges.select(*_RANGE_COLUMNS)


def find_window_runs(
    texts: Sequence[bytes], copies: np.ndarray, settings: SubstringSettings
) -> tuple[_Runs, _Runs]:
    """Return the runs of repeated windows and the runs of first occurrences within ``texts``."""
    window = settings.min_bytes
    sizes = np.array([len(text) + 1 for text in texts])
    ends = sizes.cumsum()
    symbols = (
        np.frombuffer(b" ".join([*texts, b""]), np.uint8).astype(np.uint16)
        + _FIRST_BYTE
    )
    symbols[ends - 1] = _SEPARATOR

    transforms, suffix_arrays = [], []
    for shard in slice_by_size(sizes, settings.shard_bytes):
        start = ends[shard.start] - sizes[shard.start]
        end = ends[shard.stop - 1]
        symbols[end - 1] = _END
        last_column, suffix_array = bwt.transform(symbols[start:end])
        transforms.append(last_column)
        suffix_arrays.append(suffix_array + start)
    interleave, lcp = bwt.merge(transforms, window)

    # A window is repeated if its LCP interval has multiple rows, or one row with multiple copies.
    text_ids = np.repeat(np.arange(len(texts)), sizes)
    positions = np.concatenate(suffix_arrays)[interleave]
    interval_ids = np.cumsum(lcp < window)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[positions] = (
        np.bincount(interval_ids, copies[text_ids[positions]]) > 1
    )[interval_ids]
    is_first_seen = np.zeros(len(symbols), bool)
    is_first_seen[np.minimum.reduceat(positions, find_run_starts(interval_ids))] = True

    offset = concat_ranges(sizes)
    in_bounds = offset + window < sizes[text_ids]

    def find_runs(mask: np.ndarray) -> _Runs:
        run_starts, run_ends = (
            np.flatnonzero(np.diff(mask & in_bounds, prepend=False)).reshape(-1, 2).T
        )
        return text_ids[run_starts], offset[run_starts], offset[run_ends] + window - 1

    return find_runs(is_repeated), find_runs(is_first_seen)
