"""SimHash near-duplicate detection with an exact, bit-sliced Hamming distance search.

Fingerprints are deduplicated first. The 64 bits are then split into ``radius + key_blocks`` blocks,
with one hash table per combination of ``key_blocks`` blocks. Two fingerprints within the radius
agree on at least that many blocks, so they share a bucket in some table. Oversized buckets are
split into tiles of bounded size. Tasks compare fingerprints within each tile using bit planes and
emit only a spanning forest of the matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickertide.llm.batches import find_run_starts, split_batches, rebatch_by_key
from tickertide.llm.bitslices import find_close_pairs
from tickertide.llm.components import LINK_SCHEMA, UnionFind, connected_components
from tickertide.llm.documents import (
    KEY_COLUMNS,
    key_to_doc_id,
    keep_documents,
    build_key_columns,
    text_or_empty,
)
from tickertide.llm.skew import salted_join
from tickertide.operators.distribution import repartition_if_small
from tickertide.sources.storage import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 1 << 16
# Shuffling a fingerprint is assumed to cost as much as comparing it within a bucket of this size.
_BUCKET_ROWS_PER_SHUFFLE = 256


@dataclass(frozen=True)
class SimHashSettings:
    """Similarity and search partitioning settings. Partitioning never affects the result.

    Increasing ``key_blocks`` gives more tables with smaller buckets: at radius 4, 2 gives 15 tables
    with 21-bit keys, and 3 gives 35 with 27-bit keys. The default depends on the corpus size.
    """

    shingle_words: int = 4
    radius: int = 4
    key_blocks: int | None = None
    tile_rows: int = 8192

    def __post_init__(self) -> None:
        key_blocks = 2 if self.key_blocks is None else self.key_blocks
        if min(self.shingle_words, key_blocks, self.tile_rows) < 1:
            raise ValueError("shingle_words, key_blocks and tile_rows must be positive")
        if not 0 <= self.radius <= 64 - key_blocks:
            raise ValueError("radius must be from 0 to 64 - key_blocks")

    def key_blocks_for(self, n_fingerprints: int) -> int:
        """Return ``key_blocks`` if set, else the value >= 2 minimizing shuffle and comparison cost."""

        def estimate_cost(key_blocks: int) -> float:
            n_blocks = self.radius + key_blocks
            bucket_rows = n_fingerprints / 2 ** (64 * key_blocks / n_blocks)
            return math.comb(n_blocks, key_blocks) * (
                _BUCKET_ROWS_PER_SHUFFLE + bucket_rows
            )

        return self.key_blocks or min(range(2, 65 - self.radius), key=estimate_cost)


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, a hex ``fingerprint`` and ``component_id`` for every input row.

    The component id is the smallest id reachable through fingerprints within the radius; it is null
    only if no member has an id. Null and blank texts have fingerprint zero and are linked like any
    other. Duplicate rows are preserved. Other columns are ignored, and empty input produces an
    empty result.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, settings)
    return salted_join(fingerprints, clusters, ["bits"], "n_docs", ["row_no"]).select(
        key_to_doc_id().alias("doc_id"),
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        key_to_doc_id("first.key_id").alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each component unchanged."""
    _, clusters = _cluster_fingerprints(docs, settings)
    return keep_documents(docs, clusters.select("first.*").distinct())


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bitwise majority of the word shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_words``
    words forms a single shingle, and tied bits resolve to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_links(
    distinct_fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return links between ``bits`` values with the same connectivity as all pairs within the radius."""

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile", _FINGERPRINT_BATCH_SIZE):
            sizes = np.diff(
                find_run_starts(table["tile"].to_numpy()), append=len(table)
            )
            bits = table["bits"].to_numpy()[np.repeat(sizes > 1, sizes)]
            sizes = sizes[sizes > 1]
            forest = UnionFind(bits)
            for pairs in find_close_pairs(
                bits, np.repeat(sizes.cumsum(), sizes), settings.radius
            ):
                forest.unite(*pairs)
            yield forest.links()

    tiles = (
        _assign_tiles(distinct_fingerprints, settings)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(search_tiles, LINK_SCHEMA)


def _cluster_fingerprints(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a mapping from fingerprint to its component's smallest key."""

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            bits = [
                fingerprint(text, settings.shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield batch.select(KEY_COLUMNS).append_column(
                "bits", pa.array(bits, pa.int64())
            )

    texts = docs.select(
        *build_key_columns(), text_or_empty().cast("binary").alias("text")
    )
    schema = "key_id long, key_text long, bits long"
    fingerprints = repartition_if_small(texts, *KEY_COLUMNS).mapInArrow(
        hash_texts, schema
    )
    fingerprints = materialize(
        fingerprints.withColumn("row_no", monotonically_increasing_id()), "simhashes"
    )
    distinct_fingerprints = fingerprints.groupBy("bits").agg(
        F.min(struct(*KEY_COLUMNS)).alias("first"), count("*").alias("n_docs")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-simhashes")

    roots = connected_components(
        find_near_duplicate_links(distinct_fingerprints, settings)
    ).withColumnRenamed("node", "bits")
    with_roots = distinct_fingerprints.join(roots.distinct(), "bits", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "bits")), "rooted"
    )
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("least"), count("*").alias("size")
    )
    components = materialize(components.filter("size > 1"), "components")
    clusters = salted_join(with_roots, components, ["root"], "size", ["bits"], "left")
    clusters = clusters.select(
        "bits", "n_docs", coalesce("least", "first").alias("first")
    )
    return fingerprints, materialize(clusters, "classes")


def _assign_tiles(
    distinct_fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Assign each fingerprint to one tile per hash table.

    Oversized buckets are split into slices with one tile per pair of slices, and a fingerprint is
    replicated to every tile that includes its slice.
    """
    masks = _build_table_masks(
        settings.radius, settings.key_blocks_for(distinct_fingerprints.count())
    )
    bucket_keys = [
        xxhash64(lit(i), col("bits").bitwiseAND(mask)) for i, mask in enumerate(masks)
    ]
    entries = distinct_fingerprints.select(
        "bits", explode(array(*bucket_keys)).alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").count()
    oversized_buckets = materialize(
        bucket_sizes.filter(col("count") > settings.tile_rows), "crowded-buckets"
    )
    entries = salted_join(
        entries, oversized_buckets, ["bucket"], "count", ["bits"], "left"
    )

    n_slices = coalesce(ceil(2 * col("count") / settings.tile_rows), lit(2))
    slice_id = pmod(xxhash64("bits"), n_slices)
    replicated = entries.withColumn("step", explode(sequence(lit(1), n_slices - 1)))
    other_slice_id = (slice_id + col("step")) % n_slices
    tile = xxhash64(
        "bucket", least(slice_id, other_slice_id), greatest(slice_id, other_slice_id)
    )
    return replicated.select(tile.alias("tile"), "bits")


def _build_table_masks(radius: int, key_blocks: int) -> list[int]:
    """Build the key bitmask for each hash table.

    Blocks take every n-th bit so that the bit planes shared within a bucket are not contiguous.
    """
    n_blocks = radius + key_blocks
    blocks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()
