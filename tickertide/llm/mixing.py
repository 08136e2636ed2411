"""Interleave sources at target weights using Pfair scheduling (Baruah et al., 1996).

Each source is a stream of documents in a seeded order, split into equal-sized blocks, that restarts
when exhausted. At weight w, block j is released at slot floor(j / w) and has its deadline at slot
ceil((j + 1) / w). Each slot is assigned the released block with the earliest deadline. After any
number of slots, every source is therefore less than one block away from its exact share.

The schedule repeats with a period that depends only on the weights. One period is computed and
broadcast, and each document's slot is derived from its offset in its source's stream.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickertide.llm.documents import build_key_columns, text_or_empty
from tickertide.llm.skew import (
    collapse_duplicates,
    expand_duplicates,
    with_exclusive_prefix_sum,
)
from tickertide.sources.tables import create_local_table

MAX_SOURCES = 100_000
# Weights are quantised to this resolution, which represents thousandths and 1/2 to 1/10 exactly.
WEIGHT_RESOLUTION = 126_000
# Each source is sorted in bands of about this size, using between 2**12 and 2**22 bands.
_BAND_SIZE = 1 << 22
_LEAST_BAND_BITS = 12
_MOST_BAND_BITS = 22


@dataclass(frozen=True)
class MixSettings:
    """Block size, mix length as a multiple of the total source size, and shuffle seed.

    By default, a source's weight is its size raised to the power of 1 / ``temperature``.
    """

    block_size: int = 8192
    length: float = 1.0
    temperature: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.block_size, self.length, self.temperature) <= 0:
            raise ValueError("block_size, length and temperature must be positive")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
    keep: Sequence[str] = ("doc_id", "source"),
) -> DataFrame:
    """Return one row per document occurrence in the mix, with ``position`` as the sort key.

    Besides the columns in ``keep``, each row has its source's ``target_weight`` and ``epoch``, the
    ``block`` it starts in, and that block's ``release, deadline, slot``. Documents are never split.
    They are measured in characters unless ``size`` provides another measure, such as token counts.

    Sources larger than their share are downsampled, smaller ones are upsampled by repetition, and
    those without a positive weight are excluded. Null is a valid source. Null and empty texts have
    size 1, and duplicate rows are separate documents. Other columns are ignored, and empty input
    produces an empty result. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    """
    spark = docs.sparkSession
    size = F.length(text_or_empty()) if size is None else size
    rows = docs.select(
        struct(*keep).alias("kept"),
        col("source").cast("string").alias("name"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        xxhash64(lit(settings.seed), *build_key_columns()).alias("order"),
    )
    source_sizes = _collect_source_sizes(rows)
    if weights is None:
        weights = {
            name: total ** (1 / settings.temperature)
            for name, total in source_sizes.items()
        }
    source_names = [name for name in source_sizes if weights.get(name, 0) > 0]
    shares = to_integer_shares([weights[name] for name in source_names])
    schedule, period = list(schedule_pfair_period(shares)), max(sum(shares), 1)

    n_slots = math.ceil(
        settings.length * sum(map(source_sizes.get, source_names)) / settings.block_size
    )
    remainder_blocks = Counter(
        source_id for source_id, *_ in schedule[: n_slots % period]
    )
    sources = [
        (
            source_id,
            name,
            source_sizes[name],
            share,
            n_slots // period * share + remainder_blocks[source_id],
        )
        for source_id, (name, share) in enumerate(zip(source_names, shares))
    ]
    sources = create_local_table(
        spark,
        sources,
        "source int, known string, total long, share long, n_blocks long",
    )
    schedule = create_local_table(
        spark, schedule, "source int, turn long, release long, deadline long, slot long"
    )

    rows = collapse_duplicates(rows, ["order"])
    rows = rows.join(broadcast(sources), col("name").eqNullSafe(col("known")))
    rows = _with_offsets(rows, band_bits(max(source_sizes.values(), default=0)))
    occurrences = _expand_source_passes(rows, settings.block_size).join(
        broadcast(schedule), ["source", "turn"]
    )
    period_start = expr("block DIV share") * period
    return occurrences.select(
        "kept.*",
        (col("share") / period).alias("target_weight"),
        "epoch",
        "block",
        *(
            (period_start + col(name)).alias(name)
            for name in ("release", "deadline", "slot")
        ),
        ((period_start + col("slot")) * settings.block_size + col("within")).alias(
            "position"
        ),
    )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return the smallest positive integers proportional to the quantised weights."""
    total = sum(weights)
    shares = [max(round(weight / total * WEIGHT_RESOLUTION), 1) for weight in weights]
    divisor = math.gcd(*shares)
    return [share // divisor for share in shares]


def schedule_pfair_period(
    shares: Sequence[int],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (source id, block index, release, deadline, slot) for each slot in one period."""
    period = sum(shares)
    pending = [(0, source_id, 0) for source_id in range(len(shares))]
    ready: list[tuple[int, int, int, int]] = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            release, source_id, block_idx = heapq.heappop(pending)
            deadline = -(-(block_idx + 1) * period // shares[source_id])
            heapq.heappush(ready, (deadline, source_id, block_idx, release))
        deadline, source_id, block_idx, release = heapq.heappop(ready)
        yield source_id, block_idx, release, deadline, slot
        heapq.heappush(
            pending,
            ((block_idx + 1) * period // shares[source_id], source_id, block_idx + 1),
        )


def band_bits(source_size: int) -> int:
    """Return how many leading sort key bits split a source into bands that each fit in one task."""
    required_bits = (source_size // _BAND_SIZE).bit_length()
    return min(max(required_bits, _LEAST_BAND_BITS), _MOST_BAND_BITS)


def _collect_source_sizes(rows: DataFrame) -> dict[str | None, int]:
    source_sizes = (
        rows.groupBy("name").agg(F.sum("size")).orderBy("name").take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    return dict(source_sizes)


def _with_offsets(rows: DataFrame, leading_bits: int) -> DataFrame:
    """Add each document's offset within its source as ``before``; duplicates are adjacent."""
    rows = rows.withColumn("extent", col("size") * col("copies"))
    rows = with_exclusive_prefix_sum(
        rows, ["source"], ["order"], "extent", 64 - leading_bits
    )
    return expand_duplicates(rows).withColumn("before", expr("before + copy * size"))


def _expand_source_passes(rows: DataFrame, block_size: int) -> DataFrame:
    """Explode each document into one row per epoch in which it starts within its source's budget."""
    rows = rows.withColumn("room", col("n_blocks") * block_size - col("before"))
    epochs = when(col("room") > 0, sequence(lit(0), expr("(room - 1) DIV total")))
    return (
        rows.withColumn("epoch", explode(epochs))
        .withColumn("start", expr("epoch * total + before"))
        .withColumn("block", expr(f"start DIV {block_size}"))
        .withColumns(
            {"turn": expr("block % share"), "within": col("start") % block_size}
        )
    )
