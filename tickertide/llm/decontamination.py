"""Benchmark contamination detection by MinHash containment, using only DataFrame operations.

Containment is the fraction of an item's distinct word shingles that occur in a document. Unlike
Jaccard similarity, it does not decrease with document length.

Items are bucketed by size, in powers of two, and each bucket has its own bottom-k MinHash sketch
length. A document's sketch holds its hashes up to the largest that any bucket needs, which is a
bottom-k sketch whose k grows with the document. An item becomes a candidate if the number of its
sketch hashes missing from the document is at most the number of missing shingles allowed for the
whole item. Sketches are longer than that limit, so there are no false negatives. Candidates are
then verified against the actual shingles.

Shingles common to many items, such as a shared instruction, are ranked last when building a
sketch. A document that contains only those is therefore not paired with all of these items.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickertide.llm.documents import (
    KEY_COLUMNS,
    drop_documents,
    key_to_doc_id,
    build_key_columns,
    text_or_empty,
)
from tickertide.llm.skew import replicated_join, salted_join
from tickertide.operators.distribution import (
    broadcast_if_small,
    can_broadcast,
    repartition_if_small,
)
from tickertide.sources.storage import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"
_SMALL_ITEM_COUNT = 4

CONTAINED_ITEMS_SQL = r"""
WITH texts AS (
    SELECT 'doc' AS side, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT side, id, hash(text) AS tag,
           regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM words WHERE side = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT side, id, tag, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS shingle
    FROM words JOIN widths ON side = 'doc' OR width = least(len(words), 5)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, tag) AS n_shingles FROM shingles WHERE side = 'item'
)
SELECT docs.id AS doc_id, items.id AS item_id, count(*) AS n_shared, n_shingles,
       count(*) / n_shingles AS containment
FROM shingles AS docs JOIN items USING (shingle)
WHERE docs.side = 'doc'
GROUP BY docs.id, docs.tag, items.id, items.tag, n_shingles
HAVING containment >= 0.8
"""


@dataclass(frozen=True)
class ContainmentSettings:
    """Containment match criteria. ``sure_hits`` trades sketch length against false candidates."""

    shingle_words: int = 5
    threshold: float = 0.8
    sure_hits: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sure_hits) < 1:
            raise ValueError(
                "threshold must be in (0, 1], shingle_words and sure_hits positive"
            )


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Find the benchmark items contained in each document.

    Returns ``doc_id, item_id, n_shared, n_shingles, containment`` for each match.

    Words are lowercased runs of letters and digits. An item shorter than a shingle must occur as
    a whole phrase. Null texts and texts without words never match, on either side. Rows with the
    same id and text count once, and null ids are reported as null. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    return _find_matches(docs, benchmark, settings).select(
        key_to_doc_id().alias("doc_id"),
        "item_id",
        "n_shared",
        "n_shingles",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop the documents matched by ``find_contained_items``, leaving all columns unchanged."""
    contaminated_keys = (
        _find_matches(docs, benchmark, settings).select(*KEY_COLUMNS).distinct()
    )
    return drop_documents(docs, materialize(contaminated_keys, "contaminated"))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    texts = repartition_if_small(
        docs.select(*build_key_columns(), text_or_empty()), *KEY_COLUMNS
    )
    items = materialize(_sketch_items(benchmark, settings), "benchmark-items")

    # Collects one row per shingle width; only items shorter than a shingle add extra widths.
    max_hashes = dict(items.groupBy("width").agg(F.max(array_max("sketch"))).collect())

    candidates = materialize(
        _find_candidate_pairs(texts, items, max_hashes), "candidates"
    )
    shared_counts = _shared_shingles(texts, items, candidates, sorted(max_hashes))
    scored = shared_counts.withColumn(
        "containment", col("n_shared") / col("n_shingles")
    )
    return scored.filter(col("containment") >= settings.threshold)


def _sketch_items(benchmark: DataFrame, settings: ContainmentSettings) -> DataFrame:
    """Return each item with its shingles, sketch and the minimum sketch hits for a candidate."""

    def get_max_missing(size: Column) -> Column:
        return floor(size * (1 - settings.threshold) + 1e-6)

    items = materialize(
        _shingle_items(benchmark, settings.shingle_words), "benchmark-shingles"
    )
    hashes = array_distinct(transform("shingles", lambda shingle: xxhash64(shingle)))
    item_hashes = items.select("item", explode(hashes).alias("hash"))
    frequent_hashes = materialize(
        item_hashes.groupBy("hash").count().filter(f"count > {_SMALL_ITEM_COUNT}"),
        "shared",
    )
    ranked = (
        salted_join(item_hashes, frequent_hashes, ["hash"], "count", ["item"], "left")
        .groupBy("item")
        .agg(sort_array(collect_list(struct("count", "hash"))).alias("ranked"))
    )
    size_bucket = F.pow(2, ceil(log2("n_shingles")))
    sketch = F.slice(
        "ranked.hash",
        1,
        (get_max_missing(size_bucket) + settings.sure_hits).cast("int"),
    )
    sketched = items.join(ranked, "item").select(*items.columns, sketch.alias("sketch"))
    return sketched.withColumn(
        "needed", F.size("sketch") - get_max_missing(col("n_shingles"))
    )


def _shingle_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    starts = sequence(lit(1), F.size("words") - col("width") + 1)
    shingles = transform(
        starts, lambda start: array_join(F.slice("words", start, "width"), " ")
    )
    return (
        benchmark.select("item_id", "text")
        .filter(col("text").rlike(_WORD))
        .distinct()
        .select(
            "item_id", monotonically_increasing_id().alias("item"), _extract_words()
        )
        .withColumn("width", least(F.size("words"), lit(shingle_words)))
        .select("item_id", "item", "width", array_distinct(shingles).alias("shingles"))
        .withColumn("n_shingles", F.size("shingles").cast("long"))
    )


def _join_items(
    rows: DataFrame,
    items: DataFrame,
    join_key: str,
    *columns: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join document rows to item columns, broadcasting or replicating the items to avoid skew."""
    if can_broadcast(items):
        return rows.join(broadcast(items.select(*columns)), join_key, how)
    return replicated_join(rows, items.select(*columns), join_key, KEY_COLUMNS, how)


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, max_hashes: dict[int, int]
) -> DataFrame:
    """Return the document-item pairs whose sketches share at least ``needed`` hashes."""

    def build_sketch(width: int, max_hash: int) -> Column:
        return F.filter(
            _build_shingles(width, xxhash64), lambda value: value <= max_hash
        )

    sketches = concat(
        array().cast("array<long>"), *map(build_sketch, max_hashes, max_hashes.values())
    )
    doc_hashes = texts.select(*KEY_COLUMNS, _extract_words()).select(
        *KEY_COLUMNS, explode(sketches).alias("hash")
    )
    hits = _join_items(
        doc_hashes, items, "hash", "item", "needed", explode("sketch").alias("hash")
    )
    hits = hits.groupBy(*KEY_COLUMNS, "item", "needed").agg(
        count_distinct("hash").alias("hits")
    )
    return hits.filter("hits >= needed").select(*KEY_COLUMNS, "item")


def _shared_shingles(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, widths: list[int]
) -> DataFrame:
    """Count each candidate pair's shared shingles exactly, comparing text rather than hashes."""
    candidate_docs = texts.join(
        broadcast_if_small(candidates), KEY_COLUMNS, "left_semi"
    ).select(*KEY_COLUMNS, _extract_words())
    shingles = concat(array().cast("array<string>"), *map(_build_shingles, widths))
    exploded_shingles = explode("shingles").alias("shingle")
    doc_shingles = candidate_docs.select(
        *KEY_COLUMNS, explode(shingles).alias("shingle")
    )
    doc_shingles = _join_items(
        doc_shingles, items, "shingle", exploded_shingles, how="left_semi"
    )

    pair_columns = [*KEY_COLUMNS, "item", "item_id", "n_shingles"]
    item_shingles = _join_items(candidates, items, "item", "*").select(
        *pair_columns, exploded_shingles
    )
    matched_shingles = item_shingles.join(
        doc_shingles, [*KEY_COLUMNS, "shingle"], "left_semi"
    )
    return matched_shingles.groupBy(*pair_columns).agg(count("*").alias("n_shared"))


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD), 0).alias("words")


def _build_shingles(
    width: int, finish: Callable[[Column], Column] = lambda text: text
) -> Column:
    """Build space-joined ``width``-word shingles from ``words`` and apply ``finish`` to each."""
    words = col("words")

    def build_shingle(start: Column) -> Column:
        return finish(
            concat_ws(" ", *(words[start + offset] for offset in range(width)))
        )

    shingles = transform(sequence(lit(0), F.size(words) - width), build_shingle)
    return when(F.size(words) >= width, shingles).otherwise(array())
