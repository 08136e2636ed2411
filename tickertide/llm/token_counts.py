"""Count tokens per field or section by tokenizing the whole document once.

Tokenizing sections separately changes the tokens at their boundaries, so the counts would not sum
to what a model sees. Instead, each token's character span is joined to the sections it overlaps,
and an explicit attribution rule assigns a token that overlaps several to exactly one of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    length,
    lit,
    nvl,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from tickertide.llm.batches import concat_ranges, broadcast_model, split_batches
from tickertide.llm.documents import text_or_empty
from tickertide.llm.vocabularies import Encoder, Vocabulary
from tickertide.operators.distribution import repartition_if_small

ATTRIBUTION_RULES = ("majority", "first", "last")
_COUNT_FIELDS = ("section_no", "start", "end", "n_tokens", "n_crossing", "doc_tokens")


def split_line_sections(text_column: str = "text") -> Column:
    """Split text into lines, keeping line breaks. The first is ``title``, the rest ``body``."""

    def to_section(line: Column, index: Column) -> Column:
        section_name = when(index == 0, "title").otherwise("body")
        return struct(section_name.alias("name"), line.alias("text"))

    lines = regexp_extract_all(
        text_or_empty(text_column), lit(r"[^\n]*+\n|[^\n]+|\A"), 0
    )
    return transform(lines, to_section)


def build_sections_from_columns(*columns: str, separator: str = "\n") -> Column:
    """Build one section per text column. Each separator belongs to the preceding section."""
    texts = [concat(text_or_empty(name), lit(separator)) for name in columns[:-1]]
    fields = zip(columns, [*texts, text_or_empty(columns[-1])])
    return array(
        *(struct(lit(n).alias("name"), text.alias("text")) for n, text in fields)
    )


def count_tokens_by_section(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Count the tokens in each section of each document.

    Returns ``doc_id, section, section_no, start, end, n_tokens, n_crossing, doc_tokens``.

    ``sections`` is an array of ``name`` and ``text`` structs whose texts concatenate to the
    document; it defaults to one section per line. A token that crosses a boundary is assigned to
    the ``first`` or ``last`` section it overlaps, or by ``majority`` to the one with the largest
    overlap, with ties going to the earlier section. ``n_crossing`` counts these tokens, and a
    document's ``n_tokens`` always sum to its ``doc_tokens``.

    Null or empty text yields one empty section with no tokens. Rows with null or duplicate ids are
    still counted. Other columns are ignored, and empty input returns an empty result.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    fetch_vocabulary = broadcast_model(docs.sparkSession, vocabulary)

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = fetch_vocabulary().encoder()
        return (
            _count_batch_tokens(batch, encode, rule)
            for batch in split_batches(batches, "text")
        )

    doc_sections = docs.select(
        "doc_id",
        (split_line_sections() if sections is None else sections).alias("part"),
    )
    texts = repartition_if_small(doc_sections).select(
        col("doc_id").cast("long"),
        concat_ws("", "part.text").alias("text"),
        col("part.name").alias("names"),
        transform("part.text", lambda text: nvl(length(text), lit(0))).alias("sizes"),
    )
    counts_schema = ", ".join(f"{name} long" for name in _COUNT_FIELDS)
    return texts.mapInArrow(
        count_partition_tokens, f"doc_id long, section string, {counts_schema}"
    )


def assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and whether the token crosses a boundary.

    Section i spans ``boundaries[i]`` to ``boundaries[i + 1]``.
    """
    first = boundaries.searchsorted(starts, "right") - 1
    last = boundaries.searchsorted(ends, "left") - 1
    is_crossing = first != last
    assignments = last if rule == "last" else first
    if rule == "majority":
        n_sections = (last - first + 1)[is_crossing]
        token_idx = np.repeat(np.flatnonzero(is_crossing), n_sections)
        section_idx = first[token_idx] + concat_ranges(n_sections)
        overlap = np.minimum(ends[token_idx], boundaries[section_idx + 1])
        overlap -= np.maximum(starts[token_idx], boundaries[section_idx])
        assignments[is_crossing] = section_idx[np.lexsort((-overlap, token_idx))][
            n_sections.cumsum() - n_sections
        ]
    return assignments, is_crossing


def _count_batch_tokens(
    batch: pa.RecordBatch, encode: Encoder, rule: str
) -> pa.RecordBatch:
    """Count tokens per section, using batch-wide offsets to assign all tokens in one pass."""
    starts, ends = zip(*map(encode, batch["text"].to_pylist()))
    doc_tokens = np.array([len(token_starts) for token_starts in starts])
    n_chars = pc.utf8_length(batch["text"]).to_numpy()
    doc_starts = n_chars.cumsum() - n_chars
    shift = np.repeat(doc_starts, doc_tokens)

    doc_idx = pc.list_parent_indices(batch["sizes"]).to_numpy()
    boundaries = np.append(0, batch["sizes"].flatten().to_numpy().cumsum())
    assignments, is_crossing = assign_tokens_to_sections(
        np.concatenate(starts) + shift, np.concatenate(ends) + shift, boundaries, rule
    )
    counts = [
        concat_ranges(np.bincount(doc_idx)),
        boundaries[:-1] - doc_starts[doc_idx],
        boundaries[1:] - doc_starts[doc_idx],
        np.bincount(assignments, minlength=len(doc_idx)),
        np.bincount(assignments[is_crossing], minlength=len(doc_idx)),
        doc_tokens[doc_idx],
    ]
    columns = [batch["doc_id"].take(doc_idx), batch["names"].flatten(), *counts]
    return pa.record_batch(columns, ["doc_id", "section", *_COUNT_FIELDS])
