"""Detect personally identifiable information (PII) with patterns and a character-level BiLSTM-CRF.

The patterns have high precision but low recall. The tagger, trained on labelled spans, scans every
text in full and adds near matches: a card number with a typo, a phone number without its country
code, an email address with ``[at]``. If no labelled spans are available, ``label_with_patterns``
generates weak labels from the corpus itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    pmod,
    size,
    substring,
    xxhash64,
)

from tickertide.llm.batches import slice_by_size, broadcast_model
from tickertide.llm.documents import text_or_empty
from tickertide.llm.pii_patterns import (
    PII_KINDS,
    Span,
    find_validated_spans,
    find_plausible_spans,
)
from tickertide.llm.sampling import sample_bottom_k
from tickertide.llm.span_tagger import (
    Example,
    SpanTagger,
    TaggerTrainingSettings,
    fit_tagger,
)
from tickertide.operators.distribution import repartition_if_small

SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_BATCH_BYTES = 1 << 20
_BYTES_PER_WINDOW = 256


def detect_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Detect and redact PII, returning ``doc_id, base_spans, spans, redacted`` for each row.

    Each span has a ``kind`` and character offsets ``start`` and ``end`` (exclusive). Spans are
    sorted by start, then kind. ``base_spans`` holds the pattern matches, and ``spans`` holds all of
    those plus the tagger's spans that do not overlap them. In ``redacted``, each span is replaced
    by its kind in brackets.

    Null text is treated as empty and has no spans. Rows are processed independently, so null and
    duplicate ids pass through. Other columns are ignored, and empty input produces an empty result.
    """
    fetch_tagger = broadcast_model(docs.sparkSession, tagger)

    def detect_batch(texts: pa.Array) -> pa.Array:
        task_tagger, detections = fetch_tagger(), []
        sizes = pc.binary_length(texts).to_numpy() + _BYTES_PER_WINDOW
        for batch_slice in slice_by_size(sizes, _BATCH_BYTES):
            batch = texts[batch_slice].to_pylist()
            detections.extend(map(_combine_spans, batch, task_tagger.tag(batch)))
        return pa.array(
            detections,
            pa.struct({"base_spans": _SPANS_ARROW_TYPE, "spans": _SPANS_ARROW_TYPE}),
        )

    detect_udf = arrow_udf(
        detect_batch, f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    )
    rows = repartition_if_small(docs.select("doc_id", text_or_empty())).withColumn(
        "found", detect_udf("text")
    )
    redacted = arrow_udf(_redact, "string")("text", "found.spans")
    return rows.select("doc_id", "found.*", redacted.alias("redacted"))


def label_with_patterns(docs: DataFrame) -> DataFrame:
    """Return each ``text`` with the ``spans`` that resemble PII, for use as weak training labels."""

    def label_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_plausible_spans(text.as_py()) for text in texts], _SPANS_ARROW_TYPE
        )

    return docs.select(text_or_empty()).withColumn(
        "spans", arrow_udf(label_batch, SPANS_SCHEMA)("text")
    )


def train_tagger(
    labelled: DataFrame, settings: TaggerTrainingSettings = TaggerTrainingSettings()
) -> SpanTagger:
    """Fit a tagger to a sample of ``text`` and ``spans`` that does not depend on partitioning.

    The tagger learns whichever kinds are labelled. If there are none, it never predicts a span.
    """
    text_hash = xxhash64("text", lit(settings.seed))
    excerpt_chars = settings.excerpt_chars
    sampled_span = get(
        "spans", pmod(text_hash, greatest(size("spans"), lit(1))).cast("int")
    )
    centre = coalesce(sampled_span["start"], pmod(text_hash, length("text") + 1))
    rows = labelled.filter(col("text") != "").select(
        "text",
        "spans",
        greatest(centre - excerpt_chars // 2, lit(0)).cast("int").alias("first"),
    )

    def overlaps_excerpt(span: Column) -> Column:
        return (span["end"] > col("first")) & (
            span["start"] < col("first") + excerpt_chars
        )

    excerpts = rows.select(
        substring("text", col("first") + 1, excerpt_chars).alias("excerpt"),
        "first",
        F.filter(coalesce("spans", array()), overlaps_excerpt).alias("spans"),
        text_hash.alias("draw"),
    ).withColumn("has_spans", size("spans") > 0)
    sample = sample_bottom_k(excerpts, "has_spans", settings.sample_rows, max_groups=2)
    return fit_tagger(
        [_build_example(row.excerpt, row.first, row.spans) for row in sample], settings
    )


def _build_example(excerpt: str, offset: int, spans: Sequence[Span]) -> Example:
    relative_spans = (
        (kind, max(start - offset, 0), min(end - offset, len(excerpt)))
        for kind, start, end in spans
    )
    return excerpt, [
        (kind, start, end)
        for kind, start, end in relative_spans
        if kind and start < end
    ]


def _combine_spans(text: str, tagged: list[Span]) -> tuple[list[Span], list[Span]]:
    base_spans = find_validated_spans(text)
    coverage_mask = bytearray(len(text))
    for _, start, end in base_spans:
        coverage_mask[start:end] = b"\1" * (end - start)
    extra_spans = [
        (kind, start, end)
        for kind, start, end in tagged
        if not any(coverage_mask[start:end])
    ]
    return sorted(base_spans, key=_span_sort_key), sorted(
        base_spans + extra_spans, key=_span_sort_key
    )


def _span_sort_key(span: Span) -> tuple[int, int]:
    kind, start, _ = span
    return start, (*PII_KINDS, kind).index(kind)


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def iter_redacted_parts(text: pa.Scalar, text_spans: pa.Scalar) -> Iterator[str]:
        raw_text, cursor = text.as_py(), 0
        for span in text_spans.as_py():
            if span["start"] >= cursor:
                yield f"{raw_text[cursor : span['start']]}[{span['kind'].upper()}]"
            cursor = max(cursor, span["end"])
        yield raw_text[cursor:]

    return pa.array(map("".join, map(iter_redacted_parts, texts, spans)), pa.string())
