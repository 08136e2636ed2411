"""Tests for PII detection. All addresses, card numbers and phone numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickertide.llm import queries
from tickertide.llm.documents import read_corpus_table, text_or_empty
from tickertide.llm.pii import (
    SPANS_SCHEMA,
    detect_pii,
    label_with_patterns,
    train_tagger,
)
from tickertide.llm.pii_patterns import find_validated_spans, find_plausible_spans
from tickertide.llm.span_tagger import CORE_CHARS, TaggerTrainingSettings, fit_tagger
from tickertide.sources.tables import create_local_table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(d << i % 2, 10)) for i, d in enumerate(reversed(digits))
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, small):
    return train_tagger(
        label_with_patterns(read_corpus_table(spark, small).filter("doc_id % 2 = 0"))
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from([*"a@.+- (é", "1.", "0255.", "256", "4111 1111", "0000", "b.c"])
    )
)
def test_linear_time_patterns_match_reference_patterns(parts):
    assert find_validated_spans("".join(parts)) == find_reference_spans("".join(parts))


def test_query_preserves_base_spans_and_does_not_flag_clean_documents(spark, small):
    texts = dict(read_corpus_table(spark, small).select("doc_id", "text").collect())
    rows = queries.personal_data(spark, small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = sorted(
            find_reference_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{2}", texts[row.doc_id])


def test_tagger_alone_detects_spans_in_held_out_documents(spark, small, tagger):
    texts = [
        row.text
        for row in read_corpus_table(spark, small).filter("doc_id % 2 = 1").collect()
    ]
    expected = {
        (i, span) for i, text in enumerate(texts) for span in find_plausible_spans(text)
    }
    predicted = {
        (i, span) for i, spans in enumerate(tagger.tag(texts)) for span in spans
    }
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted)) > 0


def test_detects_full_span_across_window_boundaries(tagger):
    phone = "+1 (202) 555-0143"
    starts = range(CORE_CHARS - 20, CORE_CHARS + 3)
    texts = [f"{('the end ' * 99)[-start:]}{phone} of it" for start in starts]
    assert tagger.tag(texts) == [
        [("phone", start, start + len(phone))] for start in starts
    ]


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    text = "call (202) 555-0143 or pay with 4111 1111 1111 1112 by 2031-03-04 to jo.42@example.com"
    row = detect_pii(create_documents_df(spark, [(1, text)]), tagger).first()
    assert [span.kind for span in row.base_spans] == ["email"]
    assert row.redacted == "call [PHONE] or pay with [CARD] by 2031-03-04 to [EMAIL]"


def test_tagger_learns_custom_entity_type(spark):
    texts = [
        f"{generate_text(i, 20)} ID#{i:06} {generate_text(i + 1, 20)}"
        for i in range(30)
    ]
    rows = [(text, [("badge", *re.search(r"ID#\d+", text).span())]) for text in texts]
    training_docs = create_local_table(
        spark, [*rows, (None, None), ("x", None)], f"text string, spans {SPANS_SCHEMA}"
    )
    custom_tagger = train_tagger(training_docs, TaggerTrainingSettings(steps=80))
    assert custom_tagger.tag(["abc ID#987654 dec"]) == [[("badge", 4, 13)]]


def test_detects_short_spans():
    texts = [
        f"{generate_text(i, 20)} {('Zoy', 'Zozy')[i % 2]} {generate_text(i + 1, 20)}"
        for i in range(30)
    ]
    examples = [(text, [("name", *re.search(r"Z\w+", text).span())]) for text in texts]
    custom_tagger = fit_tagger(examples, TaggerTrainingSettings(steps=80))
    assert custom_tagger.tag(["abc Zozy dec", "abc Zoy dec"]) == [
        [("name", 4, 8)],
        [("name", 4, 7)],
    ]


def test_handles_edge_case_rows(spark, tagger):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_rows(), (20, "a" * 1_500_000)])
    )
    result = detect_pii(docs, tagger).select("doc_id", "redacted")
    assert collect_multiset(result) == collect_multiset(
        docs.select("doc_id", text_or_empty())
    )
    assert find_validated_spans("9" * 500_000 + ".1.1.1 " + "a" * 500_000 + "@") == []


def test_empty_tables(spark, tagger):
    assert detect_pii(create_documents_df(spark, []), tagger).collect() == []
    assert train_tagger(label_with_patterns(create_documents_df(spark, []))).tag(
        ["10.0.0.1"]
    ) == [[]]
