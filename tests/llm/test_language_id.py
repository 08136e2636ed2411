import random
import zlib

import pytest

from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickertide.llm import queries
from tickertide.llm.documents import read_corpus_table
from tickertide.llm.language_id import (
    LanguageTrainingSettings,
    identify_languages,
    filter_languages,
    train_language_model,
)


def generate_second_language_text(seed, n_words):
    """Generate text in a second synthetic language that shares letters and "da" with the first."""
    rng = random.Random(seed)
    syllables = ["ko", "ta", "mi", "da", "ru"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, f"{generate_text(i, 9)} da " * 5, "aa") for i in range(40)]
    rows += [(i, generate_second_language_text(i, 50), "kk") for i in range(40)]
    rows += [(1, None, "zz"), (2, "123", "zz"), (3, "unlabelled", None)]
    training_docs = with_conflicting_columns(
        create_documents_df(spark, rows, ", lang string")
    )
    return train_language_model(training_docs, LanguageTrainingSettings(steps=30))


def test_query_is_accurate_on_held_out_documents(spark, small):
    labels = read_corpus_table(spark, small).select("doc_id", "lang")
    rows = queries.languages(spark, small).join(labels, "doc_id").collect()
    assert len(rows) == labels.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_splits_code_switched_text_at_language_boundaries(model):
    first = generate_text(90, 20)
    second = generate_second_language_text(91, 10)
    third = generate_text(92, 10)
    [(language, score, spans)] = model.judge([f"{first}. {second}, {third}"])
    second_start = len(first) + 2
    third_start = len(first) + len(second) + 4
    assert (language, score) == ("aa", pytest.approx(0.75, abs=0.02))
    end = third_start + len(third)
    assert spans == [
        ("aa", 0, second_start - 2),
        ("kk", second_start, third_start - 2),
        ("aa", third_start, end),
    ]


def test_merges_spans_across_chunks_of_long_text(model):
    first = generate_text(1, 50) * 300
    second = generate_second_language_text(1, 50) * 100
    [(language, _, spans)] = model.judge([f"{first} {second}"])
    assert (language, [span[1] for span in spans]) == ("aa", [0, len(first) + 1])


def test_classifies_ambiguous_word_from_context(model):
    texts = [
        f"{generate(1, 5)} da {generate(2, 5)}"
        for generate in (generate_text, generate_second_language_text)
    ]
    assert [[span[0] for span in spans] for *_, spans in model.judge(texts)] == [
        ["aa"],
        ["kk"],
    ]


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_rows(), (20, "12 + 3 = 15 ́")])
    )
    rows = identify_languages(docs, model).collect()
    assert model.languages == ["aa", "kk"] and len(rows) == docs.count()
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(doc_id, 0) for doc_id in (0, 1, 2, 20, None)}
    assert {row.lang_pred for row in rows if row.doc_id in (4, 5, 6, 7)} == {"aa"}


def test_filter_keeps_target_language_rows_unchanged(spark, model):
    texts = [
        generate_text(1, 30),
        generate_second_language_text(1, 30),
        f"{generate_text(2, 18)} {generate_second_language_text(2, 12)}",
        None,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    assert collect_multiset(filter_languages(docs, model)) == collect_multiset(
        docs.filter("doc_id < 3")
    )
    assert collect_multiset(
        filter_languages(docs, model, ["aa"], 0.8)
    ) == collect_multiset(docs.filter("doc_id = 0"))


def test_empty_tables(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    empty_model = train_language_model(create_documents_df(spark, [], ", lang string"))
    assert empty_model.judge(["some words"]) == [("und", 0.0, [])]
