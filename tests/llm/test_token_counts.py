import os
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tickertide.llm import queries, vocabularies
from tickertide.llm.documents import read_corpus_table
from tickertide.llm.token_counts import (
    assign_tokens_to_sections,
    build_sections_from_columns,
    count_tokens_by_section,
)
from tickertide.llm.vocabularies import Vocabulary


def get_vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_reference_counts(rows):
    """Count tokens per line by brute force, using the default vocabulary with an independent library."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        *terminated_lines, last_line = (text or "").split("\n")
        line_lengths = [len(line) + 1 for line in terminated_lines] + [
            len(last_line)
        ] * bool(last_line or not terminated_lines)
        token_spans = tokenizer.encode(text or "", add_special_tokens=False).offsets
        starts, ends = np.array(token_spans).reshape(-1, 2).T
        line_spans = list(pairwise(accumulate(line_lengths, initial=0)))
        overlaps = np.array(
            [np.minimum(ends, b) - np.maximum(starts, a) for a, b in line_spans]
        )
        section_indices = overlaps.argmax(axis=0)
        is_crossing = (overlaps > 0).sum(axis=0) > 1
        for i, line_span in enumerate(line_spans):
            counts = (
                (section_indices == i).sum(),
                is_crossing[section_indices == i].sum(),
                len(token_spans),
            )
            yield doc_id, "body" if i else "title", i, *line_span, *counts


def test_query_matches_brute_force_reference(spark, tiny):
    rows = read_corpus_table(spark, tiny).select("doc_id", "text").collect()
    assert collect_multiset(queries.section_tokens(spark, tiny)) == Counter(
        compute_reference_counts(rows)
    )


def test_edge_case_rows_match_reference(spark):
    rows = make_edge_case_rows() + [(20, "a\n\n\nb\n"), (21, "<|endoftext|>")]
    counts_df = count_tokens_by_section(
        with_conflicting_columns(create_documents_df(spark, rows)), Vocabulary.read()
    )
    assert collect_multiset(counts_df) == Counter(compute_reference_counts(rows))


@pytest.mark.parametrize(
    "rule, owners", [("first", [0, 0, 3]), ("last", [0, 3, 4]), ("majority", [0, 2, 3])]
)
def test_assignment_rules_for_tokens_crossing_section_boundaries(rule, owners):
    boundaries = np.array([0, 3, 3, 7, 10, 12])
    section_indices, is_crossing = assign_tokens_to_sections(
        np.array([0, 2, 8]), np.array([2, 8, 12]), boundaries, rule
    )
    assert (section_indices.tolist(), is_crossing.tolist()) == (
        owners,
        [False, True, True],
    )


def test_fields_are_encoded_as_one_document(spark):
    docs_df = create_documents_df(
        spark, [(1, "world", "Hello"), (2, "world", None)], ", title string"
    )
    sections = build_sections_from_columns("title", "text", separator=" ")
    counts_df = count_tokens_by_section(docs_df, Vocabulary.read(), sections)
    assert set(
        collect_multiset(
            counts_df.select("doc_id", "section", "n_tokens", "n_crossing")
        )
    ) == {
        (1, "title", 1, 0),
        (1, "text", 1, 1),
        (2, "title", 0, 0),
        (2, "text", 1, 1),
    }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_vocabularies_preserve_total_token_count(spark, name):
    path = get_vocabulary_path(name)
    texts = ["", " ", "One  line\n数据 🙂\n\n ünd more "]
    if name.endswith(".model"):
        tokens = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        tokens = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    counts_df = count_tokens_by_section(
        create_documents_df(spark, enumerate(texts)), Vocabulary.read(path)
    )
    totals = dict(counts_df.groupBy("doc_id").sum("n_tokens").collect())
    assert totals == dict(enumerate(map(len, tokens)))


def test_long_text_tokenization_matches_short_text_path(monkeypatch):
    encode = Vocabulary.read().encoder()
    text = "It's  a 数据 test,\n\n 42!"
    assert encode("a" + " " * 1_100_000 + "b")[1][-1] == 1_100_002
    expected = encode(text)
    monkeypatch.setattr(vocabularies, "_SAFE_CHARS", 0)
    np.testing.assert_array_equal(encode(text), expected)


def test_empty_table(spark):
    assert (
        count_tokens_by_section(
            create_documents_df(spark, []), Vocabulary.read()
        ).collect()
        == []
    )
