import random
from collections import Counter
from os.path import commonprefix

import pytest

from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_duplicate_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickertide.llm import queries, suffix_array
from tickertide.llm.documents import read_corpus_table
from tickertide.llm.line_dedup import remove_repeated_lines
from tickertide.sources.tables import create_local_table

COMPARED_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def reference_line_dedup(rows, min_lines):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(map(tuple, rows)), key=lambda row: (row[0] is None, row[0])
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        # A run needs at least two non-blank lines to enclose a blank line.
        run_lengths = {min_lines, max(min_lines, 2)}
        for run in (
            run
            for n in run_lengths
            for run in zip(*(nonblank_indices[offset:] for offset in range(n)))
        ):
            content = tuple(lines[i].strip() for i in run)
            if content in seen:
                removed_indices.update(range(run[0], run[-1] + 1))
            seen.add(content)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            len(lines),
            len(removed_indices),
        )
    return Counter(results[tuple(row)] for row in rows)


def test_query_matches_brute_force_reference(spark, tiny):
    rows = read_corpus_table(spark, tiny).select("doc_id", "text").collect()
    assert collect_multiset(
        queries.repeated_lines(spark, tiny).select(*COMPARED_COLUMNS)
    ) == reference_line_dedup(rows, 1)


def test_query_removes_single_duplicate_lines_and_blanks_inside_duplicate_runs(
    spark, tmp_path
):
    line = generate_text(1, 680)
    expected_by_input = {
        line: line,
        f"{line} ": "",
        f"before\n{line}\nafter": "before\nafter",
        "ok\nown\nok": "ok\nown",
        "a\nb\nc": "a\nb\nc",
        "a\n\nb\nnew": "new",
        "a\n\nc\nother": "\nother",
    }
    create_documents_df(spark, enumerate(expected_by_input)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.repeated_lines(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.text for row in result] == list(expected_by_input.values())


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_handles_edge_case_rows_blank_lines_and_skew(spark, min_lines):
    rng = random.Random(4)
    lines = ["a", "b", " b\r", "c", "", "d"]
    random_rows = [
        (100 + i, "\n".join(rng.choices(lines, k=i % 15))) for i in range(90)
    ]
    skewed_rows = [(500 + i, f"own {i}\nx\ny\nz\nnext {i % 50}") for i in range(400)]
    rows = make_edge_case_rows() + random_rows + skewed_rows + [(50, "same\n" * 9)]
    result = remove_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows)), min_lines
    )
    assert collect_multiset(result.select(*COMPARED_COLUMNS)) == reference_line_dedup(
        rows, min_lines
    )


def test_duplicate_rows_get_identical_results(spark):
    result = remove_repeated_lines(create_documents_df(spark, make_duplicate_rows()))
    assert collect_multiset(result.select(*COMPARED_COLUMNS)) == reference_line_dedup(
        make_duplicate_rows(), 2
    )


def test_suffix_array_and_common_prefixes_are_exact(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "RANK_BAND_BITS", 2)
    rng = random.Random(5)
    shared_symbols = rng.choices(range(3), k=14)
    sequences = [
        rng.choices(range(2), k=4) + shared_symbols[i:] + [i % 2] for i in range(8)
    ]
    sequences += [[1] * 11, [1] * 11, [0]]
    sequences_df = create_local_table(
        spark, enumerate(sequences), "sequence long, symbols array<long>"
    )
    rows = suffix_array.suffix_array(sequences_df).orderBy("rank").collect()

    suffixes = [sequences[row.sequence][row.offset :] for row in rows]
    assert [row.rank for row in rows] == list(range(sum(map(len, sequences))))
    assert suffixes == sorted(
        sequence[i:] for sequence in sequences for i in range(len(sequence))
    )
    adjacent_pairs = zip([[], *suffixes], suffixes)
    assert [row.common for row in rows] == [
        len(commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
