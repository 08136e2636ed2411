from unittest import mock

import pytest

from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    query_duckdb_multiset,
    with_conflicting_columns,
)
from tickertide.llm import decontamination, queries
from tickertide.llm.decontamination import (
    CONTAINED_ITEMS_SQL,
    find_contained_items,
    drop_contaminated,
)
from tickertide.llm.documents import read_corpus_table
from tickertide.operators import distribution
from tickertide.sources.tables import create_local_table


def create_benchmark_df(spark, rows):
    return create_local_table(spark, rows, "item_id long, text string")


def test_query_matches_reference_sql(spark, small):
    tables = {
        name: read_corpus_table(spark, small, name)
        for name in ("documents", "benchmark")
    }
    actual = collect_multiset(queries.benchmark_leaks(spark, small))
    assert actual and actual == query_duckdb_multiset(CONTAINED_ITEMS_SQL, **tables)


@pytest.mark.parametrize("broadcast", [True, False])
def test_detects_items_of_any_size_at_threshold(
    spark, set_option, monkeypatch, broadcast
):
    if not broadcast:
        set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(distribution, "MAX_BROADCAST_BYTES", 0)
    items = [
        (size, generate_text(size, size))
        for size in (2, 4, 5, 9, 14, 19, 24, 36, 54, 104, 304)
    ]
    texts = [
        f"{generate_text(1, 300)} {' '.join(text.split()[: size - n_dropped]).upper()}, {generate_text(3, 50)}"
        for size, text in items
        for n_dropped in (0, max(size - 4, 0) // 5, max(size - 4, 0) // 5 + 1)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    benchmark = create_benchmark_df(spark, items)
    actual = collect_multiset(find_contained_items(docs, benchmark))
    assert actual == query_duckdb_multiset(
        CONTAINED_ITEMS_SQL, documents=docs, benchmark=benchmark
    )
    assert {row[0] for row in actual} == {i for i in range(len(texts)) if i % 3 < 2}


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    leaked_text = generate_text(300, 20)
    items = [
        (1, None),
        (2, "?!"),
        (3, leaked_text),
        (3, leaked_text),
        (3, generate_text(1, 9)),
        (None, generate_text(8, 30)),
    ]
    docs = create_documents_df(spark, make_edge_case_rows())
    benchmark = create_benchmark_df(spark, items)
    actual = collect_multiset(
        find_contained_items(
            with_conflicting_columns(docs), with_conflicting_columns(benchmark)
        )
    )
    expected = [(4, 3, 16), (5, 3, 16), (6, 3, 5), (7, None, 26), (None, None, 26)]
    assert actual == {
        (doc_id, item_id, size, size, 1.0): 1 for doc_id, item_id, size in expected
    }


def test_shared_instruction_prefix_generates_no_candidates(spark):
    instruction = generate_text(0, 25)
    items = [(i, f"{instruction} {generate_text(i, 20)}") for i in range(1, 200)]
    docs = create_documents_df(
        spark, [(i, instruction) for i in range(1, 200)] + [(0, items[6][1])]
    )
    verify = decontamination._shared_shingles
    with mock.patch.object(
        decontamination, "_shared_shingles", wraps=verify
    ) as verify_spy:
        matches = find_contained_items(docs, create_benchmark_df(spark, items))
    assert list(collect_multiset(matches.select("doc_id", "item_id"))) == [(0, 7)]
    assert verify_spy.call_args.args[2].count() == 1


def test_drop_contaminated_keeps_clean_text_with_same_id(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    clean_docs = drop_contaminated(
        docs, create_benchmark_df(spark, [(1, generate_text(8, 30))])
    )
    assert collect_multiset(clean_docs) == collect_multiset(
        docs.filter(~docs.text.eqNullSafe(generate_text(8, 120)))
    )


def test_empty_tables(spark):
    assert (
        find_contained_items(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
