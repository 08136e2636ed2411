from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_duplicate_rows,
    make_edge_case_rows,
    query_duckdb_multiset,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tickertide.llm import exact_dedup, queries
from tickertide.llm.documents import read_corpus_table
from tickertide.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    drop_exact_copies,
    find_duplicate_groups,
)
from tickertide.operators import distribution


def test_query_matches_reference_sql(spark, small):
    expected = query_duckdb_multiset(
        DUPLICATE_GROUPS_SQL, documents=read_corpus_table(spark, small)
    )
    assert collect_multiset(queries.exact_duplicates(spark, small)) == expected


@pytest.mark.parametrize("fan_in", [2, 8])
def test_handles_edge_case_rows_and_skewed_group(spark, fan_in):
    skewed_rows = [(100 + i, "same" + " " * (i % 3) + "text") for i in range(600)]
    docs = create_documents_df(spark, make_edge_case_rows() + skewed_rows)
    groups = find_duplicate_groups(with_conflicting_columns(docs), fan_in)
    assert collect_multiset(groups) == query_duckdb_multiset(
        DUPLICATE_GROUPS_SQL, documents=docs
    )


def test_handles_duplicate_rows_without_broadcast(spark, monkeypatch, set_option):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_BYTES", 0)
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = create_documents_df(spark, make_edge_case_rows() + make_duplicate_rows())
    assert collect_multiset(find_duplicate_groups(docs)) == query_duckdb_multiset(
        DUPLICATE_GROUPS_SQL, documents=docs
    )


def test_hash_collisions_do_not_merge_different_texts(spark):
    docs = create_documents_df(
        spark, enumerate(["ab", "a b", "cd", "c  d", "cd", "ef"])
    )
    colliding_columns = [lit(b"same").alias("digest"), lit(0).alias("n_bytes")]
    with mock.patch.object(exact_dedup, "identity") as mock_identity:
        mock_identity.return_value = [*colliding_columns, lit(0).alias("witness")]
        groups = find_duplicate_groups(docs).select("doc_id", "keep_id", "group_size")
    assert set(collect_multiset(groups)) == {
        (0, 1, 2),
        (1, 1, 2),
        (2, 3, 3),
        (3, 3, 3),
        (4, 3, 3),
        (5, 5, 1),
    }


def test_eight_sorted_runs_merge_pairwise_in_three_passes(spark):
    numeric_columns = {
        name: col("id") for name in ("key_id", "key_text", "n_chars", "row_no")
    }
    entries = (
        spark.range(64).withColumns(numeric_columns).withColumn("run", col("id") % 8)
    )
    entries = entries.select("*", *exact_dedup.identity((col("id") % 5).cast("string")))
    merged = exact_dedup.merge_runs(entries, fan_in=2)
    assert get_physical_plan(merged).count("Exchange shufflepartitionid") == 3
    assert get_physical_plan(merged).count("Exchange hash") == 1
    assert "HashAggregate" not in get_physical_plan(merged)
    assert sorted(row.group_size for row in merged.collect()) == [12, 13, 13, 13, 13]


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    deduplicated = drop_exact_copies(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated) <= collect_multiset(docs)
    assert collect_multiset(deduplicated.select("doc_id")) == collect_multiset(
        find_duplicate_groups(docs).filter("kept").select("doc_id")
    )


def test_empty_table(spark):
    assert find_duplicate_groups(create_documents_df(spark, [])).collect() == []
