import pytest
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickertide.sources.storage import materialize
from tickertide.sources.tables import create_local_table

BENCHMARK_QUESTION = generate_text(70, 30)


def create_corpus_df(spark, rows):
    metadata_columns = {
        "lang": when(col("doc_id") > 3, "aa"),
        "source": (col("doc_id") % 2).cast("string"),
        "n_chars": length("text"),
    }
    return create_documents_df(spark, rows).withColumns(metadata_columns)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_local_table(
        spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_expected_rows(spark, folder):
    injected_rows = [
        (20, "12 34 !!"),
        (21, generate_text(21, 100)),
        (22, generate_text(21, 100).replace(" ", "\t ")),
        (23, generate_text(23, 3000)),
        (24, generate_text(23, 3000) + " bad"),
        (25, f"{generate_text(25, 500)} {BENCHMARK_QUESTION} {generate_text(26, 500)}"),
    ]
    docs, removed_ids = (
        with_conflicting_columns(
            create_corpus_df(spark, make_edge_case_rows() + injected_rows)
        ),
        {},
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_docs = materialize(stage(spark, docs, folder), name)
        assert filtered_docs.columns == docs.columns and collect_multiset(
            filtered_docs
        ) <= collect_multiset(docs)
        removed_ids[name] = {
            row[0] for row in collect_multiset(docs) - collect_multiset(filtered_docs)
        }
        docs = filtered_docs

    assert removed_ids == {
        "language_id": {0, 1, 2, 20, None},
        "exact_dedup": {6, 21, None},
        "simhash_near_dedup": {24},
        "decontamination": {25},
    }
    assert set(collect_multiset(mix_stage(spark, docs, folder).select("text"))) <= set(
        collect_multiset(docs.select("text"))
    )


@pytest.mark.parametrize("rows", [[], [(1, "without any label")]])
def test_end_to_end_on_empty_or_unlabelled_corpus(spark, folder, rows):
    create_corpus_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert set(
        collect_multiset(corpus_pipeline.run(spark, folder).select("doc_id", "text"))
    ) == set(rows)
