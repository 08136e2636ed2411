from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_duplicate_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tickertide.llm import mixing, queries
from tickertide.llm.documents import read_corpus_table
from tickertide.llm.mixing import (
    MixSettings,
    mix_sources,
    schedule_pfair_period,
    to_integer_shares,
)


def assert_within_one_block(sources, shares):
    block_counts = Counter()
    period = sum(shares.values())
    for n_slots, source in enumerate(sources, start=1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[key] * period - n_slots * shares[key]) < period
            for key in shares
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedules_every_block_between_release_and_deadline(shares):
    schedule = list(schedule_pfair_period(shares))
    assert all(release <= slot < deadline for _, _, release, deadline, slot in schedule)
    assert_within_one_block([entry[0] for entry in schedule], dict(enumerate(shares)))


def test_common_weights_convert_to_exact_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_shares([1 / 3, 2 / 3]) == [1, 2]


def test_skewed_sources_match_target_weights_in_every_prefix(spark):
    sizes = {"web": 700, "books": 40, None: 200, "unwanted": 60}
    names = [name for name, size in sizes.items() for _ in range(size)]
    docs = create_documents_df(
        spark, [(i, "x", name) for i, name in enumerate(names)], ", source string"
    )
    weights = {"web": 5, "books": 3, None: 2}
    mix = mix_sources(docs, weights, MixSettings(block_size=1), size=lit(1))
    rows = mix.orderBy("position").collect()

    assert [row.position for row in rows] == list(range(940))
    assert_within_one_block([row.source for row in rows], weights)
    assert len({(row.doc_id, row.epoch) for row in rows}) == 940
    assert set(
        Counter(row.doc_id for row in rows if row.source == "books").values()
    ) == {7, 8}
    repartitioned_mix = mix_sources(
        docs.repartition(3), weights, MixSettings(block_size=1), size=lit(1)
    )
    assert collect_multiset(repartitioned_mix) == collect_multiset(mix)


def test_query_packs_each_source_contiguously_at_target_weight(spark, small):
    sizes = read_corpus_table(spark, small).select(
        "doc_id", length("text").alias("size")
    )
    mix = (
        queries.source_mix(spark, small)
        .join(sizes, "doc_id")
        .orderBy("position")
        .toPandas()
    )
    n_slots = -(-sizes.agg(F.sum("size")).first()[0] // 8192)
    assert mix.position.is_unique and mix.groupby("slot").source.nunique().max() == 1
    for _, source_rows in mix.groupby("source"):
        start_offsets = source_rows["size"].cumsum() - source_rows["size"]
        assert (
            start_offsets == source_rows.block * 8192 + source_rows.position % 8192
        ).all()
        target_blocks = source_rows.target_weight.iloc[0] * n_slots
        assert (
            start_offsets.max() / 8192 - 1
            < target_blocks
            < source_rows["size"].sum() / 8192 + 1
        )


def test_large_source_uses_more_bands_without_changing_order(spark, tiny, monkeypatch):
    large_source_size = 33 * 10**12
    bits = mixing.band_bits(large_source_size)
    assert large_source_size >> bits < 16 << 20
    baseline = collect_multiset(queries.source_mix(spark, tiny))
    monkeypatch.setattr(mixing, "band_bits", lambda size: bits)
    assert collect_multiset(queries.source_mix(spark, tiny)) == baseline


def test_first_epoch_includes_every_edge_case_row(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    ).withColumn("source", lit(None))
    first_epoch = mix_sources(docs).filter("epoch = 0")
    assert collect_multiset(first_epoch.select("doc_id")) == collect_multiset(
        docs.select("doc_id")
    )
    assert first_epoch.select("position").distinct().count() == len(
        make_edge_case_rows()
    )


def test_duplicate_rows_get_non_overlapping_position_ranges(spark):
    docs = create_documents_df(spark, make_duplicate_rows()).withColumn(
        "source", lit("web")
    )
    first_epoch = mix_sources(docs, keep=("doc_id", "text")).filter("epoch = 0")
    rows = sorted(first_epoch.collect(), key=lambda row: row.position)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_duplicate_rows()
    )
    assert all(
        b.position - a.position == len(a.text or " ") for a, b in zip(rows, rows[1:])
    )


@pytest.mark.parametrize("rows", [[], [(1, "text", "unlisted")]])
def test_mix_is_empty_when_weighted_sources_have_no_rows(spark, rows):
    assert (
        mix_sources(
            create_documents_df(spark, rows, ", source string"), {"web": 1}
        ).collect()
        == []
    )
