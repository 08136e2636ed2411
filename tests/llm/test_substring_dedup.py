import hashlib
import random
import re
from collections import Counter
from itertools import compress
from os.path import commonprefix
from unittest import mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_duplicate_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickertide.llm import bwt, queries, substring_dedup
from tickertide.llm.cuts import merge_cuts
from tickertide.llm.documents import read_corpus_table
from tickertide.llm.skew import salted_join
from tickertide.llm.substring_dedup import SubstringSettings, remove_repeated_substrings


def reference_substring_dedup(rows, window_size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + window_size]
        for _, data in encoded_docs
        for i in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded_docs:
        keep_mask = bytearray([1]) * len(data)
        for i in range(len(data) - window_size + 1):
            if window_counts[data[i : i + window_size]] > 1:
                keep_mask[i : i + window_size] = bytes(window_size)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield doc_id, len(data), keep_mask.count(0), spans, bytes(
            compress(data, keep_mask)
        )


def assert_matches_reference(docs_df, rows, config=SubstringSettings()):
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in remove_repeated_substrings(docs_df, config).collect()
    )
    assert actual == Counter(reference_substring_dedup(rows, config.min_bytes))


def test_query_matches_brute_force_reference(spark, tiny):
    rows = read_corpus_table(spark, tiny).select("doc_id", "text").collect()
    assert collect_multiset(queries.repeated_substrings(spark, tiny)) == Counter(
        (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
        for *counts, spans, deduplicated in reference_substring_dedup(rows, 400)
    )


def test_handles_edge_cases_overlaps_and_minimum_repeat_length(spark):
    passage = generate_text(20, 200).replace("é", "f")
    rows = make_edge_case_rows() + [
        (20, "x" * 400),
        (21, "y" * 401),
        (22, "ab" * 40_000),
        (23, f"<{passage[:400]}>"),
        (24, f"[{passage[:400]}]"),
        (25, f"<{passage[500:899]}>"),
        (26, f"[{passage[500:899]}]"),
    ]
    assert_matches_reference(
        with_conflicting_columns(create_documents_df(spark, rows)), rows
    )


def test_identical_rows_are_treated_as_duplicates(spark):
    assert_matches_reference(
        create_documents_df(spark, make_duplicate_rows()), make_duplicate_rows()
    )


def test_splitting_skewed_anchors_preserves_matches(spark):
    rng = random.Random(3)
    passage = generate_text(3, 12)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(30)))

    rows = [
        (doc_id, generate_noise() + passage[rng.randrange(30) :] + generate_noise())
        for doc_id in range(400)
    ]
    config = SubstringSettings(min_bytes=32, shard_bytes=200, crowded_bytes=70)
    assert_matches_reference(create_documents_df(spark, rows), rows, config)


def test_ranges_for_frequent_chunks_have_one_row_per_join_key(spark):
    # Synthetic data: a shared passage padded with varying characters, plus many duplicates of one row.
    rng = random.Random(4)
    passage = generate_text(4, 12)
    rows = [
        (doc_id, f"{rng.getrandbits(48):x}{passage}{doc_id:x}") for doc_id in range(60)
    ]
    rows += rows[:1] * 20
    config = SubstringSettings(min_bytes=15, crowded_bytes=70)
    with mock.patch.object(
        substring_dedup, "salted_join", wraps=salted_join
    ) as join_spy:
        assert_matches_reference(create_documents_df(spark, rows), rows, config)
    _, ranges_df, join_keys, *_ = join_spy.call_args.args
    assert set(collect_multiset(ranges_df.select(*join_keys)).values()) == {1}


def test_cut_count_stays_bounded_when_documents_share_a_passage(spark):
    # Synthetic data: a shared passage padded with random digits, an alphabet small enough to recur across groups.
    rng = random.Random(5)
    passage = generate_text(5, 200)

    def generate_noise():
        return "".join(rng.choices("0123456789", k=300))

    rows = [
        (doc_id, generate_noise() + passage + generate_noise()) for doc_id in range(300)
    ]
    config = SubstringSettings(shard_bytes=1 << 14, crowded_bytes=1 << 16)
    with mock.patch.object(
        substring_dedup, "merge_cuts", wraps=merge_cuts
    ) as merge_spy:
        assert_matches_reference(create_documents_df(spark, rows), rows, config)
    assert max(call.args[0].count() for call in merge_spy.call_args_list) < 12 * len(
        rows
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=4), st.integers(1, 40))
def test_bwt_merge_returns_rotation_order_and_lcp_bounds(texts, depth):
    shards = [text.encode() + b"\0" for text in texts]
    transforms = [
        bwt.transform(np.frombuffer(shard, np.uint8).astype(np.uint16))
        for shard in shards
    ]
    rotations = [
        (shard * (depth + 1))[offset : offset + depth]
        for shard, (_, suffix_array) in zip(shards, transforms)
        for offset in suffix_array
    ]
    interleave, lcp_bounds = bwt.merge(
        [last_column for last_column, _ in transforms], depth
    )
    assert interleave.tolist() == sorted(
        range(len(rotations)), key=rotations.__getitem__
    )
    for previous, current, lcp_bound in zip(interleave, interleave[1:], lcp_bounds[1:]):
        exact_lcp = len(commonprefix([rotations[previous], rotations[current]]))
        assert lcp_bound <= exact_lcp <= max(2 * lcp_bound - 1, 0)
        assert (lcp_bound == depth) == (exact_lcp == depth)


def test_empty_table(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []
