import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, xxhash64

from tests.llm.corpora import collect_multiset
from tests.support import get_physical_plan
from tickertide.llm.batches import rebatch_by_key
from tickertide.llm.sampling import sample_bottom_k
from tickertide.llm.skew import (
    collapse_duplicates,
    salted_join,
    expand_duplicates,
    with_exclusive_prefix_sum,
)


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.enabled", "false")
    df = spark.range(20_000).withColumn("key", greatest(col("id") - 15_000, lit(0)))
    lookup = df.groupBy("key").count().filter("key % 2 = 0")
    joined = salted_join(df, lookup, ["key"], "count", ["id"], "left")
    assert collect_multiset(joined) == collect_multiset(df.join(lookup, "key", "left"))
    assert (
        max(collect_multiset(joined.select(spark_partition_id(), "count")).values())
        < 5000
    )


def test_duplicates_collapse_to_one_row_and_expand_across_partitions(spark):
    df = spark.range(20_000).select(greatest(col("id") - 19_000, lit(0)).alias("key"))
    collapsed = collapse_duplicates(df, ["key"])
    assert collect_multiset(collapsed.select("copies")) == {(1,): 999, (19_001,): 1}

    expanded = expand_duplicates(collapsed)
    assert collect_multiset(expanded.select("key")) == collect_multiset(df)
    assert set(collect_multiset(expanded.select("copy"))) == set(zip(range(19_001)))
    assert max(collect_multiset(expanded.select(spark_partition_id())).values()) < 5000


def test_collapse_and_expand_avoid_shuffle_without_hot_keys(spark):
    df = spark.range(1000).select((col("id") % 100).alias("key"))
    assert "Exchange" not in get_physical_plan(
        expand_duplicates(collapse_duplicates(df, ["key"]))
    )


def test_banded_prefix_sum_matches_window_sum(spark):
    df = spark.range(-500, 500).withColumns(
        {"group": col("id") % 3, "size": F.abs("id")}
    )
    expected_prefix_sum = F.sum("size").over(
        Window.partitionBy("group").orderBy("id")
    ) - col("size")
    result = with_exclusive_prefix_sum(df, ["group"], ["id"], "size", band_bits=4)
    assert collect_multiset(result) == collect_multiset(
        df.withColumn("before", expected_prefix_sum)
    )


def test_sample_is_bounded_per_group_and_deduplicated(spark):
    text = greatest(col("id"), lit(5000))
    df = spark.range(9000).select(
        (text < 8995).alias("common"), xxhash64(text).alias("draw")
    )
    sample = sample_bottom_k(df, "common", count=50, max_groups=2)
    assert [row.common for row in sample] == [False] * 5 + [True] * 50
    assert len(set(sample)) == 55 and sample == sample_bottom_k(
        df.repartition(3), "common", 50, 2
    )
    with pytest.raises(ValueError, match="more than 1"):
        sample_bottom_k(df, "common", count=50, max_groups=1)


def test_rebatching_never_splits_a_key_across_batches():
    batches = pa.table({"key": [1, 1, 1, 1, 1, 2, 3, 3, 4, 5]}).to_batches(
        max_chunksize=2
    )
    keys_per_batch = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key", limit=3)
    ]
    assert keys_per_batch == [[1, 1, 1, 1, 1], [2, 3, 3], [4, 5]]
