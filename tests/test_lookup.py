"""Tests that lookups are broadcast only if their measured size is small, and are otherwise joined without skew."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.lookup import (
    BROADCAST_BUDGET,
    BROADCAST_SETTING,
    Lookup,
    join_lookups,
)
from shelfcast.operators.skew import SPLITS_PER_PARTITION, find_hot_keys
from shelfcast.session import get_shuffle_partitions
from tests.support import assert_same_rows, get_executed_plan, session_settings

N_ROWS = 30_000


def make_skewed_rows(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(
        (F.col("id") % 5000).cast("string")
    )
    return spark.range(N_ROWS).select(F.col("id").alias("row_id"), key.alias("k"))


def test_small_lookup_is_broadcast_without_shuffle(spark):
    df = make_skewed_rows(spark, "hot")
    plan = get_executed_plan(join_lookups(df, Lookup.learn(df, "k", n=F.count("*"))))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_size_includes_strings_and_arrays(spark):
    df = spark.range(100).select(F.concat("id", F.repeat(F.lit("é"), 2000)).alias("k"))
    lookup = Lookup.learn(
        df, "k", sketch=F.struct(F.array_repeat(F.count("*"), 500).alias("points"))
    )
    assert 100 * 8000 < lookup.n_bytes < 100 * 8200
    with session_settings(spark, {BROADCAST_SETTING: str(100 * 8000)}):
        assert not lookup.is_small


@pytest.mark.parametrize("hot_key", ["hot", "unknown to the lookup", None])
def test_shuffle_join_spreads_hot_key_across_partitions(spark, as_if_large, hot_key):
    lookup = Lookup.learn(make_skewed_rows(spark, "hot"), "k", n=F.count("*"))
    df = make_skewed_rows(spark, hot_key)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = join_lookups(df, lookup)
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        partition_sizes = (
            joined_df.select(F.spark_partition_id().alias("task"), "n")
            .toPandas()
            .task.value_counts()
        )
    assert partition_sizes.max() < 2 * N_ROWS / 16
    assert_same_rows(
        joined_df, df.join(lookup.table, "k", "left").select("row_id", "k", "n")
    )


def test_hot_key_salt_counts_are_proportional_to_frequency(spark):
    n_rows = 3_000_000
    n_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
    key = (
        F.when(F.col("id") % 3 == 0, None)
        .when(F.col("id") < n_rows // 8, -1)
        .otherwise(F.col("id"))
    )
    salt_counts = sorted(
        n_salts
        for _, n_salts in find_hot_keys(spark.range(n_rows), [key], n_rows).collect()
    )
    assert salt_counts == pytest.approx([n_splits / 12, n_splits / 3], abs=2)


def test_small_batch_joins_large_lookup_without_shuffle(spark):
    df = make_skewed_rows(spark, None)
    lookup = Lookup.store(df.groupBy("k").count(), "k")
    batch_df = df.where("row_id < 40")
    with session_settings(
        spark, {BROADCAST_SETTING: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert not lookup.is_small
        joined_df = join_lookups(batch_df, lookup)
        assert "Exchange hashpartitioning" not in get_executed_plan(joined_df)
    assert_same_rows(joined_df, join_lookups(batch_df, lookup))


def test_small_lookups_are_broadcast_only_within_shared_budget(spark, as_if_large):
    df = make_skewed_rows(spark, "hot")
    lookups = [
        Lookup.learn(df, "k", **{f"n{index}": F.count("*")})
        for index in range(BROADCAST_BUDGET + 1)
    ]
    with session_settings(spark, {BROADCAST_SETTING: str(lookups[0].n_bytes)}):
        assert get_executed_plan(join_lookups(df, *lookups)).count("SortMergeJoin") == 1


def test_join_handles_empty_lookup_and_empty_input(spark, as_if_large):
    df = make_skewed_rows(spark, "hot")
    assert (
        join_lookups(df, Lookup.learn(df.limit(0), "k", n=F.count("*")))
        .where("n IS NULL")
        .count()
        == N_ROWS
    )
    assert join_lookups(df.limit(0), Lookup.learn(df, "k", n=F.count("*"))).count() == 0
