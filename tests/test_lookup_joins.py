"""Tests for join strategy selection when a lookup is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.lookup import BROADCAST_SETTING, Lookup, join_lookups
from tests.support import get_executed_plan, session_settings, values


@pytest.mark.parametrize("n_hot", [1, 1000])
@pytest.mark.parametrize(
    ("times_the_limit", "join"), [(2, "ShuffledHashJoin"), (8, "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_for_large_lookup_partitions(
    spark, as_if_large, n_hot, times_the_limit, join
):
    df = spark.range(2001).selectExpr(
        "id AS row_id", f"nullif(greatest(id, {n_hot - 1}), 2000) AS k"
    )
    lookup = Lookup.learn(df, "k", n=F.count("*"))
    with session_settings(
        spark, {BROADCAST_SETTING: str(lookup.n_bytes // times_the_limit)}
    ):
        joined_df = join_lookups(df, lookup)
    assert join in get_executed_plan(joined_df)
    assert values(joined_df, "n") == [n_hot] * n_hot + [1] * (2000 - n_hot) + [None]
