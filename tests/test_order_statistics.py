"""Brute-force checks of running totals, quantiles, ranks and balanced folds, with groups spanning range partitions."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.operators import quantiles, ranks
from shelfcast.operators.folds import assign_balanced_folds
from shelfcast.operators.ordering import with_running_totals
from shelfcast.plans import validation
from shelfcast.sources.literal import create_literal_df
from tests.support import assert_same_rows, approx_list, values


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Generate skewed data: half the rows share a group, a third share a value, and some groups and values are null."""
    rng, n_rows = np.random.default_rng(1), 6000
    group = np.where(
        rng.random(n_rows) < 0.5, "hot", rng.integers(0, 300, n_rows).astype(str)
    ).astype(object)
    value = np.where(
        rng.random(n_rows) < 0.33, 1e9, 1e9 + rng.normal(size=n_rows).round(3)
    )
    group[::97], value[::53] = None, np.nan
    return pd.DataFrame(
        {
            "row_id": range(n_rows),
            "k": group,
            "x": value,
            "fold": rng.integers(0, 3, n_rows),
        }
    )


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    df = spark.range(1000).select(
        (F.col("id") < 900).alias("k"), "id", (F.col("id") % 7).alias("n")
    )
    actual = with_running_totals(df, ["k"], ["id"], ["n"]).toPandas().sort_values("id")
    assert (
        actual.n_before.tolist() == (actual.groupby("k").n.cumsum() - actual.n).tolist()
    )
    assert actual.n_total.tolist() == actual.groupby("k").n.transform("sum").tolist()


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.999, 1.0])
def test_group_and_column_quantiles_are_exact(spark, as_if_large, skewed, q):
    df = spark.createDataFrame(skewed)
    expected_by_group = skewed.groupby("k").x.quantile(q).dropna().to_dict()
    assert dict(
        quantiles.group_quantile(df, "x", "k", q, "quantile").collect()
    ) == pytest.approx(expected_by_group, rel=1e-15)
    expected_by_column = skewed[["x", "row_id"]].quantile(q).to_dict()
    assert quantiles.column_quantiles(df, ["x", "row_id"], q) == pytest.approx(
        expected_by_column, rel=1e-15
    )


def test_out_of_fold_medians_exclude_held_out_fold(spark, as_if_large, skewed):
    df = spark.createDataFrame(skewed)
    for key, medians in quantiles.group_quantile_per_held_out_fold(
        df, "x", "k", 0.5, "m", "fold", 3
    ).collect():
        group = skewed[skewed.k == key]
        expected = [
            group[group.fold != held_out_fold].x.median()
            for held_out_fold in (0, 1, 2, None)
        ]
        np.testing.assert_allclose(np.array(medians, dtype=float), expected, rtol=1e-15)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    numbers=st.lists(st.none() | st.floats(-1e6, 1e6), max_size=12), q=st.floats(0, 1)
)
def test_quantiles_interpolate_across_buckets_signs_and_zero(spark, numbers, q):
    non_null_values = [number for number in numbers if number is not None]
    actual = quantiles.column_quantiles(
        create_literal_df(spark, zip(numbers), "x double"), ["x"], q
    )["x"]
    assert actual == (
        pytest.approx(np.quantile(non_null_values, q), abs=1e-6)
        if non_null_values
        else None
    )


def test_tied_values_share_their_mean_rank(spark):
    df = create_literal_df(
        spark, enumerate([10.0, 20.0, 20.0, 40.0, None]), "row_id int, x double"
    )
    ranked_df = ranks.percentile_rank(df.withColumn("k", F.lit("a")), "x", rank="k")
    assert values(ranked_df, "rank") == approx_list([0.25, 0.625, 0.625, 1, None])


def test_exact_and_approximate_ranks_match_pandas(spark, as_if_large, skewed):
    df = ranks.percentile_rank(spark.createDataFrame(skewed), "x", exact="k")
    actual = (
        ranks.approx_percentile_rank(df, "x", "k", "approximate")
        .toPandas()
        .sort_values("row_id")
    )
    expected = skewed.groupby("k").x.rank(pct=True)
    np.testing.assert_allclose(actual.exact, expected, rtol=1e-12)
    np.testing.assert_allclose(actual.approximate, expected, rtol=0, atol=0.01)
    sorted_groups = actual.dropna().sort_values("x").groupby("k")
    assert sorted_groups.approximate.is_monotonic_increasing.all()
    assert actual.groupby(["k", "x"]).approximate.nunique().max() == 1


@pytest.mark.parametrize("n_rows", [3, 2003, 50_004])
def test_balanced_fold_sizes_differ_by_at_most_one_row(spark, n_rows):
    folds = assign_balanced_folds(
        spark.range(n_rows).toDF("row_id"), [1, 2], 5
    ).toPandas()
    for col in ("fold_1", "fold_2"):
        sizes = Counter(folds[col])
        assert [sizes[fold] for fold in range(5)] == [
            n_rows // 5 + (fold < n_rows % 5) for fold in range(5)
        ]


def test_balanced_folds_are_uncorrelated_across_seeds_and_with_row_id(
    spark, sample_dir
):
    folds = validation.balanced_folds(spark, sample_dir).toPandas()
    folds["fifth"] = pd.qcut(folds.row_id, 5, labels=False)
    for pair in [
        ("fold_42", "fold_123"),
        ("fold_42", "fold_999"),
        ("fold_123", "fold_999"),
        ("fold_42", "fifth"),
    ]:
        proportions = folds.groupby(list(pair)).size() / len(folds)
        assert len(proportions) == 25 and proportions.between(0.02, 0.06).all()


def test_balanced_folds_are_independent_of_row_order_and_partitioning(spark, request):
    df = spark.range(3000).toDF("row_id")
    expected = assign_balanced_folds(df, [7], 5).toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        assign_balanced_folds(
            df.repartition(11).sortWithinPartitions(F.desc("row_id")), [7], 5
        ),
        expected,
    )
