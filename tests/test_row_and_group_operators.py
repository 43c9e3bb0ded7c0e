"""Hand-computed test cases for row operators, group statistics, imputation and encoding, with arbitrary column names."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import (
    encoding,
    groupstats,
    impute,
    rows,
    scaling,
    target_stats,
)
from shelfcast.operators.lookup import Lookup, join_lookups
from shelfcast.sources.literal import create_literal_df
from tests.support import approx_list, values


@pytest.fixture
def table(spark):
    def build_df(ddl, *records):
        return create_literal_df(
            spark,
            [(index, *record) for index, record in enumerate(records)],
            f"row_id int, {ddl}",
        )

    return build_df


def test_union_matches_columns_by_name_and_nulls_scoring_target(spark):
    train_df = create_literal_df(
        spark, [(1, "a", 5.0)], "row_id int, k string, y double"
    )
    score_df = create_literal_df(
        spark, [(9.0, "b", 1)], "y double, k string, row_id int"
    )
    assert sorted(rows.union_splits(train_df, score_df, "y").collect()) == [
        (False, 1, "b", None),
        (True, 1, "a", 5.0),
    ]


def test_split_and_filter_outputs_cover_all_rows(table):
    df = table("a int, b int", (1, 1), (2, None), (None, None))
    assert [
        values(split_df, "row_id") for split_df in rows.split_rows(df, F.col("a") == 1)
    ] == [[0], [1, 2]]
    assert values(rows.filter_missing(df, ["a", "b"], keep="present"), "row_id") == [0]
    assert values(rows.filter_missing(df, ["a", "b"], keep="missing"), "row_id") == [
        1,
        2,
    ]


def test_feature_array_is_null_if_any_feature_is_missing(table):
    df = table("a int, b double", (1, 2.0), (None, 2.0), (1, float("nan")))
    assert values(
        rows.select_features(df, ["a", "b"], keep=["row_id"]), "features"
    ) == [[1.0, 2.0], None, None]


def test_nulls_are_imputed_with_group_mean(table):
    df = table(
        "k string, x double",
        ("a", 10.0),
        ("a", None),
        ("a", 14.0),
        ("b", None),
        (None, 3.0),
        (None, None),
    )
    assert values(impute.impute_group_mean(df, "x", "k"), "x") == [
        10,
        12,
        14,
        None,
        3,
        None,
    ]


def test_sentinel_is_excluded_from_imputed_mean(table):
    df = table("k string, x double", ("a", 0.0), ("a", 0.25), ("a", 0.75), ("b", 0.0))
    assert values(impute.impute_sentinel(df, "x", "k"), "x") == [0.5, 0.25, 0.75, None]


def test_mode_imputation_breaks_ties_by_smallest_value(table):
    df = table(
        "k string, x string",
        *(("a", size) for size in ["Small", "High", "Small", "High", None]),
        ("b", None),
    )
    assert values(impute.impute_group_mode(df, "x", "k"), "x")[4:] == ["High", None]


def test_group_statistics_are_joined_to_each_row(table):
    df = table(
        "k string, x double",
        ("a", 1.0),
        ("a", 1.0),
        ("a", 4.0),
        ("a", None),
        ("b", 0.0),
        (None, 2.0),
    )
    assert values(groupstats.with_group_mean(df, "x", "k", "m"), "m") == [
        2,
        2,
        2,
        2,
        0,
        None,
    ]
    assert values(groupstats.with_group_count(df, "x", "k", "n"), "n") == [
        3,
        3,
        3,
        3,
        1,
        None,
    ]
    assert values(groupstats.with_group_distinct(df, "x", "k", "n"), "n") == [
        2,
        2,
        2,
        2,
        1,
        None,
    ]
    assert values(groupstats.with_group_std(df, "x", "k", "sd"), "sd") == approx_list(
        [3**0.5] * 4 + [None, None]
    )
    assert values(groupstats.ratio_to_group_mean(df, "x", "k", "m", "r"), "r") == [
        0.5,
        0.5,
        2,
        None,
        None,
        None,
    ]


def test_constant_values_have_zero_stddev_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).select(
        F.lit("a").alias("k"), F.lit(1234.1).alias("y")
    )
    assert target_stats.group_target_moments(df, "y", "k", "y").first().y_std == 0


def test_only_scoring_rows_fall_back_to_global_mean(table):
    train_rows = [(True, "a", 10.0), (True, "a", 30.0), (True, "b", 80.0)]
    df = table(
        "is_train boolean, k string, y double",
        *train_rows,
        (False, "b", None),
        (False, "c", None),
    )
    stats = Lookup.store(
        target_stats.group_target_profile(df.filter("is_train"), "y", "k", "y"), "k"
    )
    enriched_df = target_stats.attach_target_stats(
        df, [stats], groupstats.global_mean(df, "y")
    )
    assert (
        values(enriched_df, "y_mean")
        == values(enriched_df, "y_median")
        == [20, 20, 80, 80, 40]
    )
    assert values(enriched_df, "y_std")[2:] == [None, 40, 40]


def test_out_of_fold_statistics_have_no_target_leakage(table):
    def compute_fold_0_stats(fold_0_target):
        df = table(
            "k string, fold int, y double",
            ("a", 0, fold_0_target),
            ("a", 1, 0.1),
            ("a", 2, 0.7),
            ("a", 2, 0.2),
        )
        stats = Lookup.store(
            target_stats.held_out_target_profile(df, "y", "k", "y", "fold", 3), "k"
        )
        return join_lookups(df, stats, fold="fold").filter("fold = 0").drop("y").first()

    assert compute_fold_0_stats(0.15) == compute_fold_0_stats(1e18)


def test_target_encoding_is_out_of_fold_for_training_rows_only(table):
    train_rows = [("a", 0, 10.0), ("a", 1, 20.0), ("a", 1, 30.0), ("b", 0, 60.0)]
    df = table(
        "k string, fold int, y double",
        *train_rows,
        *((key, None, None) for key in ["a", "b", "c", None]),
    )
    expected_scoring = [28.695652, 31.428571, 30, 30]
    encoded_df = encoding.target_encode_oof(df, "k", "y", "fold", n_folds=2)
    assert values(encoded_df, "k_te") == approx_list(
        [29.545455, 29.047619, 29.047619, 30, *expected_scoring]
    )

    lookup = encoding.smoothed_target_table(
        df.filter("y IS NOT NULL"), "k", "y", prior=30
    )
    encoded_score_df = encoding.apply_target_encoding(
        df.filter("y IS NULL"), lookup, "k", prior=30
    )
    assert values(encoded_score_df, "k_te") == approx_list(expected_scoring)


def test_label_encoding_sorts_by_code_point_and_treats_null_as_nan_string(
    table, as_if_large
):
    labels = ["Regular", None, "Low Fat", "", "nan", "🧃", "Ｊ", "é", "z"]
    codes = values(
        encoding.label_encode(table("k string", *zip(labels)), "k"), "k_code"
    )
    sorted_labels = sorted(set(labels) - {None})
    assert codes == [
        sorted_labels.index("nan" if label is None else label) for label in labels
    ]


def test_frequency_encoding_supports_non_string_keys(table):
    df = table("a int, b boolean", (1, True), (1, False), (2, False), (None, False))
    encoded_df = encoding.frequency_encode(df, ["a", "b"])
    assert (values(encoded_df, "a_count"), values(encoded_df, "b_count")) == (
        [2, 2, 1, None],
        [1, 3, 3, 3],
    )


def test_median_imputation_and_scaling_fit_on_selected_rows_only(table):
    train_rows = [(True, x, 0.1, None) for x in (1.0, 2.0, 3.0, 10.0)]
    df = table(
        "fit boolean, x double, constant double, unseen double",
        *train_rows,
        (False, None, 2.1, 5.0),
    )
    cols = ["x", "constant", "unseen"]

    imputed_df = scaling.impute_median(df, cols, "fit")
    assert values(imputed_df, "x") == [1, 2, 3, 10, 2.5]
    assert values(imputed_df, "unseen") == [None] * 5

    scaled_df = scaling.standardize(df, cols, "fit")
    assert values(scaled_df, "x") == approx_list(
        [-0.8485281, -0.5656854, -0.2828427, 1.6970563, -0.4242641]
    )
    assert values(scaled_df, "constant") == [0, 0, 0, 0, 2]
    assert values(scaled_df, "unseen") == [None] * 5
