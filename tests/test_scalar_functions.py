"""Hand-computed test cases for scalar column expressions."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import scalar
from shelfcast.sources.literal import create_literal_df
from tests.support import approx_list


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, ddl, *columns):
        return [
            row[0]
            for row in create_literal_df(spark, zip(*columns), ddl)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_nan_and_sentinel_become_null(evaluate):
    numbers = [1.5, 0.0, -0.0, None]
    assert evaluate(scalar.nan_to_null("x"), "x double", [*numbers, math.nan]) == [
        *numbers,
        None,
    ]
    assert evaluate(scalar.sentinel_to_null("x"), "x double", numbers) == [
        1.5,
        None,
        None,
        None,
    ]


def test_recode_returns_null_for_unmapped_values(evaluate):
    recoded = scalar.recode("x", {"LF": "Low Fat", "reg": "Regular"})
    assert evaluate(recoded, "x string", ["LF", "reg", "lf", "reg ", None]) == [
        "Low Fat",
        "Regular",
        None,
        None,
        None,
    ]


def test_override_keeps_value_when_condition_is_null(evaluate):
    overridden = scalar.override_where("x", F.col("hit"), "new")
    assert evaluate(
        overridden, "x string, hit boolean", [None, "a", "b"], [True, False, None]
    ) == ["new", "a", "b"]


def test_flags_are_never_null(evaluate):
    age = scalar.years_since("x", 2013)
    assert evaluate(age, "x int", [2003, 2004, 2014, None]) == [10, 9, -1, None]
    assert evaluate(
        scalar.threshold_flag(age, below=10), "x int", [2003, 2004, None]
    ) == [0, 1, 0]
    assert evaluate(
        scalar.equality_flag("x", "Shop"), "x string", ["Shop", "shop", None]
    ) == [1, 0, 0]


def test_prefix_counts_code_points(evaluate):
    assert evaluate(
        scalar.prefix("x", 2), "x string", ["NC01", "🧃é1", "N", "", None]
    ) == ["NC", "🧃é", "N", "", None]


def test_cross_key_encodes_null_as_nan_string(evaluate):
    keys = evaluate(
        scalar.cross_key(["a", "b"]),
        "a string, b string",
        ["a", "a_b", "a"],
        [None, "c", "b_c"],
    )
    assert keys == ["a_nan", "a_b_c", "a_b_c"]


def test_undefined_arithmetic_is_null_and_does_not_raise(evaluate):
    assert evaluate(
        scalar.safe_divide("a", "b"), "a double, b double", [10.0] * 3, [4.0, 0.0, None]
    ) == [2.5, None, None]
    assert evaluate(
        scalar.product("a", "b"), "a int, b int", [2**30, 0], [4, None]
    ) == [2.0**32, None]
    round_trip = scalar.inverse_log_transform(scalar.log_transform("x"))
    assert evaluate(round_trip, "x double", [99.0, -0.5, -1.0, -2.0]) == approx_list(
        [99.0, -0.5, None, None]
    )


def test_bins_are_closed_on_the_right(evaluate):
    prices = [0.0, 0.01, 50.0, 50.01, 100.0, 100.01, None]
    assert evaluate(scalar.bin_fixed("x", [0, 50, 100]), "x double", prices) == [
        None,
        0,
        0,
        1,
        1,
        None,
        None,
    ]


def test_clip_preserves_nulls(evaluate):
    assert evaluate(scalar.clip("x", 0, 5), "x double", [-1.0, 3.0, 9.0, None]) == [
        0,
        3,
        5,
        None,
    ]


def test_folds_can_be_reproduced_without_spark(evaluate):
    row_ids = [17, 0, -3, 2**40]
    expected = [
        int(hashlib.md5(f"42:{row_id}".encode()).hexdigest()[:8], 16) % 5
        for row_id in row_ids
    ]
    assert evaluate(scalar.hash_fold("x", 42, 5), "x bigint", row_ids) == expected
