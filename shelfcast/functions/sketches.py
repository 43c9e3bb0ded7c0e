"""Approximate aggregates based on compact, mergeable, single-pass sketches."""

import math
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.scalar import ColumnOrName, column

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14


def approx_quantile(col: ColumnOrName, q: float | Column, rank_error: float) -> Column:
    """Return the approximate ``q`` quantile, within ``rank_error``. Both are fractions of the value count."""
    return F.percentile_approx(col, q, math.ceil(2 / rank_error))


def approx_distinct(col: ColumnOrName) -> Column:
    """Estimate the number of distinct non-null values.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    hashed = F.when(column(col).isNotNull(), F.xxhash64(col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_REGISTER_BITS))


def rank_sketch(col: ColumnOrName, n_points: int) -> Column:
    """Return a struct of the group's non-null count and evenly spaced quantiles, for ``approx_percent_rank``."""
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_points}D' for i in range(n_points))})"
    )
    return F.struct(
        F.count(col).alias("n"),
        approx_quantile(col, probabilities, 0.25 / n_points).alias("points"),
    )


def approx_percent_rank(
    col: ColumnOrName, sketch: ColumnOrName, n_points: int
) -> Column:
    """Estimate the value's tie-averaged percentile rank from a ``rank_sketch``, to within ``1 / n_points``.

    The result is monotonically non-decreasing in the value, and is also defined for values not seen in the group.
    """
    value = column(col)
    n = column(sketch)["n"]
    quantiles = column(sketch)["points"]
    strides = F.lit([1 << bit for bit in reversed(range(n_points.bit_length()))])

    def count_quantiles(compare: Callable[[Column, Column], Column]) -> Column:
        def binary_search_step(index: Column, stride: Column) -> Column:
            return F.when(
                compare(F.try_element_at(quantiles, index + stride), value),
                index + stride,
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), binary_search_step)

    rank_fraction = (count_quantiles(operator.lt) + count_quantiles(operator.le)) / (
        2 * n_points
    )
    return F.when(
        value.isNotNull() & (n > 0), F.least(rank_fraction + 0.5 / n, F.lit(1.0))
    )
