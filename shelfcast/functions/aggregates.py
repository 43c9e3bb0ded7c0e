"""Aggregate expressions with fixed-size buffers, so even very large groups benefit from map-side aggregation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.scalar import ColumnOrName, column, number


def is_constant(col: ColumnOrName) -> Column:
    """Return whether all values are equal. Checking for zero variance is unreliable due to floating-point error."""
    return F.min(col) == F.max(col)


def sample_std(col: ColumnOrName) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    return F.when(is_constant(col) & (F.count(col) > 1), 0.0).otherwise(
        F.stddev_samp(col)
    )


def root_mean_square(col: ColumnOrName) -> Column:
    """Return the root mean square, which is the RMSE when applied to errors."""
    value = column(col)
    return F.sqrt(F.avg(value * value))


def smooth_toward_prior(
    total: Column, count: Column, prior: float | None, smoothing: float
) -> Column:
    """Return the mean shrunk towards ``prior`` with a pseudo-count of ``smoothing``, or null if ``count`` is 0."""
    return F.when(count > 0, (total + number(prior) * smoothing) / (count + smoothing))


def smoothed_mean(col: ColumnOrName, prior: float | None, smoothing: float) -> Column:
    """Return the group mean shrunk towards ``prior``, or null if the group has no non-null values."""
    return smooth_toward_prior(F.sum(col), F.count(col), prior, smoothing)


def out_of_fold_stats(
    agg_func: Callable[[Column], Column],
    col: ColumnOrName,
    fold: ColumnOrName,
    n_folds: int,
) -> Column:
    """Return an array whose element ``i`` is the aggregate excluding fold ``i``. The last element covers all folds.

    All folds are computed in a single pass. No element is derived by subtraction, so a fold's own
    values cannot leak into its statistic, even through floating-point error.
    """
    value, fold = column(col), column(fold)
    return F.array(
        *(
            agg_func(F.when(fold != held_out_fold, value))
            for held_out_fold in range(n_folds)
        ),
        agg_func(value)
    )


def get_out_of_fold_stat(fold_stats: ColumnOrName, fold: ColumnOrName) -> Column:
    """Look up the row's fold in an ``out_of_fold_stats`` array. A null fold gets the all-folds statistic."""
    return F.try_element_at(fold_stats, F.coalesce(column(fold) + 1, F.lit(-1)))


def get_all_folds_stat(fold_stats: ColumnOrName) -> Column:
    """Return the all-folds statistic from an ``out_of_fold_stats`` array."""
    return F.try_element_at(fold_stats, F.lit(-1))
