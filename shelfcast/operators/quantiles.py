"""Exact, linearly interpolated quantiles computed without collecting a group into a single task.

Spark's ``median`` and ``percentile`` hold all distinct values of a group in one task's memory.
These operators count the values, rank them with distributed running totals and interpolate between
the two on either side of the target position.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfcast.functions.scalar import alias_columns, nan_to_null
from shelfcast.operators.keys import Keys, aggregate_by, normalise_keys
from shelfcast.operators.ordering import with_running_totals

# Bucket width for whole-column histograms, relative to the magnitude of the values.
BUCKET_WIDTH = 0.01
# Groups have fewer rows each, so they use wider buckets.
GROUP_BUCKET_WIDTH = 0.1

# Maps a count n to a quantile's zero-based position among n sorted values.
PositionFn = Callable[[Column], Column]


def group_quantile(
    df: DataFrame, col: str, by: Keys, q: float, output_col: str
) -> DataFrame:
    """Compute the ``q`` quantile of ``col`` as ``output_col`` for each key with a non-null value."""
    return _compute_quantiles(
        df, F.col(col), by, _quantile_position_fn(q), {output_col: F.count("*")}
    )


def group_quantile_per_held_out_fold(
    df: DataFrame,
    col: str,
    by: Keys,
    q: float,
    output_col: str,
    fold: str,
    n_folds: int,
) -> DataFrame:
    """Compute ``group_quantile`` as an ``out_of_fold_stats`` array, sorting the values once for all folds."""
    count_aggs = {
        f"_without_{held_out_fold}": F.count_if(F.col(fold) != held_out_fold)
        for held_out_fold in range(n_folds)
    }
    count_aggs["_all"] = F.count("*")
    quantiles_df = _compute_quantiles(
        df, F.col(col), by, _quantile_position_fn(q), count_aggs
    )
    return quantiles_df.withColumn(output_col, F.array(*count_aggs)).drop(*count_aggs)


def column_quantiles(
    df: DataFrame, cols: Sequence[str], q: float, histogram_df: DataFrame | None = None
) -> dict[str, float | None]:
    """Return the ``q`` quantile of each column, or ``None`` for an all-null column.

    A histogram first narrows each quantile to one or two buckets, so only the values in those are shuffled
    and sorted. That step is skipped if the buckets hold a single distinct value, as with codes and flags.
    Pass ``histogram_df`` to reuse the output of ``build_histograms``.
    """
    histogram_df = build_histograms(df, cols) if histogram_df is None else histogram_df
    bounds_by_col = {
        cols[bounds.column]: bounds
        for bounds in _find_quantile_bounds(
            histogram_df, "column", _quantile_position_fn(q)
        ).collect()
    }
    resolved = {
        col: bounds.low
        for col, bounds in bounds_by_col.items()
        if bounds.low == bounds.high
    }
    unresolved = {
        col: bounds for col, bounds in bounds_by_col.items() if col not in resolved
    }
    return dict.fromkeys(cols) | resolved | _quantiles_within_bounds(df, unresolved)


def build_histograms(
    df: DataFrame, cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute count ``n``, min ``low``, max ``high`` and extra aggregates of ``value`` per ``column`` and bucket.

    Buckets are evenly spaced on a log scale, so their number is bounded by the range of a double.
    """
    return _aggregate_buckets(
        unpivot_numeric_columns(df, cols), "column", BUCKET_WIDTH, **extra_aggs
    )


def quantile_bounds(df: DataFrame, col: str, by: str, q: float) -> DataFrame:
    """Compute tight ``low`` and ``high`` bounds per key around the values that determine its ``q`` quantile.

    Clipping a group to these bounds preserves that quantile exactly and leaves few distinct values to sort.
    """
    values_df = df.select(by, nan_to_null(F.col(col).cast("double")).alias("value"))
    return _find_quantile_bounds(
        _aggregate_buckets(values_df, by, GROUP_BUCKET_WIDTH),
        by,
        _quantile_position_fn(q),
    ).drop("position")


def unpivot_numeric_columns(
    df: DataFrame, cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot ``cols`` into a ``column`` index and a ``value``, so that one narrow aggregation covers them all."""
    melted_df = df.select(
        *id_cols,
        F.posexplode(F.array(*cols).cast("array<double>")).alias("column", "value"),
    )
    return melted_df.withColumn("value", nan_to_null("value"))


def _quantile_position_fn(q: float) -> PositionFn:
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {q}")
    return lambda n: (n - 1) * q


def _aggregate_buckets(
    values_df: DataFrame, by: str, bucket_width: float, **extra_aggs: Column
) -> DataFrame:
    bucket_keys = [
        (F.col("value") > 0).alias("is_positive"),
        F.floor(F.ln(F.abs("value")) / bucket_width).alias("band"),
    ]
    aggregates = {
        "n": F.count("*"),
        "low": F.min("value"),
        "high": F.max("value"),
        **extra_aggs,
    }
    return values_df.dropna().groupBy(by, *bucket_keys).agg(*alias_columns(aggregates))


def _find_quantile_bounds(
    histogram_df: DataFrame, by: str, position_fn: PositionFn
) -> DataFrame:
    """Find the ``low`` and ``high`` bounds of the buckets around each key's quantile, and its ``position`` in them."""
    group_window = Window.partitionBy(by)
    cumulative_df = histogram_df.withColumns(
        {
            "start": F.sum("n").over(group_window.orderBy("low")) - F.col("n"),
            "target": position_fn(F.sum("n").over(group_window)),
        }
    )
    offset = F.col("target") - F.col("start")
    target_buckets_df = cumulative_df.filter((offset > -1) & (offset < F.col("n")))
    return aggregate_by(
        target_buckets_df,
        by,
        low=F.min("low"),
        high=F.max("high"),
        position=F.max(offset),
    )


def _quantiles_within_bounds(
    df: DataFrame, bounds_by_col: Mapping[str, Row]
) -> dict[str, float]:
    if not bounds_by_col:
        return {}
    cols = list(bounds_by_col)
    low, high, position = (
        F.lit([float(bounds[field]) for bounds in bounds_by_col.values()])[
            F.col("column")
        ]
        for field in ("low", "high", "position")
    )
    in_bounds_df = unpivot_numeric_columns(df, cols).filter(
        F.col("value").between(low, high)
    )
    quantiles_df = _compute_quantiles(
        in_bounds_df,
        F.col("value"),
        "column",
        lambda _: position,
        {"quantile": F.count("*")},
    )
    return {cols[col_index]: quantile for col_index, quantile in quantiles_df.collect()}


def _compute_quantiles(
    df: DataFrame,
    value: Column,
    by: Keys,
    position_fn: PositionFn,
    count_aggs: Mapping[str, Column],
) -> DataFrame:
    """Compute one quantile per key for each count aggregate, using the names in ``count_aggs`` as output columns."""
    keys = normalise_keys(by)
    value_counts_df = aggregate_by(
        df, {**keys, "_value": value.cast("double")}, **count_aggs
    )
    cumulative_df = with_running_totals(
        value_counts_df, list(keys), ["_value"], list(count_aggs)
    )
    quantile_aggs = {
        name: interpolate_at_position(
            "_value", name, position_fn(F.col(f"{name}_total"))
        )
        for name in count_aggs
    }
    return cumulative_df.groupBy(*keys).agg(*alias_columns(quantile_aggs))


def interpolate_at_position(value_col: str, count_col: str, position: Column) -> Column:
    """Build an aggregate that interpolates the value at ``position`` in sorted order, counting duplicates.

    The input must have one row per distinct value, with running totals of ``count_col``.
    """

    def value_at(index: Column) -> Column:
        return F.max(
            F.when(
                (F.col(count_col) > 0) & (F.col(f"{count_col}_before") <= index),
                F.col(value_col),
            )
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
