"""Per-group statistics, returned as aggregate tables or joined back to the input rows.

Null values are ignored. Rows with a null key belong to no group and get null statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import sample_std
from shelfcast.functions.scalar import safe_divide
from shelfcast.operators.keys import Keys, aggregate_by, normalise_keys
from shelfcast.operators.lookup import Lookup, join_lookups


def global_mean(df: DataFrame, col: str) -> float | None:
    """Return the mean of a column, or ``None`` if it has no non-null values."""
    return df.agg(F.avg(col)).first()[0]


def group_mean(df: DataFrame, col: str, by: Keys, output_col: str) -> DataFrame:
    """Compute the mean of ``col`` per key."""
    return aggregate_by(df, by, **{output_col: F.avg(col)})


def group_mode(df: DataFrame, col: str, by: Keys, output_col: str) -> DataFrame:
    """Compute the most frequent value per key, breaking ties by the smallest. Keys with only nulls are omitted.

    Counting first keeps the aggregation state fixed in size, whereas Spark's ``mode`` buffers all of a group's values.
    """
    keys = normalise_keys(by)
    counts = aggregate_by(df, {**keys, "_value": F.col(col)}, _rows=F.count("*"))
    return counts.groupBy(*keys).agg(
        F.min(F.struct(-F.col("_rows"), "_value"))["_value"].alias(output_col)
    )


def with_group_stats(df: DataFrame, by: Keys, **aggregates: Column) -> DataFrame:
    """Add any number of group aggregates to each row, using one aggregation and one join."""
    return join_lookups(df, Lookup.learn(df, by, **aggregates))


def with_group_mean(df: DataFrame, col: str, by: Keys, output_col: str) -> DataFrame:
    """Add the group's mean of ``col``."""
    return join_lookups(df, Lookup.store(group_mean(df, col, by, output_col), by))


def with_group_std(df: DataFrame, col: str, by: Keys, output_col: str) -> DataFrame:
    """Add the group's sample standard deviation of ``col``."""
    return with_group_stats(df, by, **{output_col: sample_std(col)})


def with_group_count(df: DataFrame, col: str, by: Keys, output_col: str) -> DataFrame:
    """Add the group's count of non-null values in ``col``."""
    return with_group_stats(df, by, **{output_col: F.count(col)})


def with_group_distinct(
    df: DataFrame, col: str, by: Keys, output_col: str
) -> DataFrame:
    """Add the exact number of distinct values of ``col`` in the group."""
    return with_group_stats(df, by, **{output_col: F.count_distinct(col)})


def ratio_to_lookup(
    df: DataFrame, col: str, lookup: Lookup, denominator_col: str, output_col: str
) -> DataFrame:
    """Join a lookup, and add ``col`` divided by the lookup's ``denominator_col``."""
    return join_lookups(df, lookup).withColumn(
        output_col, safe_divide(col, denominator_col)
    )


def ratio_to_group_mean(
    df: DataFrame, col: str, by: Keys, mean_col: str, ratio_col: str
) -> DataFrame:
    """Add the group's mean of ``col``, and the ratio of ``col`` to that mean."""
    return ratio_to_lookup(
        df,
        col,
        Lookup.store(group_mean(df, col, by, mean_col), by),
        mean_col,
        ratio_col,
    )
