"""Impute nulls with group statistics. A value stays null if its key is null or its group has no non-null values.

Only rows with a null value need the join, unless ``keep_as`` is set to add the statistic as a column on all rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.scalar import sentinel_to_null
from shelfcast.operators.groupstats import group_mean, group_mode
from shelfcast.operators.keys import Keys
from shelfcast.operators.lookup import Lookup, join_lookups, join_lookup_where

_FILL_COLUMN = "_fill"


def impute_group_mean(
    df: DataFrame, col: str, by: Keys, keep_as: str | None = None
) -> DataFrame:
    """Fill nulls in ``col`` with the group mean."""
    return _fill_missing(
        df, col, Lookup.store(group_mean(df, col, by, _FILL_COLUMN), by), keep_as
    )


def impute_sentinel(
    df: DataFrame, col: str, by: Keys, sentinel: float = 0, keep_as: str | None = None
) -> DataFrame:
    """Replace nulls and ``sentinel`` values in ``col`` with the mean of the group's remaining values."""
    return impute_group_mean(
        df.withColumn(col, sentinel_to_null(col, sentinel)), col, by, keep_as
    )


def impute_group_mode(
    df: DataFrame, col: str, by: Keys, keep_as: str | None = None
) -> DataFrame:
    """Fill nulls in ``col`` with the group mode, breaking ties by the smallest value."""
    return _fill_missing(
        df, col, Lookup.store(group_mode(df, col, by, _FILL_COLUMN), by), keep_as
    )


def _fill_missing(
    df: DataFrame, col: str, fill_lookup: Lookup, keep_as: str | None
) -> DataFrame:
    joined_df = (
        join_lookups(df, fill_lookup)
        if keep_as
        else join_lookup_where(df, F.isnull(col), fill_lookup)
    )
    filled_df = joined_df.withColumn(col, F.coalesce(col, _FILL_COLUMN))
    return (
        filled_df.withColumnRenamed(_FILL_COLUMN, keep_as)
        if keep_as
        else filled_df.drop(_FILL_COLUMN)
    )
