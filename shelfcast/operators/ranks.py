"""Percentile ranks: a value's ascending rank within its group, with ties averaged, divided by the group size.

For example, 10, 20, 20, 40 rank as 0.25, 0.625, 0.625, 1. This differs from both ``percent_rank`` and ``cume_dist``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import parallel_map
from shelfcast.functions.scalar import nan_to_null
from shelfcast.functions.sketches import rank_sketch, approx_percent_rank
from shelfcast.operators.keys import Keys, aggregate_by, normalise_keys
from shelfcast.operators.lookup import Lookup, join_lookups
from shelfcast.operators.ordering import with_running_totals


def build_percentile_lookup(
    df: DataFrame, col: str, by: Keys, output_col: str
) -> Lookup:
    """Build a lookup with the exact percentile rank of each distinct value per group, as ``output_col``."""
    group_keys = normalise_keys(by)
    lookup_keys = {**group_keys, col: F.col(col)}
    cumulative_df = with_running_totals(
        aggregate_by(df, lookup_keys, _ties=F.count("*")),
        list(group_keys),
        [col],
        ["_ties"],
    )
    return Lookup.store(
        cumulative_df.select(
            *lookup_keys, percentile_rank_from_counts("_ties").alias(output_col)
        ),
        lookup_keys,
    )


def percentile_rank_from_counts(count_col: str) -> Column:
    """Compute a value's percentile rank from ``count_col`` and its running totals."""
    return (F.col(f"{count_col}_before") + (F.col(count_col) + 1) / 2) / F.col(
        f"{count_col}_total"
    )


def percentile_rank(df: DataFrame, col: str, **groupings: Keys) -> DataFrame:
    """Add the exact percentile rank of ``col`` within each grouping, in a column named after the grouping.

    The rank is null if the value or the key is null.
    """
    return join_lookups(
        df,
        *parallel_map(
            lambda name: build_percentile_lookup(df, col, groupings[name], name),
            groupings,
        ),
    )


def approx_percentile_rank(
    df: DataFrame, col: str, by: Keys, output_col: str, error: float = 0.01
) -> DataFrame:
    """Add the percentile rank of ``col`` to within ``error``, using a small sketch per group instead of a sort."""
    value = nan_to_null(col)
    n_points = math.ceil(1 / error)
    sketch_lookup = Lookup.learn(df, by, _sketch=rank_sketch(value, n_points))
    return (
        join_lookups(df, sketch_lookup)
        .withColumn(output_col, approx_percent_rank(value, "_sketch", n_points))
        .drop("_sketch")
    )
