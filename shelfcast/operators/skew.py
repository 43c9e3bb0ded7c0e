"""Skew-resistant shuffle joins that salt hot keys to spread them across tasks."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ROW_ID
from shelfcast.functions.scalar import ColumnOrName
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.literal import create_literal_df

# Hot keys are salted into splits this many times smaller than an average shuffle partition.
SPLITS_PER_PARTITION = 8
# At this sample size per split, a key that fills two splits is ten standard deviations above the hot key threshold.
SAMPLES_PER_SPLIT = 200


def null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Left join on null-safe equality of each ``lookup_df`` column in ``on`` and its expression, then drop those columns."""
    return df.join(
        lookup_df, [key.eqNullSafe(F.col(name)) for name, key in on.items()], "left"
    ).drop(*on)


def find_hot_keys(
    df: DataFrame, keys: Iterable[Column], n_rows: int
) -> DataFrame | None:
    """Return the hash and salt count of each key that is too frequent for one task, or ``None`` if there are none.

    Each hot key holds more than ``1 / n_splits`` of the rows, so there are at most about ``n_splits`` of them. As in
    Spark's range partitioning, frequencies are estimated from a sample whose size does not grow with the table.
    The estimates only affect which task joins a row, never the join result.
    """
    n_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    rows_per_split = n_rows // n_splits + 1
    samples_per_split = min(rows_per_split, SAMPLES_PER_SPLIT)
    key_counts_df = (
        df.sample(samples_per_split / rows_per_split, seed=0)
        .groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .count()
    )
    hot_keys = (
        key_counts_df.filter(F.col("count") > samples_per_split)
        .select("_key_hash", F.ceil(F.col("count") / samples_per_split))
        .collect()
    )
    return (
        create_literal_df(
            df.sparkSession, hot_keys, "_key_hash bigint, _n_salts bigint"
        )
        if hot_keys
        else None
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    hot_keys_df: DataFrame | None,
    use_shuffle_hash: bool = False,
) -> DataFrame:
    """Run ``null_safe_left_join``, salting the keys from ``find_hot_keys`` and replicating their lookup rows per salt.

    The salt is a hash of the row ID, or of all columns if there is none, so task retries are deterministic.
    Set ``use_shuffle_hash`` to avoid sorting either side when each partition of ``lookup_df`` fits in memory.
    """

    def with_join_hint(side_df: DataFrame) -> DataFrame:
        return side_df.hint("shuffle_hash") if use_shuffle_hash else side_df

    if hot_keys_df is None:
        return null_safe_left_join(df, with_join_hint(lookup_df), on)

    def with_n_salts(side_df: DataFrame, keys: Iterable[ColumnOrName]) -> DataFrame:
        return null_safe_left_join(
            side_df, F.broadcast(hot_keys_df), {"_key_hash": F.xxhash64(*keys)}
        )

    n_salts = F.coalesce("_n_salts", F.lit(1))
    replicated_df = with_n_salts(lookup_df, on).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    id_cols = [ROW_ID] if ROW_ID in df.columns else df.columns
    salted_keys = {**on, "_salt": F.pmod(F.xxhash64(*id_cols), n_salts)}
    return null_safe_left_join(
        with_n_salts(df, on.values()),
        with_join_hint(replicated_df.drop("_n_salts")),
        salted_keys,
    ).drop("_n_salts")
