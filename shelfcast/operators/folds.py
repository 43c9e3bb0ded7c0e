"""Deterministic, seeded fold assignment based on row ids, independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import ROW_ID
from shelfcast.functions.scalar import seeded_row_hash
from shelfcast.operators.lookup import Lookup, join_lookups

# Fixed, because fold assignments depend on it. Large enough that with 10**12 rows a bucket still fits in one task.
SHUFFLE_BUCKETS = 1 << 14


def fold_column(seed: int) -> str:
    """Return the name of the fold column for a seed."""
    return f"fold_{seed}"


def with_fold_hashes(
    df: DataFrame, seeds: Sequence[int], row_id: str = ROW_ID
) -> DataFrame:
    """Precompute the hashes used by ``assign_folds``, so that a stored table need not recompute them on every read."""
    return df.withColumns(
        {f"{row_id}_draw_{seed}": seeded_row_hash(row_id, seed) for seed in seeds}
    )


def assign_folds(
    df: DataFrame, seeds: Sequence[int], n_folds: int, row_id: str = ROW_ID
) -> DataFrame:
    """Add ``fold_<seed>`` for each seed, by hash. Sizes are nearly equal, and adding rows never reassigns others."""

    def get_row_hash(seed: int) -> Column:
        hash_col = f"{row_id}_draw_{seed}"
        return (
            F.col(hash_col) if hash_col in df.columns else seeded_row_hash(row_id, seed)
        )

    return df.withColumns(
        {
            fold_column(seed): (get_row_hash(seed) % n_folds).cast("int")
            for seed in seeds
        }
    )


def assign_balanced_folds(
    df: DataFrame, seeds: Sequence[int], n_folds: int, row_id: str = ROW_ID
) -> DataFrame:
    """Add ``fold_<seed>`` for each seed, with sizes that differ by at most one, the larger folds first.

    Rows are assigned round-robin in a seeded order. The order has two levels, hash buckets and the
    rows within a bucket, so all seeds share one shuffle of the rows, and only the bucket counts need
    a global sort. ``row_id`` must be unique.
    """
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(row_id), F.lit(SHUFFLE_BUCKETS))
    )
    bucket_sizes = (
        bucketed.groupBy("_bucket")
        .count()
        .withColumn("seed", F.explode(F.lit(list(seeds))))
    )
    bucket_window = Window.partitionBy("seed").orderBy(
        F.xxhash64("seed", "_bucket"), "_bucket"
    )
    offsets = bucket_sizes.withColumn(
        "start", F.sum("count").over(bucket_window) - F.col("count")
    )
    offset_by_seed = {
        fold_column(seed): F.max(F.when(F.col("seed") == seed, F.col("start")))
        for seed in seeds
    }

    folds = {}
    for seed in seeds:
        row_window = Window.partitionBy("_bucket").orderBy(
            F.xxhash64(F.lit(seed), row_id), row_id
        )
        position = F.col(fold_column(seed)) + F.row_number().over(row_window) - 1
        folds[fold_column(seed)] = (position % n_folds).cast("int")
    return (
        join_lookups(bucketed, Lookup.learn(offsets, "_bucket", **offset_by_seed))
        .withColumns(folds)
        .drop("_bucket")
    )
