"""Operators for prediction logs, which have one entry per row, ``model_name``, ``random_state`` and ``fold``.

``row_key`` lists the columns that identify a row. Columns that depend only on the row, such as its
label, can be included to pass them through to the output.

A cleaned log has at most one entry per row and model fit, so partitioning by row key does not cause
skew. All downstream aggregations and joins reuse that single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import IS_TRAIN, MODEL, PREDICTION, SEED


def clean_prediction_log(log_df: DataFrame) -> DataFrame:
    """Drop missing predictions and deduplicate the log, leaving at most one entry per row and model fit."""
    return log_df.dropna(subset=PREDICTION).distinct()


def average_folds(log_df: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Compute ``n_folds`` and the mean ``prediction`` per row, model and seed of a cleaned log."""
    partitioned_df = log_df.repartition(*row_key)
    return partitioned_df.groupBy(*row_key, MODEL, SEED).agg(
        F.count("*").alias("n_folds"), F.avg(PREDICTION).alias(PREDICTION)
    )


def average_seeds(per_seed_df: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Average the output of ``average_folds`` per row and model, weighting seeds equally regardless of fold count."""
    return per_seed_df.groupBy(*row_key, MODEL).agg(F.avg(PREDICTION).alias(PREDICTION))


def stack_predictions(
    log_df: DataFrame, models: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    """Pivot the log to one row per row key and one column per model, averaging over folds and then seeds."""
    partitioned_df = log_df.filter(F.col(MODEL).isin(*models)).repartition(*row_key)
    fold_means = [
        F.avg(F.when(F.col(MODEL) == model, F.col(PREDICTION))).alias(model)
        for model in models
    ]
    per_seed_df = partitioned_df.groupBy(*row_key, SEED).agg(*fold_means)
    return per_seed_df.groupBy(*row_key).agg(
        *(F.avg(model).alias(model) for model in models)
    )


def find_coverage_gaps(
    log_df: DataFrame,
    dataset_df: DataFrame,
    row_key: Sequence[str],
    models: Sequence[str],
    seeds: Sequence[int],
    n_folds: int,
) -> DataFrame:
    """Return each row, model and seed whose entry count in a cleaned log (``n_found``) differs from ``n_expected``.

    Expect one entry for a training row, one per fold for a scoring row, and none for a row not in ``dataset_df``.
    """
    runs = [(model, seed) for model in models for seed in seeds]
    counts = F.array(
        *(
            F.count_if((F.col(MODEL) == model) & (F.col(SEED) == seed))
            for model, seed in runs
        )
    )
    actual_df = (
        log_df.repartition(*row_key).groupBy(*row_key).agg(counts.alias("_found"))
    )
    expected_df = dataset_df.select(
        *row_key, F.when(F.col(IS_TRAIN), 1).otherwise(n_folds).alias("_expected")
    )
    exploded_runs = F.inline(
        F.arrays_zip(
            F.lit([model for model, _ in runs]).alias(MODEL),
            F.lit([seed for _, seed in runs]).alias(SEED),
            F.coalesce("_found", F.array_repeat(F.lit(0), len(runs))).alias("n_found"),
        )
    )
    return (
        expected_df.join(actual_df, list(row_key), "full")
        .select(
            *row_key,
            F.coalesce("_expected", F.lit(0)).cast("bigint").alias("n_expected"),
            exploded_runs
        )
        .filter(F.col("n_found") != F.col("n_expected"))
        .select(*row_key, MODEL, SEED, "n_expected", "n_found")
    )
