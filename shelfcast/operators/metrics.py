"""Prediction error metrics and best-trial selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FOLD, LABEL, MODEL, PREDICTION, SEED
from shelfcast.functions.aggregates import root_mean_square
from shelfcast.functions.scalar import alias_columns
from shelfcast.operators.predictions import average_folds, average_seeds
from shelfcast.sources.scratch import materialize

# Scores equal to this many decimal places are tied. Further digits only reflect floating-point summation order.
SCORE_DECIMALS = 12


def rmse(
    df: DataFrame,
    label: str = LABEL,
    prediction: str = PREDICTION,
    by: Sequence[str] = (),
    **extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows``, ``rmse`` and any extra aggregates over rows with both a label and a prediction."""
    rmse_expr = root_mean_square(F.col(prediction) - F.col(label))
    scored_df = df.dropna(subset=[label, prediction])
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        rmse_expr.alias("rmse"),
        *alias_columns(extra_aggs)
    )


def cv_report(
    log_df: DataFrame, labels_df: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Compute each model's pooled RMSE per seed and for its seed-averaged predictions (scope ``averaged``)."""
    labelled_df = labels_df.dropna(subset=LABEL).select(*row_key, LABEL)
    per_seed_df = average_folds(log_df, row_key).join(labelled_df, list(row_key))
    scoped_df = per_seed_df.withColumn(
        "scope", F.explode(F.array(F.col(SEED).cast("string"), F.lit("averaged")))
    )
    return rmse(
        average_seeds(scoped_df, [*row_key, LABEL, "scope"]), by=[MODEL, "scope"]
    )


def fold_scores(labelled_log_df: DataFrame) -> DataFrame:
    """Compute ``n_folds``, ``score`` (the unweighted mean fold RMSE) and ``worst_rmse`` per model and seed."""
    fold_rmse_df = rmse(labelled_log_df, by=[MODEL, SEED, FOLD])
    aggregates = {
        "n_folds": F.count("*"),
        "score": F.avg("rmse"),
        "worst_rmse": F.max("rmse"),
    }
    return fold_rmse_df.groupBy(MODEL, SEED).agg(*alias_columns(aggregates))


def best_trial(trials_df: DataFrame, key: Sequence[str] = ("trial",)) -> DataFrame:
    """Return the row with the lowest ``score``, breaking ties by the smallest key."""
    return trials_df.orderBy(
        F.round("score", SCORE_DECIMALS).asc_nulls_last(), *key
    ).limit(1)


def mark_best(trials_df: DataFrame, key: Sequence[str] = ("trial",)) -> DataFrame:
    """Add an ``is_best`` flag that is true only for the row selected by ``best_trial``."""
    trials_df = trials_df if trials_df.isLocal() else materialize(trials_df)
    best_key = best_trial(trials_df, key).select(F.struct(*key)).scalar()
    return trials_df.withColumn("is_best", F.struct(*key) == best_key)
