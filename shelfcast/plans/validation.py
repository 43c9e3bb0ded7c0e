"""Fold assignment and cross-validation jobs, using a linear price model so that every result can be verified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES, FOLD, IS_TRAIN, LABEL, PREDICTION, ROW_ID, SEED
from shelfcast.functions.aggregates import root_mean_square
from shelfcast.functions.scalar import hash_fold, log_transform
from shelfcast.learners.base import Learner
from shelfcast.learners.linear import LeastSquares, cross_validate_penalties
from shelfcast.learners.validation import CrossValidation, oof_predict
from shelfcast.operators import folds
from shelfcast.operators.keys import aggregate_by
from shelfcast.operators.metrics import mark_best
from shelfcast.operators.rows import select_features
from shelfcast.plans.definitions import (
    read_all_rows,
    outlet_flag_exprs,
    read_training_rows,
    with_label,
)
from shelfcast.plans.recipe import N_FOLDS, N_TUNING_FOLDS, PRICE, SEEDS
from shelfcast.plans.settings import FULL_SETTINGS
from shelfcast.sources.literal import create_literal_df
from shelfcast.sources.scratch import materialize
from shelfcast.sources.store import Store

PRICE_REGRESSION = LeastSquares(n_features=1)
# Fifty penalties, evenly spaced on a log scale from 10 down to 0.001.
RIDGE_PENALTIES = tuple(10 ** (1 - 4 * trial / 49) for trial in range(50))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row deterministic folds for the three cross-validation repeats and for tuning."""
    folds_df = folds.assign_folds(
        read_training_rows(spark, data_dir).select(ROW_ID), SEEDS, N_FOLDS
    )
    return folds_df.withColumn(
        "tuning_fold", hash_fold(ROW_ID, SEEDS[0], N_TUNING_FOLDS)
    )


def balanced_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training rows into five folds of exactly balanced size, once for each of the three seeds."""
    return folds.assign_balanced_folds(
        read_training_rows(spark, data_dir).select(ROW_ID), SEEDS, N_FOLDS
    )


def oof_predict_linear(
    spark: SparkSession, data_dir: str, learner: Learner = PRICE_REGRESSION
) -> DataFrame:
    """Return cross-validated predictions of log sales from log price, using linear regression by default."""
    return oof_predict(
        _read_log_price_features(spark, data_dir), learner, FULL_SETTINGS.folds
    ).drop(FEATURES)


def resume_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 7,
) -> DataFrame:
    """Cross-validate the price regression in two runs and summarize each fit from the stored results.

    The first run stops after ``stop_after`` fits. The second resumes from the output directory alone,
    as a restarted application would, and completes the remaining fits.
    """
    features_df = materialize(
        FULL_SETTINGS.folds.assign(_read_log_price_features(spark, data_dir))
    )
    store = Store.at(spark, output_dir).for_input(features_df)
    model_name = "price_line"
    CrossValidation(FULL_SETTINGS.folds, store).run(
        features_df, {model_name: PRICE_REGRESSION}, max_fits=stop_after
    )
    resumed_cv = CrossValidation(FULL_SETTINGS.folds, store)
    resumed_cv.run(features_df, {model_name: PRICE_REGRESSION})

    summaries = resumed_cv.facts(model_name)
    fit_rows = [
        (split.seed, split.fold, fit["intercept"], *fit["coefficients"])
        for split, fit in summaries.items()
    ]
    metrics_df = aggregate_by(
        resumed_cv.log([model_name]),
        {"seed": F.col(SEED), FOLD: F.col(FOLD)},
        n_held_out=F.count_if(IS_TRAIN),
        n_scored=F.count_if(~F.col(IS_TRAIN)),
        rmse=root_mean_square(F.col(PREDICTION) - F.col(LABEL)),
    )
    fits_df = create_literal_df(
        spark, fit_rows, "seed int, fold int, intercept double, slope double"
    )
    return fits_df.join(metrics_df, ["seed", FOLD])


def tune_ridge_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate fifty ridge penalties with three-fold cross-validation, using log price and the grocery flag."""
    features = [log_transform(PRICE), outlet_flag_exprs()["is_grocery"]]
    train_df = select_features(
        with_label(read_training_rows(spark, data_dir)), features
    )
    scores = cross_validate_penalties(
        train_df, len(features), RIDGE_PENALTIES, FULL_SETTINGS.tuning_folds
    )
    trials = [
        (trial, *result) for trial, result in enumerate(zip(RIDGE_PENALTIES, scores))
    ]
    return mark_best(
        create_literal_df(spark, trials, "trial int, penalty double, score double")
    )


def _read_log_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_features(
        with_label(read_all_rows(spark, data_dir)), [log_transform(PRICE)]
    )
