"""Jobs that validate, evaluate, blend and publish the logged fold predictions of externally trained models."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import IS_TRAIN, LABEL, MODEL, PREDICTION, ROW_ID, SEED
from shelfcast.concurrency import parallel_map
from shelfcast.functions.aggregates import is_constant
from shelfcast.functions.scalar import inverse_log_transform, alias_columns, safe_divide
from shelfcast.operators import blending, metrics, predictions
from shelfcast.operators.quantiles import column_quantiles
from shelfcast.plans.definitions import with_label
from shelfcast.plans.recipe import (
    SUBMISSION_HEADERS,
    ITEM,
    N_FOLDS,
    OUTLET,
    PREDICTED_SALES,
    SALES,
    SEEDS,
)
from shelfcast.plans.second_level import SecondLevel, fit_ensemble
from shelfcast.sources import csv_output
from shelfcast.sources.literal import create_literal_df
from shelfcast.sources.scratch import materialize
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_table

# The five models in the prediction log to blend, and their default weights.
MODELS = ("boost_a", "boost_b", "boost_c", "forest", "neural")
DEFAULT_WEIGHTS = (4, -1, 2, 2, 1)


def blend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows that the prediction log references, replacing sales with ``label``."""
    return with_label(read_table(spark, data_dir, "blend_rows")).drop(SALES)


def read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training rows of ``blend_rows`` that have a non-null label to evaluate against."""
    return blend_rows(spark, data_dir).filter(IS_TRAIN).dropna(subset=LABEL)


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.clean_prediction_log(
        read_table(spark, data_dir, "fold_predictions")
    )


def average_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each scoring row's predictions across folds, per model and seed."""
    by_seed_df = predictions.average_folds(
        _read_prediction_log(spark, data_dir), [ROW_ID]
    )
    return by_seed_df.join(
        blend_rows(spark, data_dir).filter(~F.col(IS_TRAIN)), ROW_ID, "left_semi"
    )


def average_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each row's predictions across folds and then across seeds, for every model in the log."""
    by_seed_df = predictions.average_folds(
        _read_prediction_log(spark, data_dir), [ROW_ID]
    )
    return predictions.average_seeds(by_seed_df, [ROW_ID]).join(
        blend_rows(spark, data_dir), ROW_ID, "left_semi"
    )


def stack_predictions(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Return each row's keys and label with one prediction column per model, null where the prediction is missing."""
    predictions_df = predictions.stack_predictions(
        _read_prediction_log(spark, data_dir), models, [ROW_ID]
    )
    return blend_rows(spark, data_dir).join(predictions_df, ROW_ID, "left")


def prediction_coverage_audit(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Find rows with missing, extra or orphaned predictions, per model and seed."""
    df = blend_rows(spark, data_dir)
    return predictions.find_coverage_gaps(
        _read_prediction_log(spark, data_dir), df, [ROW_ID], models, SEEDS, N_FOLDS
    )


def cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's pooled out-of-fold RMSE per seed, and the RMSE of its seed-averaged prediction."""
    return metrics.cv_report(
        _read_prediction_log(spark, data_dir),
        read_labelled_rows(spark, data_dir),
        [ROW_ID],
    )


def cv_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run by its mean per-fold RMSE, the metric used for tuning trials, and flag the best run."""
    labelled_log_df = _read_prediction_log(spark, data_dir).join(
        read_labelled_rows(spark, data_dir), ROW_ID
    )
    return metrics.mark_best(metrics.fold_scores(labelled_log_df), [MODEL, SEED])


def rmse_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's out-of-fold RMSE and bias per outlet."""
    avg_df = predictions.average_seeds(
        predictions.average_folds(_read_prediction_log(spark, data_dir), [ROW_ID]),
        [ROW_ID],
    )
    labelled_df = avg_df.join(
        read_labelled_rows(spark, data_dir).dropna(subset=OUTLET), ROW_ID
    )
    return metrics.rmse(
        labelled_df, by=[OUTLET, MODEL], bias=F.avg(F.col(PREDICTION) - F.col(LABEL))
    )


def model_error_matrix(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Compute pairwise correlations of the models' out-of-fold errors. Less correlated models blend better."""
    complete_df = stack_predictions(spark, data_dir, models).dropna(
        subset=[LABEL, *models]
    )
    errors_df = complete_df.select(
        alias_columns({model: F.col(model) - F.col(LABEL) for model in models})
    )
    stddevs = {
        model: F.when(~is_constant(model), F.stddev_pop(model)) for model in models
    }

    def build_entry(first_model: str, second_model: str) -> Column:
        a, b = sorted([first_model, second_model])
        fields = {
            "first_model": F.lit(first_model),
            "second_model": F.lit(second_model),
            "n_rows": F.count("*"),
            "mean_product": F.avg(F.col(a) * F.col(b)),
            "correlation": safe_divide(F.covar_pop(a, b), stddevs[a] * stddevs[b]),
        }
        return F.struct(alias_columns(fields))

    entries = F.array(
        *(build_entry(first, second) for first, second in product(models, models))
    )
    return errors_df.agg(entries.alias("entries")).select(F.inline("entries"))


def weighted_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Write the weighted blend of the five models' predictions for each row, and report its RMSE."""
    store = Store.at(spark, output_dir)
    blend = blending.weighted_blend(dict(zip(MODELS, weights, strict=True)))
    output_cols = {PREDICTION: blend, "squared_error": (blend - F.col(LABEL)) ** 2}
    blended_df = store.write(
        stack_predictions(spark, data_dir).select(
            ROW_ID, IS_TRAIN, *alias_columns(output_cols)
        )
    )
    store.report(blend_rmse=blended_df.agg(F.sqrt(F.avg("squared_error"))).first()[0])
    return blended_df


def fit_blend_weights(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Fit non-negative blend weights that sum to 1 and minimize the out-of-fold RMSE."""
    ensemble = fit_ensemble(stack_predictions(spark, data_dir, models), models)
    model_errors = ensemble.held_out_errors
    blend_stats = (ensemble.in_sample_errors["weighted"], ensemble.moments.n)
    rows = [
        (model, weight, model_errors[model], *blend_stats)
        for model, weight in ensemble.weights.items()
    ]
    schema = "model_name string, weight double, model_rmse double, blend_rmse double, n_rows bigint"
    return create_literal_df(spark, rows, schema)


def ridge_stack(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Fit a ridge regression on the models' out-of-fold predictions, and return its intercept and coefficients."""
    ensemble = fit_ensemble(stack_predictions(spark, data_dir, models), models)
    terms = [
        ("intercept", ensemble.ridge.intercept),
        *zip(models, ensemble.ridge.coefficients),
    ]
    rows = [
        (*term, ensemble.moments.n, ensemble.in_sample_errors["ridge"])
        for term in terms
    ]
    return create_literal_df(
        spark,
        rows,
        "term string, coefficient double, n_rows bigint, in_sample_rmse double",
    )


def ensemble_scorecard(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Compare RMSE on the same rows for each model, their mean, the fitted blend, the stacker and the final blend."""
    ensemble = fit_ensemble(stack_predictions(spark, data_dir, models), models)
    rows = [
        (predictor, ensemble.moments.n, error, is_in_sample)
        for errors, is_in_sample in (
            (ensemble.held_out_errors, False),
            (ensemble.in_sample_errors, True),
        )
        for predictor, error in errors.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "predictor string, n_rows bigint, rmse double, is_in_sample boolean",
    )


def _blend_scoring_rows(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> tuple[SecondLevel, DataFrame]:
    stacked_df = materialize(stack_predictions(spark, data_dir, models))
    second_level = SecondLevel.fit(stacked_df, models)
    return second_level, second_level.transform(stacked_df.filter(~F.col(IS_TRAIN)))


def prediction_summary(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS
) -> DataFrame:
    """Summarize the final predictions in one row before publishing: range, mean, and missing and clipped counts."""
    second_level, scored_df = _blend_scoring_rows(spark, data_dir, models)
    return second_level.summary(scored_df)


def blend_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Average, blend, stack and clip the logged predictions, write the submission CSV, and report its metrics."""
    store = Store.at(spark, output_dir)
    second_level, scored_df = _blend_scoring_rows(spark, data_dir, models)
    submission = csv_output.write_predictions(
        scored_df, SUBMISSION_HEADERS, [ROW_ID], store / "delivery"
    )
    store.report(**second_level.figures(scored_df), delivery=submission)
    return scored_df.select(
        ROW_ID, ITEM, OUTLET, "ridge_log", "weighted_log", PREDICTED_SALES
    )


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = MODELS,
    quantiles: tuple[float, float] = (0.05, 0.95),
) -> DataFrame:
    """Write each scoring row's predicted sales and an interval from ``quantiles`` of the blend's training residuals."""

    def compute_intervals() -> DataFrame:
        stacked_df = materialize(stack_predictions(spark, data_dir, models))
        second_level = SecondLevel.fit(stacked_df, models)
        blended_df = second_level.transform(stacked_df)
        log_prediction = F.col("log_prediction")
        residuals_df = blended_df.select(
            (F.col(LABEL) - log_prediction).alias("residual")
        )
        offsets = parallel_map(
            lambda q: column_quantiles(residuals_df, ["residual"], q)["residual"],
            quantiles,
        )
        lower, upper = (
            blending.finalize_predictions(log_prediction + offset, second_level.cap)
            for offset in offsets
        )
        bounds = alias_columns({"lower_sales": lower, "upper_sales": upper})
        return blended_df.filter(~F.col(IS_TRAIN)).select(
            ROW_ID, ITEM, OUTLET, PREDICTED_SALES, *bounds
        )

    return (Store.at(spark, output_dir) / "intervals").build(compute_intervals)


def write_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = MODELS[0],
) -> DataFrame:
    """Write one model's predicted sales to CSV in input order, and return the records read back from the output."""
    store = Store.at(spark, output_dir) / "delivery"
    scored_df = stack_predictions(spark, data_dir, [model]).filter(~F.col(IS_TRAIN))
    sales_df = scored_df.withColumn(PREDICTED_SALES, inverse_log_transform(model))
    csv_output.write_predictions(sales_df, SUBMISSION_HEADERS, [ROW_ID], store)
    return csv_output.read_predictions(store, position="position")
