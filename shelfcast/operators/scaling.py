"""Median imputation and standardisation, fitted on one set of rows and applicable to any other."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES, LABEL, ROW_KEY
from shelfcast.concurrency import run_concurrently
from shelfcast.functions.scalar import ColumnOrName, number
from shelfcast.operators.keys import aggregate_by
from shelfcast.operators.quantiles import column_quantiles, build_histograms
from shelfcast.operators.wide import add_codegen_barrier, chunked
from shelfcast.sources.scratch import materialize

# Maximum columns scaled per generated method, so that the code for wide rows stays small enough for the JVM to compile.
SCALERS_PER_METHOD = 30


@dataclass(frozen=True)
class ScalerParams:
    """Fitted parameters for one column: impute with ``median``, subtract ``mean``, then divide by ``deviation``."""

    median: float
    mean: float
    deviation: float


def fit_scalers(train_df: DataFrame, cols: Sequence[str]) -> dict[str, ScalerParams]:
    """Fit each column's exact median and its post-imputation mean and population stddev, skipping all-null columns."""
    if not cols:
        return {}
    histogram_df = materialize(
        build_histograms(
            train_df, cols, total=F.sum("value"), variance=F.var_pop("value")
        )
    )
    medians, moments, n_rows = run_concurrently(
        lambda: column_quantiles(train_df, cols, 0.5, histogram_df),
        _moments_from_histogram(histogram_df).collect,
        train_df.count,
    )
    moments_by_col = {cols[row.column]: row for row in moments}
    return {
        col: _compute_scaler_params(moments_by_col[col], median, n_rows)
        for col, median in medians.items()
        if median is not None
    }


def _moments_from_histogram(histogram_df: DataFrame) -> DataFrame:
    """Compute column moments without rescanning the data, by summing within-bucket and between-bucket variance."""
    n = F.col("n")
    column_window = Window.partitionBy("column")
    mean_diff = F.col("total") / n - F.sum("total").over(column_window) / F.sum(n).over(
        column_window
    )
    return aggregate_by(
        histogram_df.withColumn(
            "squares", n * (F.col("variance") + mean_diff * mean_diff)
        ),
        "column",
        n=F.sum(n),
        mean=F.sum("total") / F.sum(n),
        variance=F.sum("squares") / F.sum(n),
        is_constant=F.min("low") == F.max("high"),
    )


def _compute_scaler_params(moments: Row, median: float, n_rows: int) -> ScalerParams:
    """Derive post-imputation moments from the mixture of observed values and the median, avoiding another scan."""
    if moments.is_constant:
        return ScalerParams(median, median, 1.0)
    observed_fraction = moments.n / n_rows
    imputed_fraction = 1 - observed_fraction
    median_offset = median - moments.mean
    variance = observed_fraction * (
        moments.variance + imputed_fraction * median_offset * median_offset
    )
    return ScalerParams(
        median,
        moments.mean + imputed_fraction * median_offset,
        math.sqrt(variance) or 1.0,
    )


def apply_scalers(df: DataFrame, scalers: Mapping[str, ScalerParams]) -> DataFrame:
    """Impute and standardise each column in ``scalers``."""
    scaled_exprs = {
        col: F.expr(
            f"(coalesce(`{col}`, {params.median!r}D) - {params.mean!r}D) / {params.deviation!r}D"
        )
        for col, params in scalers.items()
    }
    for batch in chunked(list(scaled_exprs), SCALERS_PER_METHOD):
        df = add_codegen_barrier(df).withColumns(
            {col: scaled_exprs[col] for col in batch}
        )
    return df


def select_scaled_features(
    df: DataFrame,
    scalers: Mapping[str, ScalerParams],
    keep: Sequence[str] = (*ROW_KEY, LABEL),
) -> DataFrame:
    """Select the model input: ``keep`` and a ``features`` array of the imputed, standardised columns.

    Single precision is sufficient for standardised values and halves the data read by each model fit.
    """
    scaled_df = add_codegen_barrier(apply_scalers(df, scalers))
    # Cast per element, since casting a whole array boxes each value. The outer cast only types an empty array.
    float_features = F.array(*(F.col(col).cast("float") for col in scalers))
    return scaled_df.select(*keep, float_features.cast("array<float>").alias(FEATURES))


def standardize(
    df: DataFrame, cols: Sequence[str], fit_where: ColumnOrName
) -> DataFrame:
    """Impute ``cols`` and scale them to zero mean and unit variance, fitting on the rows matching ``fit_where``.

    A column that is constant in those rows is only centred. One that is all null in them becomes null on every row.
    """
    scalers = fit_scalers(df.filter(fit_where), cols)
    return apply_scalers(df, scalers).withColumns(
        {col: number(None) for col in cols if col not in scalers}
    )


def impute_median(
    df: DataFrame, cols: Sequence[str], fit_where: ColumnOrName, rank_error: float = 0.0
) -> DataFrame:
    """Fill nulls in ``cols`` with medians computed over the rows matching ``fit_where``.

    Medians are exact unless ``rank_error`` is set, in which case they come from a single-pass sketch.
    A column that is all null in those rows becomes null on every row.
    """
    train_df = df.filter(fit_where)
    if rank_error:
        approx_quantiles = train_df.approxQuantile(list(cols), [0.5], rank_error / 2)
        medians = {
            col: quantiles[0] if quantiles else None
            for col, quantiles in zip(cols, approx_quantiles)
        }
    else:
        medians = column_quantiles(train_df, cols, 0.5)
    return df.withColumns(
        {
            col: number(None) if median is None else F.coalesce(col, number(median))
            for col, median in medians.items()
        }
    )
