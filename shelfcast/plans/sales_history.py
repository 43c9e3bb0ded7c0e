"""Jobs that compute per-key statistics, target encodings and the prediction cap from the training sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import FOLD, IS_TRAIN, LABEL, ROW_ID, ROW_KEY
from shelfcast.concurrency import run_concurrently
from shelfcast.functions.scalar import inverse_log_transform, alias_columns, number
from shelfcast.functions.sketches import approx_quantile
from shelfcast.operators import encoding, target_stats
from shelfcast.operators.groupstats import global_mean
from shelfcast.operators.keys import (
    KEY_NAME,
    aggregate_by,
    cross_keys,
    add_missing_key_names,
)
from shelfcast.operators.lookup import Lookup, join_lookups
from shelfcast.plans.definitions import (
    read_all_rows,
    encoding_keys,
    fit_sales_cap,
    read_training_rows,
    with_category,
    with_encoding_fold,
    with_label,
)
from shelfcast.plans.recipe import (
    CAP_MARGIN,
    CAP_QUANTILE,
    TARGET_ENCODED_KEYS,
    TARGET_ENCODED_PAIRS,
    ITEM,
    N_FOLDS,
    OUTLET,
    SALES,
    SALES_STATISTICS,
    SMOOTHING,
)
from shelfcast.sources.store import Store


def outlet_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation and exact median of the training sales per outlet."""
    train_df = read_training_rows(spark, data_dir)
    return target_stats.group_target_profile(
        train_df, SALES, OUTLET, "outlet_sales", n_sales=F.count(SALES)
    )


def approx_outlet_sales_median(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median sales per outlet in a single pass using a quantile sketch."""
    median = approx_quantile(SALES, 0.5, rank_error)
    return aggregate_by(
        read_training_rows(spark, data_dir),
        OUTLET,
        n_sales=F.count(SALES),
        median_sales=median,
    )


def item_sales_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and standard deviation of the training sales per item, across outlets."""
    train_df = read_training_rows(spark, data_dir)
    return target_stats.group_target_moments(
        train_df, SALES, ITEM, "item_sales", n_sales=F.count(SALES)
    )


def attach_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join outlet and item sales statistics to each row. Nulls in scoring rows fall back to the global mean."""
    df = read_all_rows(spark, data_dir)
    train_df = df.filter(IS_TRAIN)
    prior, *lookups = run_concurrently(
        lambda: global_mean(train_df, SALES),
        lambda: Lookup.store(
            target_stats.group_target_profile(train_df, SALES, OUTLET, "outlet_sales"),
            OUTLET,
        ),
        lambda: Lookup.store(
            target_stats.group_target_moments(train_df, SALES, ITEM, "item_sales"), ITEM
        ),
    )
    return target_stats.attach_target_stats(df, lookups, prior).select(
        *ROW_KEY, *SALES_STATISTICS
    )


def attach_target_stats_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales statistics to each training row, computed out of fold to avoid target leakage."""
    train_df = with_encoding_fold(read_training_rows(spark, data_dir))
    compute_profile = target_stats.held_out_target_profile
    compute_moments = target_stats.held_out_target_moments
    lookups = run_concurrently(
        lambda: Lookup.store(
            compute_profile(train_df, SALES, OUTLET, "outlet_sales", FOLD, N_FOLDS),
            OUTLET,
        ),
        lambda: Lookup.store(
            compute_moments(train_df, SALES, ITEM, "item_sales", FOLD, N_FOLDS), ITEM
        ),
    )
    return join_lookups(train_df, *lookups, fold=FOLD).select(
        ROW_ID, FOLD, *SALES_STATISTICS
    )


def store_target_table(train_df: DataFrame, store: Store) -> DataFrame:
    """Fit smoothed target encodings for the six single keys, and store them with the prior as metadata."""
    prior = global_mean(train_df, SALES)
    encodings_df = encoding.smoothed_target_table(
        with_category(train_df), TARGET_ENCODED_KEYS, SALES, prior, SMOOTHING
    )
    return store.write(
        encodings_df.withColumnsRenamed({"n": "n_sales", "mean": "mean_sales"}),
        prior=prior,
    )


def smoothed_target_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lookup of smoothed mean sales for six keys, and return the stored table."""
    return store_target_table(
        read_training_rows(spark, data_dir), Store.at(spark, output_dir)
    )


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode six keys as smoothed mean sales: out of fold for training rows, from all folds for scoring rows."""
    df = with_encoding_fold(with_category(read_all_rows(spark, data_dir)))
    encoded_df = encoding.target_encode_oof(
        df, TARGET_ENCODED_KEYS, SALES, FOLD, N_FOLDS, SMOOTHING
    )
    return encoded_df.select(
        *ROW_KEY, FOLD, *(f"{key}_te" for key in TARGET_ENCODED_KEYS)
    )


def cross_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode six item-outlet key pairs as smoothed mean sales, out of fold for training rows."""
    df = with_encoding_fold(with_category(read_all_rows(spark, data_dir)))
    encoded_df = encoding.cross_target_encode(
        df, TARGET_ENCODED_PAIRS, SALES, FOLD, N_FOLDS, SMOOTHING
    )
    return encoded_df.select(
        *ROW_KEY, *(f"{key}_te" for key in cross_keys(TARGET_ENCODED_PAIRS))
    )


def encoding_strength_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-fold RMSE of each of the twelve encodings against a baseline that predicts the prior."""
    train_df = with_encoding_fold(with_category(read_training_rows(spark, data_dir)))
    keys = encoding_keys()
    prior, prior_rmse = train_df.agg(F.avg(SALES), F.stddev_pop(SALES)).first()
    errors_df = add_missing_key_names(
        encoding.encoding_errors(
            train_df, keys, SALES, FOLD, N_FOLDS, prior, SMOOTHING
        ),
        keys,
    )
    return errors_df.fillna(0, ["n_rows", "n_fallback"]).select(
        F.concat(KEY_NAME, F.lit("_te")).alias("feature_name"),
        "n_rows",
        "n_fallback",
        "rmse",
        number(prior_rmse).alias("prior_rmse"),
    )


def quantile_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the prediction cap, computed from an exact upper quantile of log sales."""
    labelled_df = with_label(read_training_rows(spark, data_dir))
    cap = fit_sales_cap(labelled_df)
    aggs = {
        "n_labels": F.count(LABEL),
        "log_quantile": number(cap.log_quantile),
        "cap": number(cap.bound),
    }
    return labelled_df.agg(*alias_columns(aggs))


def approx_quantile_cap(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0002
) -> DataFrame:
    """Return one row with the prediction cap, estimated in a single pass using a quantile sketch."""
    aggs = {
        "n_labels": F.count(LABEL),
        "log_quantile": approx_quantile(LABEL, CAP_QUANTILE, rank_error),
    }
    quantile_df = with_label(read_training_rows(spark, data_dir)).agg(
        *alias_columns(aggs)
    )
    return quantile_df.withColumn(
        "cap", CAP_MARGIN * inverse_log_transform("log_quantile")
    )
