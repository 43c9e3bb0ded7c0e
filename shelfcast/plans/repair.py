"""Imputation and value normalisation jobs. Group-wise imputation is fitted on both training and scoring rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import IS_TRAIN, ROW_KEY
from shelfcast.concurrency import run_concurrently
from shelfcast.functions.scalar import alias_columns, safe_divide
from shelfcast.operators import impute, scaling
from shelfcast.operators.groupstats import group_mode
from shelfcast.operators.keys import aggregate_by
from shelfcast.operators.lookup import Lookup, join_lookup_where
from shelfcast.operators.rows import filter_missing
from shelfcast.plans.definitions import (
    read_all_rows,
    item_mean_aggs,
    item_imputation_exprs,
    measured_visibility,
    with_category,
)
from shelfcast.plans.recipe import (
    CATEGORY,
    FAT,
    ITEM,
    OUTLET,
    OUTLET_TYPE,
    RAW_NUMERIC_COLS,
    SIZE,
    VISIBILITY,
    WEIGHT,
)
from shelfcast.sources.store import Store


def build_size_mode_lookup(df: DataFrame) -> Lookup:
    """Build a lookup of the most frequent outlet size per outlet type."""
    return Lookup.store(
        group_mode(df, SIZE, OUTLET_TYPE, "commonest_size"), OUTLET_TYPE
    )


def impute_outlet_size(df: DataFrame, sizes: Lookup) -> DataFrame:
    """Impute missing outlet sizes using the lookup from ``build_size_mode_lookup``."""
    joined_df = join_lookup_where(df, F.isnull(SIZE), sizes)
    return joined_df.withColumn(SIZE, F.coalesce(SIZE, "commonest_size")).select(
        df.columns
    )


def impute_from_item_means(df: DataFrame, item_lookup: Lookup) -> DataFrame:
    """Impute weight and visibility from a lookup that contains the ``item_mean_aggs`` columns."""
    needs_imputation = F.isnull(WEIGHT) | measured_visibility().isNull()
    return (
        join_lookup_where(df, needs_imputation, item_lookup)
        .withColumns(item_imputation_exprs())
        .select(df.columns)
    )


def impute_rows(df: DataFrame, learn_from: DataFrame | None = None) -> DataFrame:
    """Impute weight and visibility by item and size by outlet type, then add the category."""
    source_df = df if learn_from is None else learn_from
    item_lookup, size_lookup = run_concurrently(
        lambda: Lookup.learn(source_df, ITEM, **item_mean_aggs()),
        lambda: build_size_mode_lookup(source_df),
    )
    return with_category(
        impute_outlet_size(impute_from_item_means(df, item_lookup), size_lookup)
    )


def repair_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the imputed and normalised rows, and return the stored table."""
    return Store.at(spark, output_dir).build(
        lambda: impute_rows(read_all_rows(spark, data_dir))
    )


def unrepaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows still missing weight, visibility or size after imputation, with a flag for each column."""
    df = read_all_rows(spark, data_dir).withColumn(VISIBILITY, measured_visibility())
    cols = [WEIGHT, VISIBILITY, SIZE]
    imputed_df = impute_rows(filter_missing(df, cols, keep="missing"), learn_from=df)
    still_missing_df = filter_missing(imputed_df, cols, keep="missing")
    missing_flags = {
        "lacks_weight": F.isnull(WEIGHT),
        "lacks_visibility": F.isnull(VISIBILITY),
        "lacks_size": F.isnull(SIZE),
    }
    return still_missing_df.select(
        *ROW_KEY, ITEM, OUTLET, *alias_columns(missing_flags)
    )


def item_mean_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-item mean weight and mean measured visibility used for imputation, with non-null counts."""
    count_aggs = {
        "n_weights": F.count(WEIGHT),
        "n_visibilities": F.count(measured_visibility()),
    }
    lookup_df = aggregate_by(
        read_all_rows(spark, data_dir), ITEM, **count_aggs, **item_mean_aggs()
    )
    return lookup_df.select(
        ITEM, "n_weights", "mean_weight", "n_visibilities", "mean_visibility"
    )


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weights with the item's mean weight and flag the imputed rows."""
    df = read_all_rows(spark, data_dir).withColumn("had_gap", F.isnull(WEIGHT))
    was_imputed = F.col("had_gap") & F.isnotnull(WEIGHT)
    return impute.impute_group_mean(df, WEIGHT, ITEM).select(
        *ROW_KEY, WEIGHT, was_imputed.alias("was_filled")
    )


def impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing outlet sizes with the most frequent size for the outlet type."""
    imputed_df = impute.impute_group_mode(
        read_all_rows(spark, data_dir), SIZE, OUTLET_TYPE, keep_as="commonest_size"
    )
    return imputed_df.select(*ROW_KEY, SIZE, "commonest_size")


def impute_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute zero or null visibility with the item's mean, and add each row's ratio to that mean."""
    imputed_df = impute.impute_sentinel(
        read_all_rows(spark, data_dir), VISIBILITY, ITEM, keep_as="item_mean"
    )
    return imputed_df.select(
        *ROW_KEY,
        VISIBILITY,
        safe_divide(VISIBILITY, "item_mean").alias("item_visibility_meanratio")
    )


def recode_fat_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's item category and normalised fat content."""
    return with_category(read_all_rows(spark, data_dir)).select(*ROW_KEY, CATEGORY, FAT)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the raw numeric columns with their exact training medians."""
    return scaling.impute_median(
        _read_raw_numeric_columns(spark, data_dir), RAW_NUMERIC_COLS, IS_TRAIN
    )


def approx_impute_median(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Impute the raw numeric columns with approximate training medians, and add each row's original null count."""
    null_count = sum(F.isnull(col).cast("int") for col in RAW_NUMERIC_COLS)
    df = _read_raw_numeric_columns(spark, data_dir).withColumn("n_gaps", null_count)
    return scaling.impute_median(df, RAW_NUMERIC_COLS, IS_TRAIN, rank_error)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute, centre and scale the raw numeric columns using training statistics."""
    return scaling.standardize(
        _read_raw_numeric_columns(spark, data_dir), RAW_NUMERIC_COLS, IS_TRAIN
    )


def _read_raw_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_all_rows(spark, data_dir).select(*ROW_KEY, *RAW_NUMERIC_COLS)
