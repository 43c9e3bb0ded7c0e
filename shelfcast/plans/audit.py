"""Data quality jobs that check the input before modelling: row counts, missing values and rule violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import IS_TRAIN, ROW_KEY
from shelfcast.functions.scalar import recode
from shelfcast.functions.sketches import approx_distinct
from shelfcast.operators import rows as row_operators
from shelfcast.operators.keys import (
    KEY_NAME,
    KEY_VALUE,
    aggregate_by,
    melt_keys,
    add_missing_key_names,
)
from shelfcast.plans import recipe
from shelfcast.plans.definitions import (
    read_all_rows,
    encoding_keys,
    measured_visibility,
    read_training_rows,
    with_category,
)
from shelfcast.plans.recipe import FAT, ITEM, OUTLET, PRICE, SALES, VISIBILITY, WEIGHT
from shelfcast.plans.repair import impute_rows
from shelfcast.sources.tables import UNLABELLED_SCHEMA


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and scoring rows, with an ``is_train`` flag that identifies the split."""
    return read_all_rows(spark, data_dir)


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the row, item and outlet counts, and the mean sales used as the prior."""
    return row_operators.dataset_shape(
        read_all_rows(spark, data_dir),
        n_with_sales=F.count(SALES),
        mean_sales=F.avg(SALES),
        n_items=F.count_distinct(ITEM),
        n_outlets=F.count_distinct(OUTLET),
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per split and column, before and after imputation."""
    df = read_all_rows(spark, data_dir).withColumn(VISIBILITY, measured_visibility())
    cols = UNLABELLED_SCHEMA.names
    imputed_df = impute_rows(
        df.withColumns({f"lacked_{col}": F.isnull(col) for col in cols})
    )
    profiles = [
        F.struct(
            F.lit(col).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(f"lacked_{col}").alias("n_missing_before"),
            F.count_if(F.isnull(col)).alias("n_missing_after"),
        )
        for col in cols
    ]
    return (
        imputed_df.groupBy(IS_TRAIN)
        .agg(F.array(*profiles).alias("profiles"))
        .select(IS_TRAIN, F.inline("profiles"))
    )


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw rows against the rules that features and training rely on, returning one row per violation."""
    price = F.col(PRICE)
    band_edges = recipe.PRICE_BAND_EDGES
    rules = {
        "no_item": F.isnull(ITEM),
        "no_outlet": F.isnull(OUTLET),
        "bad_price": price.isNull()
        | (price <= band_edges[0])
        | (price > band_edges[-1]),
        "zero_weight": F.col(WEIGHT) == 0,
        "unknown_fat_content": recode(FAT, recipe.FAT_CONTENT_MAPPING).isNull(),
        "bad_label": F.col(IS_TRAIN) & (F.isnull(SALES) | (F.col(SALES) <= -1)),
    }
    violation = F.explode(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    return (
        read_all_rows(spark, data_dir)
        .select(*ROW_KEY, violation.alias("rule_name"))
        .filter(F.isnotnull("rule_name"))
    )


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (item, outlet) pairs. Submissions are keyed by this pair, so it should be unique."""
    pair_stats_df = aggregate_by(
        read_all_rows(spark, data_dir),
        [ITEM, OUTLET],
        n_train=F.count_if(IS_TRAIN),
        n_score=F.count_if(~F.col(IS_TRAIN)),
        min_sales=F.min(SALES),
        max_sales=F.max(SALES),
    )
    return pair_stats_df.filter(F.col("n_train") + F.col("n_score") > 1)


def unseen_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per encoding key, the scoring rows that have no sales history and fall back to the prior."""
    key_values_df = (
        melt_keys(
            with_category(read_all_rows(spark, data_dir)),
            recipe.TARGET_ENCODED_KEYS,
            IS_TRAIN,
            SALES,
        )
        .groupBy(KEY_NAME, KEY_VALUE)
        .agg(
            (F.count(SALES) > 0).alias("has_sales"),
            F.count_if(~F.col(IS_TRAIN)).alias("n_scoring"),
        )
    )
    is_null = F.isnull(KEY_VALUE)
    n_scoring = F.col("n_scoring")
    is_known = ~is_null & F.col("has_sales")
    is_unseen = ~is_null & ~F.col("has_sales") & (n_scoring > 0)
    report_df = aggregate_by(
        key_values_df,
        KEY_NAME,
        n_known_values=F.count_if(is_known),
        n_unseen_values=F.count_if(is_unseen),
        n_unseen_rows=F.sum(F.when(is_unseen, n_scoring)),
        n_null_rows=F.sum(F.when(is_null, n_scoring)),
        n_known_rows=F.sum(F.when(is_known, n_scoring)),
    )
    return add_missing_key_names(report_df, recipe.TARGET_ENCODED_KEYS).fillna(0)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each of the twelve encoding keys without shuffling the key values."""
    estimates = [
        F.struct(
            F.lit(name).alias(KEY_NAME),
            F.count(key).alias("n_rows"),
            approx_distinct(key).alias("n_values"),
        )
        for name, key in encoding_keys().items()
    ]
    train_df = with_category(read_training_rows(spark, data_dir))
    return train_df.agg(F.array(*estimates).alias("estimates")).select(
        F.inline("estimates")
    )
