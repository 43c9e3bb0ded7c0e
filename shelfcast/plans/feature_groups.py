"""Jobs that each compute one feature group, reading only the inputs it needs. ``features`` builds all groups."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import IS_TRAIN, ROW_KEY
from shelfcast.concurrency import run_concurrently
from shelfcast.functions.scalar import alias_columns, safe_divide
from shelfcast.operators import encoding, groupstats, impute, ranks
from shelfcast.operators.lookup import Lookup, join_lookups
from shelfcast.operators.rows import add_interactions
from shelfcast.operators.target_stats import attach_target_stats
from shelfcast.plans import definitions, recipe
from shelfcast.plans.definitions import read_all_rows, with_category
from shelfcast.plans.recipe import (
    CATEGORY,
    FAT,
    ITEM,
    OUTLET,
    OUTLET_TYPE,
    PRICE,
    SALES,
    VISIBILITY,
    WEIGHT,
)


def outlet_age_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's outlet age, and flags for new outlets and grocery stores."""
    return read_all_rows(spark, data_dir).select(
        *ROW_KEY, *alias_columns(definitions.outlet_flag_exprs())
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's log price, price per unit of imputed weight, and price band."""
    df = impute.impute_group_mean(read_all_rows(spark, data_dir), WEIGHT, ITEM)
    return df.select(*ROW_KEY, *alias_columns(definitions.price_transform_exprs()))


def outlet_visibility_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean imputed visibility per outlet, and each row's ratio to that mean."""
    df = impute.impute_sentinel(read_all_rows(spark, data_dir), VISIBILITY, ITEM)
    output_cols = "outlet_mean_visibility", "visibility_vs_outlet"
    return groupstats.ratio_to_group_mean(df, VISIBILITY, OUTLET, *output_cols).select(
        *ROW_KEY, *output_cols
    )


def outlet_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item count, mean price and price standard deviation of each row's outlet."""
    aggregates = definitions.outlet_assortment_aggs()
    return groupstats.with_group_stats(
        read_all_rows(spark, data_dir), OUTLET, **aggregates
    ).select(*ROW_KEY, *aggregates)


def category_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per category, and each row's ratio to that mean."""
    df = with_category(read_all_rows(spark, data_dir))
    output_cols = ("category_mean_mrp", "item_mrp_vs_category")
    return groupstats.ratio_to_group_mean(df, PRICE, CATEGORY, *output_cols).select(
        *ROW_KEY, *output_cols
    )


def price_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentile rank of each row's price within its outlet and within its category."""
    df = with_category(read_all_rows(spark, data_dir))
    return ranks.percentile_rank(df, PRICE, **recipe.PRICE_RANKS).select(
        *ROW_KEY, *recipe.PRICE_RANKS
    )


def approx_percentile_rank(
    spark: SparkSession, data_dir: str, error: float = 0.01
) -> DataFrame:
    """Compute each row's price per unit of raw weight, and its approximate percentile rank within the category."""
    df = with_category(read_all_rows(spark, data_dir)).withColumn(
        "unit_price", safe_divide(PRICE, WEIGHT)
    )
    ranked_df = ranks.approx_percentile_rank(
        df, "unit_price", CATEGORY, "unit_price_percentile", error
    )
    return ranked_df.select(*ROW_KEY, "unit_price", "unit_price_percentile")


def item_outlet_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct outlets that carry each row's item."""
    df = groupstats.with_group_distinct(
        read_all_rows(spark, data_dir), OUTLET, ITEM, "item_outlet_spread"
    )
    return df.select(*ROW_KEY, "item_outlet_spread")


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode item type, outlet, category and item by the number of rows with the same value."""
    encoded_df = encoding.frequency_encode(
        with_category(read_all_rows(spark, data_dir)), recipe.COUNT_ENCODED_KEYS
    )
    return encoded_df.select(
        *ROW_KEY, *(f"{key}_count" for key in recipe.COUNT_ENCODED_KEYS)
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode seven cleaned categorical columns as dense codes in sorted order, shared by training and scoring rows."""
    df = with_category(
        impute.impute_group_mode(
            read_all_rows(spark, data_dir), recipe.SIZE, OUTLET_TYPE
        )
    )
    encoded_df = encoding.label_encode(df, recipe.LABEL_ENCODED_KEYS)
    return encoded_df.select(
        *ROW_KEY, *(f"{key}_code" for key in recipe.LABEL_ENCODED_KEYS)
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight interaction terms from price, visibility, weight, outlet age, label codes and mean outlet sales."""
    df = with_category(read_all_rows(spark, data_dir))
    train_df = df.filter(IS_TRAIN)
    item_means, label_lookups, outlet_sales, prior = run_concurrently(
        lambda: Lookup.learn(df, ITEM, **definitions.item_mean_aggs()),
        lambda: encoding.build_label_lookups(df, [OUTLET_TYPE, FAT]),
        lambda: Lookup.store(
            groupstats.group_mean(train_df, SALES, OUTLET, "outlet_sales_mean"), OUTLET
        ),
        lambda: groupstats.global_mean(train_df, SALES),
    )
    joined_df = attach_target_stats(
        join_lookups(df, item_means, *label_lookups.values()), [outlet_sales], prior
    )
    features_df = joined_df.withColumns(
        definitions.item_imputation_exprs() | definitions.outlet_flag_exprs()
    )
    return add_interactions(features_df, recipe.INTERACTIONS).select(
        *ROW_KEY, *recipe.INTERACTIONS
    )
