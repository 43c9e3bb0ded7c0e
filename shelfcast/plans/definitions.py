"""Retail column definitions shared by the single-purpose jobs and the full feature table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import FOLD, IS_TRAIN, LABEL, ROW_ID
from shelfcast.functions import scalar
from shelfcast.functions.aggregates import sample_std
from shelfcast.operators.blending import Cap, quantile_cap
from shelfcast.operators.keys import cross_keys, normalise_keys
from shelfcast.operators.rows import union_splits
from shelfcast.plans import recipe
from shelfcast.plans.recipe import (
    CATEGORY,
    FAT,
    ITEM,
    OPENING_YEAR,
    OUTLET_TYPE,
    PRICE,
    SALES,
    VISIBILITY,
    WEIGHT,
)
from shelfcast.sources.tables import read_table


def read_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the training and scoring rows, since most statistics are computed over both."""
    return union_splits(
        read_table(spark, data_dir, "train_rows"),
        read_table(spark, data_dir, "score_rows"),
        SALES,
    )


def read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the training rows, with the same columns as ``read_all_rows``."""
    return read_table(spark, data_dir, "train_rows").select(
        F.lit(True).alias(IS_TRAIN), "*"
    )


def with_category(df: DataFrame) -> DataFrame:
    """Add ``item_category``, and normalise fat content to ``Low Fat``, ``Regular``, ``Non-Edible`` or null."""
    category = scalar.prefix(ITEM, recipe.CATEGORY_PREFIX_LENGTH)
    recoded_fat = scalar.recode(FAT, recipe.FAT_CONTENT_MAPPING)
    fat_content = scalar.override_where(
        recoded_fat, category == recipe.NON_EDIBLE_CATEGORY, recipe.NON_EDIBLE
    )
    return df.withColumns({CATEGORY: category, FAT: fat_content})


def with_encoding_fold(df: DataFrame) -> DataFrame:
    """Add the ``fold`` column used for out-of-fold sales statistics. It is null for scoring rows."""
    return df.withColumn(
        FOLD,
        F.when(
            F.col(IS_TRAIN), scalar.hash_fold(ROW_ID, recipe.SEEDS[0], recipe.N_FOLDS)
        ),
    )


def with_label(df: DataFrame) -> DataFrame:
    """Add the target column ``label``: ``ln(1 + sales)`` for training rows, null otherwise."""
    return df.withColumn(LABEL, F.when(F.col(IS_TRAIN), scalar.log_transform(SALES)))


def fit_sales_cap(labelled_df: DataFrame) -> Cap:
    """Fit the upper bound used to clip predicted sales."""
    return quantile_cap(labelled_df, LABEL, recipe.CAP_QUANTILE, recipe.CAP_MARGIN)


def encoding_keys() -> dict[str, Column]:
    """Return the six single keys and six key pairs that are target-encoded with mean sales."""
    return normalise_keys(recipe.TARGET_ENCODED_KEYS) | cross_keys(
        recipe.TARGET_ENCODED_PAIRS
    )


def measured_visibility() -> Column:
    """Return visibility with the sentinel value 0 ("not measured") replaced by null."""
    return scalar.sentinel_to_null(VISIBILITY, 0)


def item_mean_aggs() -> dict[str, Column]:
    """Return the per-item aggregates used to impute weight and visibility."""
    return {
        "mean_weight": F.avg(WEIGHT),
        "mean_visibility": F.avg(measured_visibility()),
    }


def item_imputation_exprs() -> dict[str, Column]:
    """Return expressions that impute weight and visibility from the joined ``item_mean_aggs`` columns."""
    return {
        WEIGHT: F.coalesce(WEIGHT, "mean_weight"),
        VISIBILITY: F.coalesce(measured_visibility(), "mean_visibility"),
    }


def outlet_flag_exprs() -> dict[str, Column]:
    """Return expressions for outlet age in the reporting year, and the new-outlet and grocery-store flags."""
    age = scalar.years_since(OPENING_YEAR, recipe.REPORTING_YEAR)
    return {
        "outlet_age": age,
        "is_new_outlet": scalar.threshold_flag(age, recipe.NEW_OUTLET_YEARS),
        "is_grocery": scalar.equality_flag(OUTLET_TYPE, recipe.GROCERY),
    }


def price_transform_exprs() -> dict[str, Column]:
    """Return expressions for log price, price per unit weight and price band. Weight must already be imputed."""
    return {
        "item_mrp_log": scalar.log_transform(PRICE),
        "price_per_weight": scalar.safe_divide(PRICE, WEIGHT),
        "mrp_cluster": scalar.bin_fixed(PRICE, recipe.PRICE_BAND_EDGES),
    }


def outlet_assortment_aggs() -> dict[str, Column]:
    """Return the per-outlet assortment aggregates: item count, mean price and price standard deviation."""
    return {
        "outlet_item_count": F.count(ITEM),
        "outlet_mean_mrp": F.avg(PRICE),
        "outlet_mrp_std": sample_std(PRICE),
    }
