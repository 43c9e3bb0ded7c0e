"""Build the aggregate lookup tables for the features in as few passes as the keys allow.

Low-cardinality keys are unpivoted under a ``key_name`` column so that they share a scan, a shuffle and a write.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FOLD
from shelfcast.concurrency import run_concurrently
from shelfcast.functions.scalar import MISSING_CATEGORY, as_category, alias_columns
from shelfcast.functions.sketches import rank_sketch
from shelfcast.operators.encoding import build_out_of_fold_lookups
from shelfcast.operators.keys import (
    KEY_NAME,
    KEY_VALUE,
    Keys,
    aggregate_by,
    cross_keys,
    melt_keys,
)
from shelfcast.operators.lookup import Lookup, join_lookups, materialize_by_key_name
from shelfcast.operators.ordering import with_running_totals
from shelfcast.operators.quantiles import interpolate_at_position, quantile_bounds
from shelfcast.operators.ranks import percentile_rank_from_counts
from shelfcast.operators.target_stats import target_moment_aggs
from shelfcast.operators.wide import add_codegen_barrier
from shelfcast.plans import definitions, recipe
from shelfcast.plans.recipe import (
    CATEGORY,
    ITEM,
    OUTLET,
    OUTLET_TYPE,
    PRICE,
    SALES,
    VISIBILITY,
)
from shelfcast.plans.repair import (
    build_size_mode_lookup,
    impute_from_item_means,
    impute_outlet_size,
)

SIZE_MODE = "commonest_size"
# Quantiles stored per group, so that a model fitted for later batches can rank both seen and unseen prices.
PRICE_SKETCH_POINTS = 127

# This pair's encodings are embedded in the item lookup as a map column to avoid a shuffle of the input rows.
# Above this many outlet types the map could grow too large, so the pair uses a separate lookup.
ITEM_PAIR = f"{ITEM}_x_{OUTLET_TYPE}"
ITEM_PAIR_ENCODINGS = f"{ITEM_PAIR}_encodings"
MAX_CARRIED_OUTLET_TYPES = 256

_SALES_MEDIAN_COL = "outlet_sales_median"


def lookup_join_keys() -> dict[str, Keys]:
    """Return the join keys of each lookup."""
    return {
        SIZE_MODE: OUTLET_TYPE,
        **{key: key for key in (*recipe.LABEL_ENCODED_KEYS, ITEM)},
        **{
            name: {name: key}
            for name, key in cross_keys(recipe.TARGET_ENCODED_PAIRS).items()
        },
        **{name: [group_col, PRICE] for name, group_col in recipe.PRICE_RANKS.items()},
    }


def fit_lookups(
    df: DataFrame, encodings: Column, n_outlet_types: int, for_later_batches: bool
) -> dict[str, Lookup]:
    """Fit all lookups, keyed by name. Data needed only for unseen rows is omitted unless ``for_later_batches``."""
    pair_keys = cross_keys(recipe.TARGET_ENCODED_PAIRS)
    embedded_pair_key = (
        pair_keys.pop(ITEM_PAIR) if n_outlet_types <= MAX_CARRIED_OUTLET_TYPES else None
    )
    item_lookup, size_lookup, pair_lookups, order_stat_lookups = run_concurrently(
        lambda: _build_item_lookup(df, encodings, embedded_pair_key, for_later_batches),
        lambda: build_size_mode_lookup(df),
        lambda: build_out_of_fold_lookups(
            df, pair_keys, SALES, FOLD, encodings, for_later_batches
        ),
        lambda: _build_order_statistic_lookups(
            df, {} if for_later_batches else recipe.PRICE_RANKS
        ),
    )
    # Label encoding runs last: sizes are encoded after imputation, and outlet aggregates need imputed visibility.
    imputed_df = impute_outlet_size(
        impute_from_item_means(df, item_lookup), size_lookup
    )
    code_lookups = _build_label_code_lookups(
        imputed_df,
        encodings,
        order_stat_lookups.pop(_SALES_MEDIAN_COL).table,
        for_later_batches,
    )
    return (
        {SIZE_MODE: size_lookup, ITEM: item_lookup}
        | code_lookups
        | pair_lookups
        | order_stat_lookups
    )


def _build_item_lookup(
    df: DataFrame, encodings: Column, pair_key: Column | None, keep_singletons: bool
) -> Lookup:
    aggs = {
        f"{ITEM}_te": encodings,
        f"{ITEM}_count": F.count("*"),
        **definitions.item_mean_aggs(),
    }
    items_df = aggregate_by(df, ITEM, **aggs, **target_moment_aggs(SALES, "item_sales"))
    # Compute the distinct count separately so that the other aggregates skip its extra shuffle. Both sides are
    # already partitioned by item, so a sort-merge join is cheaper than a broadcast join.
    items_df = items_df.join(
        aggregate_by(df, ITEM, item_outlet_spread=F.count_distinct(OUTLET)).hint(
            "merge"
        ),
        ITEM,
    )
    if pair_key is None:
        return Lookup.store(items_df, ITEM)

    pair_encodings_df = _pair_encodings_by_item(
        df, encodings, pair_key, keep_singletons
    )
    encoding_map = F.map_from_entries(F.collect_list(F.struct("text", "te"))).alias(
        ITEM_PAIR_ENCODINGS
    )
    return Lookup.store(
        items_df.join(pair_encodings_df.groupBy(ITEM).agg(encoding_map), ITEM, "full"),
        ITEM,
    )


def _pair_encodings_by_item(
    df: DataFrame, encodings: Column, pair_key: Column, keep_singletons: bool
) -> DataFrame:
    """Return each concatenated pair key (``text``) and its encodings (``te``), once per candidate item.

    Pairs that concatenate to the same key share an encoding, so a key may map to several items or to a null item.
    Each item is a prefix of the key, so its length identifies it. Collecting the items would make Spark sort all rows.
    """
    length_aggs = {
        "shortest": F.min(F.octet_length(ITEM)),
        "longest": F.max(F.octet_length(ITEM)),
    }
    aggs = {
        "te": encodings,
        "n": F.count("*"),
        "of_null": F.bool_or(F.isnull(ITEM)),
        **length_aggs,
    }
    pair_stats_df = aggregate_by(df, {"text": pair_key}, **aggs).filter(
        F.col("n") > int(not keep_singletons)
    )

    item_lengths = F.coalesce(F.sequence("shortest", "longest"), F.array())
    null_item_lengths = F.array_repeat(
        F.lit(None).cast("int"), F.col("of_null").cast("int")
    )
    exploded_df = add_codegen_barrier(pair_stats_df).withColumn(
        "length", F.explode(F.concat(item_lengths, null_item_lengths))
    )
    key_bytes = F.col("text").cast("binary")
    length = F.col("length")
    ends_at_separator = F.substring(key_bytes, length + 1, 1) == F.substring(
        key_bytes, F.col("shortest") + 1, 1
    )
    item = F.substring(key_bytes, 1, length).cast("string").alias(ITEM)
    return exploded_df.filter(length.isNull() | ends_at_separator).select(
        "text", "te", item
    )


def _build_order_statistic_lookups(
    df: DataFrame, price_ranks: dict[str, str]
) -> dict[str, Lookup]:
    """Compute exact price ranks per group and each outlet's one or two middle sales values in a single sort."""
    series = {_SALES_MEDIAN_COL: (OUTLET, SALES)} | {
        name: (group_col, PRICE) for name, group_col in price_ranks.items()
    }
    entries = [
        F.struct(
            F.lit(name).alias(KEY_NAME),
            F.col(group_col).alias(KEY_VALUE),
            F.col(value_col).alias("value"),
        )
        for name, (group_col, value_col) in series.items()
    ]
    melted_df = _clip_sales_around_median(df).select(F.inline(F.array(*entries)))
    counts_df = aggregate_by(melted_df, [KEY_NAME, KEY_VALUE, "value"], n=F.count("*"))
    cumulative_df = with_running_totals(
        counts_df, [KEY_NAME, KEY_VALUE], ["value"], ["n"]
    )
    is_middle = (F.col("n_total") / 2).between(
        F.col("n_before"), F.col("n_before") + F.col("n")
    )

    def get_output_columns(name: str, group_col: str, value_col: str) -> list:
        stat_cols = (
            ["n", "n_before", "n_total"]
            if name == _SALES_MEDIAN_COL
            else [percentile_rank_from_counts("n").alias(name)]
        )
        return [
            F.col(KEY_VALUE).alias(group_col),
            F.col("value").alias(value_col),
            *stat_cols,
        ]

    filtered_df = cumulative_df.filter(
        (F.col(KEY_NAME) != _SALES_MEDIAN_COL) | is_middle
    )
    return materialize_by_key_name(
        filtered_df,
        series,
        {name: get_output_columns(name, *keys) for name, keys in series.items()},
    )


def _clip_sales_around_median(df: DataFrame) -> DataFrame:
    """Clip sales to reduce their cardinality while preserving each outlet's exact median."""
    bounds = Lookup.store(quantile_bounds(df, SALES, OUTLET, 0.5), OUTLET)
    clipped = F.when(F.isnotnull(SALES), F.least(F.greatest(SALES, "low"), "high"))
    return join_lookups(df, bounds).withColumn(SALES, clipped)


def _build_label_code_lookups(
    df: DataFrame,
    encodings: Column,
    middle_sales_df: DataFrame,
    for_later_batches: bool,
) -> dict[str, Lookup]:
    """Build each label-encoded key's codes and aggregates. Null shares the code of ``nan`` but has no aggregates."""
    aggs, feature_sources = _label_code_aggs(encodings, for_later_batches)

    def mask_if_key_is_null(names: list[str]) -> dict[str, Column]:
        return {name: F.when(F.isnotnull(KEY_VALUE), F.col(name)) for name in names}

    input_cols = [ITEM, PRICE, SALES, VISIBILITY]
    melted_df = melt_keys(df, recipe.LABEL_ENCODED_KEYS, FOLD, *input_cols).withColumns(
        mask_if_key_is_null(input_cols)
    )
    stats_df = melted_df.groupBy(KEY_NAME, as_category(KEY_VALUE).alias("text")).agg(
        *alias_columns(aggs), F.lit(1).alias("n")
    )
    median = interpolate_at_position(SALES, "n", (F.col("n_total") - 1) / 2).alias(
        _SALES_MEDIAN_COL
    )
    medians_df = middle_sales_df.groupBy(
        F.lit(OUTLET).alias(KEY_NAME), F.col(OUTLET).alias("text")
    ).agg(median)
    stats_df = stats_df.join(medians_df.hint("merge"), [KEY_NAME, "text"], "left")
    encoded_df = with_running_totals(stats_df, [KEY_NAME], ["text"], ["n"])

    key_values = F.when(
        F.col("text") == MISSING_CATEGORY, F.array("text", F.lit(None))
    ).otherwise(F.array("text"))
    code_cols = [
        KEY_NAME,
        F.explode(key_values).alias(KEY_VALUE),
        F.col("n_before").cast("int").alias("code"),
    ]
    lookup_df = encoded_df.select(*code_cols, *aggs, _SALES_MEDIAN_COL).withColumns(
        mask_if_key_is_null([*aggs, _SALES_MEDIAN_COL])
    )
    output_cols = {
        key: [
            F.col(c).alias(name)
            for name, c in {key: KEY_VALUE, **feature_sources[key]}.items()
        ]
        for key in feature_sources
    }
    return materialize_by_key_name(
        lookup_df, {key: key for key in feature_sources}, output_cols
    )


def _label_code_aggs(
    encodings: Column, for_later_batches: bool
) -> tuple[dict[str, Column], dict[str, dict[str, str]]]:
    """Return the aggregates shared by all label-encoded keys and, per key, each feature's source column."""
    outlet_aggs = {
        **definitions.outlet_assortment_aggs(),
        **target_moment_aggs(SALES, "outlet_sales"),
    }
    outlet_aggs["outlet_mean_visibility"] = F.avg(VISIBILITY)
    aggs = {
        "te": encodings,
        "count": F.nullif(F.count(KEY_VALUE), F.lit(0)),
        **outlet_aggs,
    }
    feature_sources = {
        key: {f"{key}_code": "code"} for key in recipe.LABEL_ENCODED_KEYS
    }
    for key, sources in feature_sources.items():
        sources |= {f"{key}_te": "te"} if key in recipe.TARGET_ENCODED_KEYS else {}
        sources |= {f"{key}_count": "count"} if key in recipe.COUNT_ENCODED_KEYS else {}
    feature_sources[OUTLET] |= {
        name: name for name in (*outlet_aggs, _SALES_MEDIAN_COL)
    }
    feature_sources[CATEGORY]["category_mean_mrp"] = "outlet_mean_mrp"
    if for_later_batches:
        ranked_price = F.when(
            F.col(KEY_NAME).isin(*recipe.PRICE_RANKS.values()), F.col(PRICE)
        )
        aggs["sketch"] = rank_sketch(ranked_price, PRICE_SKETCH_POINTS)
        for name, group_col in recipe.PRICE_RANKS.items():
            feature_sources[group_col][f"{name}_sketch"] = "sketch"
    return aggs, feature_sources
