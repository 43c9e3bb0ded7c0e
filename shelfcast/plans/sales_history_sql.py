"""SQL equivalents of the jobs in ``sales_history``."""

from shelfcast.plans.definitions_sql import (
    ALL_ROWS,
    ROWS_WITH_FOLD,
    PAIR_KEYS,
    PRIOR,
    SINGLE_KEYS,
    log1p,
)

_ALL_KEYS = {key: key for key in SINGLE_KEYS} | PAIR_KEYS

OUTLET_SALES_PROFILE = f"""
SELECT outlet_identifier,
       count(item_outlet_sales) AS n_sales,
       avg(item_outlet_sales) AS outlet_sales_mean,
       stddev_samp(item_outlet_sales) AS outlet_sales_std,
       median(item_outlet_sales) AS outlet_sales_median
FROM ({ALL_ROWS})
WHERE is_train AND outlet_identifier IS NOT NULL
GROUP BY outlet_identifier
"""

ITEM_SALES_MOMENTS = f"""
SELECT item_identifier,
       count(item_outlet_sales) AS n_sales,
       avg(item_outlet_sales) AS item_sales_mean,
       stddev_samp(item_outlet_sales) AS item_sales_std
FROM ({ALL_ROWS})
WHERE is_train AND item_identifier IS NOT NULL
GROUP BY item_identifier
"""

SALES_STATISTICS = f"""
SELECT is_train, row_id,
       coalesce(outlet_sales_mean, fallback) AS outlet_sales_mean,
       coalesce(outlet_sales_std, fallback) AS outlet_sales_std,
       coalesce(outlet_sales_median, fallback) AS outlet_sales_median,
       coalesce(item_sales_mean, fallback) AS item_sales_mean,
       coalesce(item_sales_std, fallback) AS item_sales_std
FROM (SELECT *, CASE WHEN NOT is_train THEN {PRIOR} END AS fallback FROM ({ALL_ROWS}))
LEFT JOIN ({OUTLET_SALES_PROFILE}) USING (outlet_identifier)
LEFT JOIN ({ITEM_SALES_MOMENTS}) USING (item_identifier)
"""

HELD_OUT_SALES_STATISTICS = f"""
WITH train AS (SELECT * FROM ({ROWS_WITH_FOLD}) WHERE is_train),
others AS (
    SELECT held_out AS fold, outlet_identifier, item_identifier, item_outlet_sales AS sales
    FROM train JOIN range(5) folds(held_out) ON train.fold <> held_out
), outlets AS (
    SELECT fold, outlet_identifier,
           avg(sales) AS outlet_sales_mean, stddev_samp(sales) AS outlet_sales_std, median(sales) AS outlet_sales_median
    FROM others GROUP BY ALL
), items AS (
    SELECT fold, item_identifier, avg(sales) AS item_sales_mean, stddev_samp(sales) AS item_sales_std
    FROM others GROUP BY ALL
)
SELECT row_id, train.fold, outlet_sales_mean, outlet_sales_std, outlet_sales_median, item_sales_mean, item_sales_std
FROM train LEFT JOIN outlets USING (fold, outlet_identifier) LEFT JOIN items USING (fold, item_identifier)
"""

SMOOTHED_TARGET_TABLE = f"""
SELECT key_name, key_value,
       count(item_outlet_sales) AS n_sales,
       avg(item_outlet_sales) AS mean_sales,
       (coalesce(sum(item_outlet_sales), 0) + 20 * {PRIOR}) / (count(item_outlet_sales) + 20) AS encoding
FROM (UNPIVOT ({ROWS_WITH_FOLD}) ON {", ".join(SINGLE_KEYS)} INTO NAME key_name VALUE key_value)
WHERE is_train
GROUP BY key_name, key_value
"""


def _out_of_fold_agg(agg_func: str, key: str) -> str:
    """Build SQL for the out-of-fold sum or count of a key's sales. Scoring rows have no fold and no sales."""
    key_total, fold_total = (
        f"coalesce({agg_func}(item_outlet_sales) OVER (PARTITION BY {partition_by}), 0)"
        for partition_by in (key, f"{key}, fold")
    )
    return f"CASE WHEN ({key}) IS NULL THEN 0 ELSE {key_total} - {fold_total} END"


def _target_encoding_expr(key: str) -> str:
    return f"({_out_of_fold_agg('sum', key)} + 20 * {PRIOR}) / ({_out_of_fold_agg('count', key)} + 20)"


TARGET_ENCODINGS = f"""
SELECT is_train, row_id, fold, {", ".join(f"{_target_encoding_expr(key)} AS {key}_te" for key in SINGLE_KEYS)}
FROM ({ROWS_WITH_FOLD})
"""

CROSS_TARGET_ENCODINGS = f"""
SELECT is_train, row_id, {", ".join(f"{_target_encoding_expr(key)} AS {name}_te" for name, key in PAIR_KEYS.items())}
FROM ({ROWS_WITH_FOLD})
"""

ENCODING_STRENGTHS = " UNION ALL ".join(f"""
    SELECT '{name}_te' AS feature_name,
           count(*) AS n_rows,
           count(*) FILTER (n_history = 0) AS n_fallback,
           sqrt(avg((encoding - item_outlet_sales) ** 2)) AS rmse,
           sqrt(avg(({PRIOR} - item_outlet_sales) ** 2)) AS prior_rmse
    FROM (
        SELECT item_outlet_sales, {_target_encoding_expr(key)} AS encoding, {_out_of_fold_agg("count", key)} AS n_history
        FROM ({ROWS_WITH_FOLD})
        WHERE item_outlet_sales IS NOT NULL
    )
    """ for name, key in _ALL_KEYS.items())

QUANTILE_CAP = f"""
SELECT count(label) AS n_labels, quantile_cont(label, 0.999) AS log_quantile, 1.05 * (exp(log_quantile) - 1) AS cap
FROM (SELECT {log1p("item_outlet_sales")} AS label FROM ({ALL_ROWS}))
"""
