"""Reference SQL for the jobs in ``feature_groups``."""

from shelfcast.plans.definitions_sql import (
    ALL_ROWS,
    CATEGORISED_ROWS,
    log1p,
    over_partition,
)
from shelfcast.plans.repair_sql import IMPUTED_ROWS
from shelfcast.plans.sales_history_sql import SALES_STATISTICS

OUTLET_AGE_FLAGS = f"""
SELECT is_train, row_id,
       2013 - outlet_establishment_year AS outlet_age,
       CASE WHEN outlet_age < 10 THEN 1 ELSE 0 END AS is_new_outlet,
       CASE WHEN outlet_type = 'Grocery Store' THEN 1 ELSE 0 END AS is_grocery
FROM ({ALL_ROWS})
"""

PRICE_FEATURES = f"""
SELECT is_train, row_id,
       {log1p("item_mrp")} AS item_mrp_log,
       item_mrp / nullif(item_weight, 0) AS price_per_weight,
       CASE WHEN item_mrp > 0 AND item_mrp <= 300 THEN ceil(item_mrp / 50) - 1 END AS mrp_cluster
FROM ({IMPUTED_ROWS})
"""

OUTLET_VISIBILITY_RATIOS = f"""
SELECT is_train, row_id,
       {over_partition("outlet_identifier", "avg(item_visibility)")} AS outlet_mean_visibility,
       item_visibility / nullif(outlet_mean_visibility, 0) AS visibility_vs_outlet
FROM ({IMPUTED_ROWS})
"""

OUTLET_PRICE_STATS = f"""
SELECT is_train, row_id,
       {over_partition("outlet_identifier", "count(item_identifier)")} AS outlet_item_count,
       {over_partition("outlet_identifier", "avg(item_mrp)")} AS outlet_mean_mrp,
       {over_partition("outlet_identifier", "stddev_samp(item_mrp)")} AS outlet_mrp_std
FROM ({ALL_ROWS})
"""

CATEGORY_PRICE_RATIOS = f"""
SELECT is_train, row_id,
       {over_partition("item_category", "avg(item_mrp)")} AS category_mean_mrp,
       item_mrp / nullif(category_mean_mrp, 0) AS item_mrp_vs_category
FROM ({CATEGORISED_ROWS})
"""


def _price_percentile_expr(partition_key: str) -> str:
    min_rank = (
        f"rank() OVER (PARTITION BY {partition_key} ORDER BY item_mrp NULLS LAST)"
    )
    tie_count = f"count(*) OVER (PARTITION BY {partition_key}, item_mrp)"
    group_size = over_partition(partition_key, "count(item_mrp)")
    return f"CASE WHEN item_mrp IS NOT NULL THEN ({min_rank} + ({tie_count} - 1) / 2) / {group_size} END"


PRICE_PERCENTILES = f"""
SELECT is_train, row_id,
       {_price_percentile_expr("outlet_identifier")} AS mrp_outlet_percentile,
       {_price_percentile_expr("item_category")} AS mrp_category_percentile
FROM ({CATEGORISED_ROWS})
"""

ITEM_OUTLET_COUNTS = f"""
SELECT is_train, row_id, {over_partition("item_identifier", "count(DISTINCT outlet_identifier)")} AS item_outlet_spread
FROM ({ALL_ROWS})
"""

FREQUENCIES = f"""
SELECT is_train, row_id,
       {over_partition("item_type", "count(*)")} AS item_type_count,
       {over_partition("outlet_identifier", "count(*)")} AS outlet_identifier_count,
       {over_partition("item_category", "count(*)")} AS item_category_count,
       {over_partition("item_identifier", "count(*)")} AS item_identifier_count
FROM ({CATEGORISED_ROWS})
"""


def _label_code_expr(col: str) -> str:
    return f"CAST(dense_rank() OVER (ORDER BY coalesce({col}, 'nan')) - 1 AS INTEGER) AS {col}_code"


LABEL_CODES = f"""
SELECT is_train, row_id,
       {_label_code_expr("item_fat_content")}, {_label_code_expr("item_type")}, {_label_code_expr("outlet_identifier")}, {_label_code_expr("outlet_size")},
       {_label_code_expr("outlet_location_type")}, {_label_code_expr("outlet_type")}, {_label_code_expr("item_category")}
FROM ({IMPUTED_ROWS})
"""

INTERACTIONS = f"""
SELECT is_train, row_id,
       item_mrp * outlet_type_code AS mrp_x_outlettype,
       item_mrp * item_visibility AS mrp_x_visibility,
       outlet_age * item_visibility AS age_x_visibility,
       item_mrp * outlet_age AS mrp_x_outletage,
       item_weight * item_visibility AS weight_x_visibility,
       item_fat_content_code * item_mrp AS fat_x_mrp,
       CAST(outlet_type_code AS DOUBLE) * outlet_age AS outlettype_x_age,
       item_mrp * outlet_sales_mean AS mrp_x_outletmeansales
FROM ({IMPUTED_ROWS})
JOIN ({OUTLET_AGE_FLAGS}) USING (is_train, row_id)
JOIN ({LABEL_CODES}) USING (is_train, row_id)
JOIN ({SALES_STATISTICS}) USING (is_train, row_id)
"""
