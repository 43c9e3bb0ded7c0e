"""Reference SQL for the jobs in ``audit``."""

from shelfcast.plans.definitions_sql import ALL_ROWS, CATEGORISED_ROWS, SINGLE_KEYS
from shelfcast.plans.repair_sql import IMPUTED_ROWS

UNIONED_SPLITS = ALL_ROWS

DATASET_SHAPE = f"""
SELECT count(*) FILTER (is_train) AS n_train,
       count(*) FILTER (NOT is_train) AS n_score,
       count(item_outlet_sales) AS n_with_sales,
       avg(item_outlet_sales) AS mean_sales,
       count(DISTINCT item_identifier) AS n_items,
       count(DISTINCT outlet_identifier) AS n_outlets
FROM ({ALL_ROWS})
"""

MISSING_VALUE_PROFILE = f"""
WITH raw AS (
    SELECT is_train, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (is_train, row_id, item_outlet_sales)))
    FROM (SELECT * REPLACE (nullif(item_visibility, 0) AS item_visibility) FROM ({ALL_ROWS}))
    GROUP BY is_train
), repaired AS (
    SELECT is_train, count(COLUMNS(* EXCLUDE (is_train))) FROM ({IMPUTED_ROWS}) GROUP BY is_train
)
SELECT is_train, column_name, n_rows, n_rows - n_raw AS n_missing_before, n_rows - n_repaired AS n_missing_after
FROM (UNPIVOT raw ON COLUMNS(* EXCLUDE (is_train, n_rows)) INTO NAME column_name VALUE n_raw)
JOIN (UNPIVOT repaired ON COLUMNS(* EXCLUDE (is_train)) INTO NAME column_name VALUE n_repaired)
USING (is_train, column_name)
"""

RULE_VIOLATIONS = f"""
WITH checks AS (
    SELECT is_train, row_id,
           item_identifier IS NULL AS no_item,
           outlet_identifier IS NULL AS no_outlet,
           item_mrp IS NULL OR item_mrp <= 0 OR item_mrp > 300 AS bad_price,
           item_weight = 0 AS zero_weight,
           coalesce(item_fat_content, '') NOT IN ('Low Fat', 'low fat', 'LF', 'Regular', 'reg') AS unknown_fat_content,
           is_train AND coalesce(item_outlet_sales, -1) <= -1 AS bad_label
    FROM ({ALL_ROWS})
)
SELECT is_train, row_id, rule_name
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (is_train, row_id)) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
"""

DUPLICATE_PAIRS = f"""
SELECT item_identifier, outlet_identifier,
       count(*) FILTER (is_train) AS n_train,
       count(*) FILTER (NOT is_train) AS n_score,
       min(item_outlet_sales) AS min_sales,
       max(item_outlet_sales) AS max_sales
FROM ({ALL_ROWS})
WHERE item_identifier IS NOT NULL AND outlet_identifier IS NOT NULL
GROUP BY item_identifier, outlet_identifier
HAVING count(*) > 1
"""

UNSEEN_KEYS = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_name,
           count(DISTINCT {key}) FILTER (is_known) AS n_known_values,
           count(DISTINCT {key}) FILTER (NOT is_train AND NOT is_known) AS n_unseen_values,
           count({key}) FILTER (NOT is_train AND NOT is_known) AS n_unseen_rows,
           count(*) FILTER (NOT is_train AND {key} IS NULL) AS n_null_rows,
           count({key}) FILTER (NOT is_train AND is_known) AS n_known_rows
    FROM (SELECT *, count(item_outlet_sales) OVER (PARTITION BY {key}) > 0 AS is_known FROM ({CATEGORISED_ROWS}))
    """ for key in SINGLE_KEYS)
