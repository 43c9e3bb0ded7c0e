"""Reference SQL for the output of the ``lookups`` streams after all input has been processed."""

from shelfcast.plans.corrections_sql import MERGED_TRAINING_ROWS
from shelfcast.plans.definitions_sql import ALL_ROWS, PAIR_KEYS, PRIOR

ITEM_BY_OUTLET_TYPE_LOOKUP = f"""
SELECT {PAIR_KEYS["item_identifier_x_outlet_type"]} AS cross_key,
       count(item_outlet_sales) AS n_sales,
       (coalesce(sum(item_outlet_sales), 0) + 20 * {PRIOR}) / (n_sales + 20) AS encoding
FROM ({ALL_ROWS})
WHERE is_train
GROUP BY cross_key
"""

CORRECTED_ITEM_LOOKUP = f"""
WITH merged AS ({MERGED_TRAINING_ROWS})
SELECT item_identifier,
       count(item_outlet_sales) AS n_sales,
       avg(item_outlet_sales) AS mean_sales,
       (coalesce(sum(item_outlet_sales), 0) + 20 * (SELECT avg(item_outlet_sales) FROM merged)) / (n_sales + 20)
           AS encoding
FROM merged
WHERE item_identifier IS NOT NULL
GROUP BY item_identifier
"""
