"""SQL equivalents of the jobs in ``features``."""

from shelfcast.plans import feature_groups_sql, repair_sql, sales_history_sql
from shelfcast.plans.definitions_sql import log1p
from shelfcast.plans.recipe import FEATURE_NAMES

_FEATURE_GROUP_QUERIES = (
    f"SELECT * EXCLUDE (item_visibility) FROM ({repair_sql.IMPUTED_VISIBILITIES})",
    feature_groups_sql.LABEL_CODES,
    feature_groups_sql.OUTLET_AGE_FLAGS,
    feature_groups_sql.OUTLET_VISIBILITY_RATIOS,
    feature_groups_sql.PRICE_FEATURES,
    feature_groups_sql.PRICE_PERCENTILES,
    feature_groups_sql.OUTLET_PRICE_STATS,
    feature_groups_sql.CATEGORY_PRICE_RATIOS,
    feature_groups_sql.ITEM_OUTLET_COUNTS,
    feature_groups_sql.FREQUENCIES,
    sales_history_sql.SALES_STATISTICS,
    sales_history_sql.TARGET_ENCODINGS,
    sales_history_sql.CROSS_TARGET_ENCODINGS,
    feature_groups_sql.INTERACTIONS,
)

FEATURE_TABLE = f"""
SELECT is_train, row_id, item_identifier, outlet_identifier, {log1p("item_outlet_sales")} AS label,
       {", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in FEATURE_NAMES)}
FROM ({repair_sql.IMPUTED_ROWS})
{" ".join(f"JOIN ({query}) USING (is_train, row_id)" for query in _FEATURE_GROUP_QUERIES)}
"""

SCALED_FEATURE_MATRIX = repair_sql.standardise_sql(
    f"SELECT * EXCLUDE (item_identifier, outlet_identifier) FROM ({FEATURE_TABLE})",
    FEATURE_NAMES,
)
