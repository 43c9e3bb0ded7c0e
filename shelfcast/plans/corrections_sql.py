"""Reference SQL for the job in ``corrections``."""

from shelfcast.plans.definitions_sql import NAN_TO_NULL_COLUMNS

MERGED_TRAINING_ROWS = f"""
SELECT * EXCLUDE (reported_at) REPLACE ({NAN_TO_NULL_COLUMNS})
FROM (SELECT * FROM train_rows UNION ALL BY NAME SELECT * FROM train_updates)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
"""
