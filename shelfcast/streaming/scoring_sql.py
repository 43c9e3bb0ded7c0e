"""Reference SQL for the output of the encoding stream in ``scoring`` after all input has been processed."""

from shelfcast.plans.sales_history_sql import TARGET_ENCODINGS

ENCODED_SCORING_ROWS = (
    f"SELECT * EXCLUDE (is_train, fold) FROM ({TARGET_ENCODINGS}) WHERE NOT is_train"
)
