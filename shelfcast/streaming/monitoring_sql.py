"""Reference SQL for the output of the ``monitoring`` stream after all input has been processed."""

from shelfcast.plans.definitions_sql import nan_to_null

FIT_ERRORS = f"""
SELECT model_name, random_state, fold, count(*) AS n_rows,
       sqrt(avg((prediction - ln(1 + item_outlet_sales)) ** 2)) AS rmse
FROM (SELECT DISTINCT * FROM fold_predictions WHERE NOT isnan(prediction)) JOIN blend_rows USING (row_id)
WHERE is_train AND {nan_to_null("item_outlet_sales")} > -1
GROUP BY ALL
"""
