"""Reference SQL for the jobs in ``blending`` that do not fit a model."""

from shelfcast.plans.definitions_sql import nan_to_null, log1p

_MODELS = ["boost_a", "boost_b", "boost_c", "forest", "neural"]

_DEDUPLICATED_PREDICTIONS = (
    "SELECT DISTINCT * FROM fold_predictions WHERE NOT isnan(prediction)"
)

_BLEND_ROWS = f"""
SELECT row_id, is_train, item_identifier, outlet_identifier,
       CASE WHEN is_train THEN {log1p(nan_to_null("item_outlet_sales"))} END AS label
FROM blend_rows
"""

_PREDICTIONS_BY_SEED = f"""
SELECT row_id, model_name, random_state, count(*) AS n_folds, avg(prediction) AS prediction
FROM ({_DEDUPLICATED_PREDICTIONS})
GROUP BY ALL
"""

FOLD_AVERAGES = f"SELECT * FROM ({_PREDICTIONS_BY_SEED}) WHERE row_id IN (SELECT row_id FROM blend_rows WHERE NOT is_train)"

SEED_AVERAGES = f"""
SELECT row_id, model_name, avg(prediction) AS prediction
FROM ({_PREDICTIONS_BY_SEED})
WHERE row_id IN (SELECT row_id FROM blend_rows)
GROUP BY ALL
"""

STACKED_PREDICTIONS = f"""
SELECT r.*, {", ".join(f"max(prediction) FILTER (model_name = '{model}') AS {model}" for model in _MODELS)}
FROM ({_BLEND_ROWS}) r LEFT JOIN ({SEED_AVERAGES}) USING (row_id)
GROUP BY ALL
"""

COVERAGE_GAPS = f"""
WITH found AS (
    SELECT * FROM ({_PREDICTIONS_BY_SEED}) WHERE model_name IN {_MODELS} AND random_state IN (42, 123, 999)
), expected AS (
    SELECT *, unnest([42, 123, 999]) AS random_state
    FROM (SELECT row_id, CASE WHEN is_train THEN 1 ELSE 5 END AS n, unnest({_MODELS}) AS model_name FROM blend_rows)
)
SELECT row_id, model_name, random_state, CAST(coalesce(n, 0) AS BIGINT) AS n_expected, coalesce(n_folds, 0) AS n_found
FROM expected FULL JOIN found USING (row_id, model_name, random_state)
WHERE n_expected <> n_found
"""

POOLED_ERRORS = f"""
SELECT model_name, scope, count(*) AS n_rows, sqrt(avg((prediction - label) ** 2)) AS rmse
FROM (
    SELECT *, CAST(random_state AS VARCHAR) AS scope FROM ({_PREDICTIONS_BY_SEED})
    UNION ALL BY NAME
    SELECT *, 'averaged' AS scope FROM ({SEED_AVERAGES})
) JOIN ({_BLEND_ROWS}) USING (row_id)
WHERE label IS NOT NULL
GROUP BY ALL
"""

_FOLD_ERRORS = f"""
SELECT model_name, random_state, fold, count(*) AS n_rows, sqrt(avg((prediction - label) ** 2)) AS rmse
FROM ({_DEDUPLICATED_PREDICTIONS}) JOIN ({_BLEND_ROWS}) USING (row_id)
WHERE label IS NOT NULL
GROUP BY ALL
"""

RUN_SCORES = f"""
SELECT model_name, random_state, count(*) AS n_folds, avg(rmse) AS score, max(rmse) AS worst_rmse,
       row_number() OVER (ORDER BY avg(rmse), model_name, random_state) = 1 AS is_best
FROM ({_FOLD_ERRORS})
GROUP BY model_name, random_state
"""

OUTLET_ERRORS = f"""
SELECT outlet_identifier, model_name, count(*) AS n_rows,
       sqrt(avg((prediction - label) ** 2)) AS rmse, avg(prediction - label) AS bias
FROM ({SEED_AVERAGES}) JOIN ({_BLEND_ROWS}) USING (row_id)
WHERE label IS NOT NULL AND outlet_identifier IS NOT NULL
GROUP BY ALL
"""

ERROR_MATRIX = (
    f"WITH complete AS (SELECT * FROM ({STACKED_PREDICTIONS}) WHERE label + {' + '.join(_MODELS)} IS NOT NULL)"
    + (" UNION ALL ".join(f"""
        SELECT '{first}' AS first_model, '{second}' AS second_model, count(*) AS n_rows,
               avg(({first} - label) * ({second} - label)) AS mean_product,
               {nan_to_null(f"corr({first} - label, {second} - label)")} AS correlation
        FROM complete
        """ for first in _MODELS for second in _MODELS))
)

WEIGHTED_BLEND = f"""
SELECT row_id, is_train,
       (4 * boost_a + boost_b + 2 * boost_c + 2 * forest + neural) / 10 AS prediction,
       (prediction - label) ** 2 AS squared_error
FROM ({STACKED_PREDICTIONS})
"""

SUBMISSION_RECORDS = f"""
SELECT row_number() OVER (ORDER BY row_id) AS position,
       nullif(item_identifier, '') AS item_identifier,
       nullif(outlet_identifier, '') AS outlet_identifier,
       exp(boost_a) - 1 AS item_outlet_sales
FROM ({STACKED_PREDICTIONS})
WHERE NOT is_train
"""
