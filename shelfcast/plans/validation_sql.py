"""Reference SQL for the jobs in ``validation``."""

from shelfcast.plans.definitions_sql import ALL_ROWS, fold, log1p

FOLDS = f"""
SELECT row_id, {fold(42)} AS fold_42, {fold(123)} AS fold_123, {fold(999)} AS fold_999, {fold(42, 3)} AS tuning_fold
FROM train_rows
"""

_PRICE_REGRESSION_FOLD_PREDICTIONS = f"""
WITH points AS (
    SELECT is_train, row_id, seed, {fold("seed")} AS own_fold,
           {log1p("item_mrp")} AS x, {log1p("item_outlet_sales")} AS label
    FROM (SELECT *, unnest([42, 123, 999]) AS seed FROM ({ALL_ROWS}))
), lines AS (
    SELECT seed, CAST(held_out AS INTEGER) AS fold, regr_intercept(label, x) AS intercept, regr_slope(label, x) AS slope
    FROM points JOIN range(5) folds(held_out) ON own_fold <> held_out
    GROUP BY ALL
)
SELECT *, intercept + slope * x AS prediction
FROM points JOIN lines USING (seed)
WHERE own_fold = fold OR NOT is_train
"""

PRICE_REGRESSION_PREDICTIONS = f"""
SELECT is_train, row_id, label, avg(prediction) AS prediction FROM ({_PRICE_REGRESSION_FOLD_PREDICTIONS}) GROUP BY ALL
"""

PRICE_REGRESSION_FITS = f"""
SELECT seed, fold, intercept, slope,
       count(*) FILTER (is_train) AS n_held_out,
       count(*) FILTER (NOT is_train) AS n_scored,
       sqrt(avg((prediction - label) ** 2)) AS rmse
FROM ({_PRICE_REGRESSION_FOLD_PREDICTIONS})
GROUP BY ALL
"""

RIDGE_PENALTY_TRIALS = f"""
WITH points AS (
    SELECT {fold(42, 3)} AS fold, ln(1 + item_mrp) AS a,
           CASE WHEN outlet_type = 'Grocery Store' THEN 1 ELSE 0 END AS b, ln(1 + item_outlet_sales) AS y
    FROM ({ALL_ROWS})
    WHERE item_mrp > -1 AND item_outlet_sales > -1
), moments AS (
    SELECT held_out, avg(a) AS mean_a, avg(b) AS mean_b, avg(y) AS mean_y, var_pop(a) AS aa, var_pop(b) AS bb,
           covar_pop(a, b) AS ab, covar_pop(a, y) AS ya, covar_pop(b, y) AS yb
    FROM points JOIN range(3) folds(held_out) ON fold <> held_out
    GROUP BY held_out
), fits AS (
    SELECT *, 10 ** (1 - 4 * trial / 49) AS penalty,
           (aa + penalty) * (bb + penalty) - ab * ab AS determinant,
           (ya * (bb + penalty) - yb * ab) / determinant AS slope_a,
           (yb * (aa + penalty) - ya * ab) / determinant AS slope_b
    FROM (SELECT *, CAST(unnest(range(50)) AS INTEGER) AS trial FROM moments)
), errors AS (
    SELECT trial, penalty, sqrt(avg((mean_y + slope_a * (a - mean_a) + slope_b * (b - mean_b) - y) ** 2)) AS rmse
    FROM points JOIN fits ON fold = held_out
    GROUP BY trial, penalty, fold
)
SELECT trial, penalty, avg(rmse) AS score, row_number() OVER (ORDER BY avg(rmse), trial) = 1 AS is_best
FROM errors
GROUP BY trial, penalty
"""
