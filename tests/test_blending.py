"""Test blend weights, the ridge stacker and final predictions against a NumPy reference fitted on the full dataset."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from shelfcast.operators import metrics
from shelfcast.plans import blending
from shelfcast.plans.blending_sql import STACKED_PREDICTIONS
from shelfcast.sources.literal import create_literal_df
from shelfcast.sources.store import Store
from tests.support import run_sql

MODELS = list(blending.MODELS)


def numpy_rmse(predicted, label):
    return math.sqrt(np.mean((predicted - label) ** 2))


def brute_force_simplex_weights(x, y):
    """Fit non-negative least-squares weights that sum to one, using pairwise coordinate descent."""
    weights = np.full(x.shape[1], 1 / x.shape[1])
    for _ in range(500):
        for i in range(len(weights)):
            for j in range(i):
                direction = x[:, i] - x[:, j]
                unconstrained_step = (
                    direction @ (y - x @ weights) / (direction @ direction)
                )
                step = np.clip(unconstrained_step, -weights[i], weights[j])
                weights[[i, j]] += step, -step
    return weights


class ReferenceEnsemble:
    """In-memory reference implementation of the second-level ensemble over the full dataset."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        base_predictions = (
            run_sql(STACKED_PREDICTIONS, data_dir)
            .to_pandas()
            .sort_values("row_id", ignore_index=True)
        )
        complete_rows = base_predictions.dropna(subset=["label", *MODELS])
        self.x = complete_rows[MODELS].to_numpy()
        self.y = complete_rows.label.to_numpy()
        self.scoring = base_predictions[~base_predictions.is_train]
        design_matrix = np.column_stack([np.ones(len(self.x)), self.x])
        self.terms = np.linalg.solve(
            design_matrix.T @ design_matrix + np.diag([0, 5, 5, 5, 5, 5]),
            design_matrix.T @ self.y,
        )
        self.weights = brute_force_simplex_weights(self.x, self.y)
        self.cap = 1.05 * math.expm1(base_predictions.label.quantile(0.999))
        self.unclipped = np.expm1(self.final(self.scoring[MODELS].to_numpy()))

    def ridge(self, x):
        return self.terms[0] + x @ self.terms[1:]

    def final(self, x):
        return 0.6 * self.ridge(x) + 0.4 * x @ self.weights


@pytest.fixture(scope="module", params=["larger_sample_dir", "awkward_dir"])
def expected(request):
    return ReferenceEnsemble(request.getfixturevalue(request.param))


def test_blend_weights_minimize_rmse(spark, expected):
    actual = blending.fit_blend_weights(spark, expected.data_dir).toPandas()
    min_rmse = numpy_rmse(expected.x @ expected.weights, expected.y)
    assert actual.model_name.tolist() == MODELS and set(actual.n_rows) == {
        len(expected.y)
    }
    assert (actual.weight >= 0).all() and actual.weight.sum() == pytest.approx(1)
    np.testing.assert_allclose(
        [numpy_rmse(expected.x @ actual.weight, expected.y), *actual.blend_rmse],
        min_rmse,
        rtol=1e-9,
    )
    np.testing.assert_allclose(
        actual.model_rmse,
        [numpy_rmse(column, expected.y) for column in expected.x.T],
        rtol=1e-9,
    )


def test_ridge_stacker_solves_regularized_normal_equations(spark, expected):
    actual = blending.ridge_stack(spark, expected.data_dir).toPandas()
    assert actual.term.tolist() == ["intercept", *MODELS] and set(actual.n_rows) == {
        len(expected.y)
    }
    np.testing.assert_allclose(actual.coefficient, expected.terms, atol=1e-9)
    np.testing.assert_allclose(
        actual.in_sample_rmse,
        numpy_rmse(expected.ridge(expected.x), expected.y),
        rtol=1e-9,
    )


def test_scorecard_matches_reference(spark, expected):
    x = expected.x
    fitted = {
        "weighted": x @ expected.weights,
        "ridge": expected.ridge(x),
        "final": expected.final(x),
    }
    predictions = {**dict(zip(MODELS, x.T)), "equal": x.mean(axis=1), **fitted}
    assert blending.ensemble_scorecard(spark, expected.data_dir).collect() == [
        (name, len(x), pytest.approx(numpy_rmse(predicted, expected.y)), name in fitted)
        for name, predicted in predictions.items()
    ]


def test_prediction_summary_matches_reference(spark, expected):
    raw = expected.unclipped
    clipped = expected.unclipped.clip(0, expected.cap)
    counts = len(raw), np.isnan(raw).sum(), (raw < 0).sum(), (raw > expected.cap).sum()
    expected_stats = (
        *counts,
        expected.cap,
        np.nanmin(clipped),
        np.nanmax(clipped),
        np.nanmean(clipped),
    )
    assert blending.prediction_summary(spark, expected.data_dir).collect() == [
        pytest.approx(expected_stats)
    ]


def test_publishing_twice_leaves_one_current_export(spark, expected, tmp_path):
    blending.blend_and_publish(spark, expected.data_dir, str(tmp_path))
    actual = (
        blending.blend_and_publish(spark, expected.data_dir, str(tmp_path))
        .toPandas()
        .sort_values("row_id")
    )
    x = expected.scoring[MODELS].to_numpy()
    expected_sales = expected.unclipped.clip(0, expected.cap)
    assert actual.item_identifier.tolist() == expected.scoring.item_identifier.tolist()
    np.testing.assert_allclose(actual.ridge_log, expected.ridge(x), atol=1e-8)
    np.testing.assert_allclose(
        actual.weighted_log, (x * expected.weights).sum(axis=1), atol=1e-8
    )
    np.testing.assert_allclose(actual.predicted_sales, expected_sales, atol=1e-8)

    report = (Store(spark, str(tmp_path)) / "report").current().notes
    assert list(report["blend_weights"].values()) == pytest.approx(
        expected.weights, abs=1e-8
    )
    assert report["predictions"]["max_sales"] == pytest.approx(
        np.nanmax(expected_sales)
    )
    exported = pd.concat(
        map(pd.read_csv, sorted(Path(report["delivery"]).glob("*.csv")))
    )
    assert list(exported) == [
        "Item_Identifier",
        "Outlet_Identifier",
        "Item_Outlet_Sales",
    ]
    np.testing.assert_allclose(exported.Item_Outlet_Sales, expected_sales, atol=1e-8)


def test_pooled_rmse_differs_from_mean_fold_rmse(spark):
    rows = [
        (row_id, 0.0, "m", 1, row_id // 2, prediction)
        for row_id, prediction in enumerate([1.0, 1.0, 3.0, 3.0])
    ]
    predictions_df = create_literal_df(
        spark,
        rows,
        "row_id int, label double, model_name string, random_state int, fold int, prediction double",
    )
    assert [
        row.rmse
        for row in metrics.cv_report(
            predictions_df, predictions_df, ["row_id"]
        ).collect()
    ] == [math.sqrt(5)] * 2
    assert metrics.fold_scores(predictions_df).first().score == 2


def test_mark_best_breaks_ties_by_earliest_trial(spark):
    trials_df = create_literal_df(
        spark,
        [(0, None), (3, 0.3), (2, 0.1 + 0.2), (1, 0.4)],
        "trial int, score double",
    )
    assert [
        row.trial for row in metrics.mark_best(trials_df).where("is_best").collect()
    ] == [2]
