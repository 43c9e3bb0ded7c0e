"""Tests for the learners, cross-validation and hyperparameter search on small synthetic regression datasets."""

import math
import subprocess
import sys
import weakref
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext, cloudpickle
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from shelfcast.learners import neural, neural_tasks, perceptron, splits
from shelfcast.learners.linear import LeastSquares
from shelfcast.learners.neural import NeuralRegressor
from shelfcast.learners.splits import RepeatedKFold
from shelfcast.learners.trees import BoostedTrees, RandomizedForest, best_round
from shelfcast.operators.metrics import rmse
from shelfcast.operators.predictions import stack_predictions
from shelfcast.operators.rows import select_features
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import replace_nan_with_null
from tests.support import get_executed_plan

FOLDS = RepeatedKFold(seeds=(1, 2), n_folds=3)
NOISE = 0.2


def make_regression_data(spark, n_rows):
    """Generate nonlinear regression data with 20% scoring rows and some missing labels and features."""
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, n_rows))
    label = 5 + a + np.abs(b) + rng.normal(0, NOISE, n_rows)
    is_train = np.arange(n_rows) % 5 > 0
    label[~is_train], label[1::50], a[2::55], a[::60] = np.nan, np.nan, np.nan, np.nan
    pdf = pd.DataFrame(
        {"is_train": is_train, "row_id": range(n_rows), "label": label, "a": a, "b": b}
    )
    return materialize(
        select_features(
            replace_nan_with_null(spark.createDataFrame(pdf)).repartition(2), ["a", "b"]
        )
    )


@pytest.fixture(scope="module")
def rows(spark):
    return make_regression_data(spark, 3000)


@pytest.fixture(scope="module")
def fitting_and_held_out(rows):
    folds_df = FOLDS.assign(rows)
    split = FOLDS.splits[0]
    return split.fitting_rows(folds_df), split.validation_rows(folds_df)


def held_out_rmse(model, validation_df):
    return rmse(model.transform(validation_df)).first().rmse


@dataclass(frozen=True)
class FitRecordingLeastSquares(LeastSquares):
    seeds_fitted: list = field(default_factory=list)

    def fit(self, train_df, validation_df, seed):
        self.seeds_fitted.append(seed)
        return super().fit(train_df, validation_df, seed)


@pytest.mark.parametrize(
    ("errors", "patience", "best"),
    [
        ([5, 4, 4.1, 4.2, 3], 2, 2),
        ([5, 4, 4.1, 4.2, 3], 3, 5),
        ([5, 4, 4, 4], 5, 2),
        ([1, 2, 0], 1, 1),
        ([7], 1, 1),
    ],
)
def test_best_round_requires_strict_improvement_within_patience(errors, patience, best):
    assert best_round(errors, patience) == best


def test_boosting_stops_early_and_keeps_best_model(fitting_and_held_out):
    learner = BoostedTrees(
        learning_rate=1.0, max_depth=5, max_rounds=5000, patience=3, block_rounds=7
    )
    run = learner.fit_early_stopped(*fitting_and_held_out, seed=1)
    assert len(run.valid_rmse) == run.best_round + 3
    assert held_out_rmse(run.best_model, fitting_and_held_out[1]) == pytest.approx(
        min(run.valid_rmse)
    )
    assert min(run.valid_rmse) < 2 * NOISE


def test_boosting_continues_while_validation_error_decreases(fitting_and_held_out):
    stumps = BoostedTrees(learning_rate=0.9, max_depth=1, max_rounds=12, patience=2)
    run = stumps.fit_early_stopped(*fitting_and_held_out, seed=1)
    assert len(run.valid_rmse) == 12 and run.best_round > 10


def test_blockwise_boosting_fits_no_duplicate_or_extra_trees(
    fitting_and_held_out, monkeypatch
):
    tree_counts = []

    def with_tree_counting(fit):
        def fit_and_count(regressor, rows):
            model = fit(regressor, rows)
            tree_counts.append(model.getNumTrees)
            return model

        return fit_and_count

    for regressor in (GBTRegressor, RandomForestRegressor):
        monkeypatch.setattr(regressor, "fit", with_tree_counting(regressor.fit))
    learner = BoostedTrees(
        learning_rate=0.8, max_depth=3, row_fraction=0.9, patience=1, block_rounds=2
    )
    run = learner.fit_early_stopped(*fitting_and_held_out, seed=1)
    assert (
        3 + 2 * learner.block_rounds
        < sum(tree_counts)
        == len(run.valid_rmse)
        == run.best_round + 1
    )
    assert held_out_rmse(run.best_model, fitting_and_held_out[1]) == pytest.approx(
        min(run.valid_rmse)
    )


def test_blockwise_boosting_matches_single_fit_validation_curve(fitting_and_held_out):
    single_block = BoostedTrees(
        learning_rate=0.3, max_depth=2, max_rounds=7, patience=1, block_rounds=7
    )
    runs = [
        learner.fit_early_stopped(*fitting_and_held_out, 1)
        for learner in (single_block, replace(single_block, block_rounds=2))
    ]
    np.testing.assert_allclose(runs[0].valid_rmse, runs[1].valid_rmse)


def test_forest_outperforms_linear_model_on_nonlinear_data(fitting_and_held_out):
    train_df, validation_df = fitting_and_held_out
    forest = RandomizedForest(n_trees=5).fit(train_df, validation_df, seed=1)
    linear_model = LeastSquares(2).fit(train_df, validation_df, seed=1)
    assert (
        held_out_rmse(forest, validation_df)
        < 2 * NOISE
        < held_out_rmse(linear_model, validation_df)
    )


def test_forest_weights_trees_equally_regardless_of_subforest_size(
    fitting_and_held_out,
):
    train_df, validation_df = fitting_and_held_out
    forest = RandomizedForest(
        n_trees=3, feature_fraction=0.5, max_depth=3, trees_per_grove=2
    ).fit(train_df, validation_df, 1)
    scored_rows = forest.transform(validation_df).take(40)
    trees = [tree for subforest in forest.groves() for tree in subforest.fitted.trees]
    tree_predictions = [
        tuple(tree.predict(Vectors.dense(row.features)) for row in scored_rows)
        for tree in trees
    ]
    assert len(set(tree_predictions)) == 3
    np.testing.assert_allclose(
        [row.prediction for row in scored_rows], np.mean(tree_predictions, axis=0)
    )


def test_fits_run_sequentially_when_data_saturates_cluster(rows, monkeypatch):
    assert splits.choose_fit_parallelism(rows) == splits.MAX_CONCURRENT_FITS
    monkeypatch.setattr(splits, "CACHED_ROWS_PER_CORE", 1)
    assert splits.choose_fit_parallelism(rows) == 1


@pytest.mark.parametrize("n_rows", [300, 40_000])
def test_forest_max_depth_is_independent_of_row_count(spark, n_rows):
    train_df = make_regression_data(spark, n_rows).dropna()
    subforest = next(
        RandomizedForest(trees_per_grove=1).fit(train_df, train_df, seed=1).groves()
    ).fitted
    assert subforest.getMaxDepth() == 30 and (
        subforest.trees[0].depth > 12 or n_rows < 1000
    )


def test_forest_holds_at_most_two_subforests_in_memory(fitting_and_held_out):
    forest = RandomizedForest(n_trees=4, max_depth=2, trees_per_grove=1).fit(
        *fitting_and_held_out, seed=1
    )
    subforest_refs = []

    def track_subforests():
        for subforest in forest.groves():
            assert not any(ref() for ref in subforest_refs[:-1])
            subforest_refs.append(weakref.ref(subforest))
            yield subforest

    plan = get_executed_plan(
        replace(forest, groves=track_subforests).transform(fitting_and_held_out[1])
    )
    assert (
        len(subforest_refs) == 4
        and "_tree_sum" in plan.partition("Scan ExistingRDD")[2]
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = (3, 5, 4, 1)
    l2 = 0.3
    x, y = rng.normal(size=(8, 3)), rng.normal(size=8)
    weights = perceptron.init_weights(layer_sizes, seed=1).astype(float)

    def loss(params):
        penalty = sum(
            (matrix**2).sum()
            for matrix, _ in perceptron.iter_layers(params, layer_sizes)
        )
        return (
            ((perceptron.predict(params, layer_sizes, x) - y) ** 2).sum() + l2 * penalty
        ) / (2 * len(y))

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    np.testing.assert_allclose(
        perceptron.compute_gradient(weights, layer_sizes, x, y, l2),
        numerical_gradient,
        atol=1e-7,
    )


def test_sharded_network_converges_independently_of_merge_fan_in(
    fitting_and_held_out, rows, monkeypatch
):
    train_df, validation_df = fitting_and_held_out
    network = NeuralRegressor(
        hidden=(16, 8),
        learning_rate=0.02,
        max_epochs=6,
        batch_rows=10,
        rows_per_shard=300,
    )
    model = network.fit(train_df, validation_df, seed=1)
    assert held_out_rmse(model, validation_df) < 1.5 * NOISE
    assert (
        model.transform(rows)
        .where(F.isnull("prediction") != F.isnull("features"))
        .count()
        == 0
    )

    monkeypatch.setattr(neural, "MERGE_FAN_IN", 3)
    np.testing.assert_allclose(
        network.fit(train_df, validation_df, seed=1).weights, model.weights, atol=1e-4
    )


def test_network_weights_are_unchanged_when_cache_is_cleared_every_epoch(
    fitting_and_held_out, monkeypatch
):
    network = NeuralRegressor(hidden=(8,), max_epochs=2, rows_per_shard=600)
    original_aggregate = neural._add_up
    baseline_model = network.fit(*fitting_and_held_out, seed=1)

    def clear_cache_and_aggregate(partials_df, count):
        partials_df.sparkSession.catalog.clearCache()
        return original_aggregate(partials_df, count)

    monkeypatch.setattr(neural, "_add_up", clear_cache_and_aggregate)
    np.testing.assert_array_equal(
        network.fit(*fitting_and_held_out, seed=1).weights, baseline_model.weights
    )


def test_network_weights_are_independent_of_core_and_partition_count(
    fitting_and_held_out, monkeypatch
):
    network, (train_df, validation_df) = (
        NeuralRegressor(hidden=(8,), max_epochs=2, rows_per_shard=600),
        fitting_and_held_out,
    )
    weights = []
    for n_cores in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        weights.append(
            network.fit(train_df.repartition(n_cores), validation_df, seed=1).weights
        )
    np.testing.assert_array_equal(*weights)


def test_network_extrapolates_unless_clipping_is_enabled(fitting_and_held_out):
    train_df, validation_df = fitting_and_held_out
    outlier_df = validation_df.withColumn("features", F.lit([100.0, 0.0]))
    max_label = train_df.agg(F.max("label")).first()[0]
    network = NeuralRegressor(
        hidden=(8,), learning_rate=0.02, max_epochs=1, batch_rows=10
    )
    assert (
        network.fit(train_df, validation_df, 1).transform(outlier_df).first().prediction
        > max_label
    )
    assert (
        replace(network, clip_to_labels=True)
        .fit(train_df, validation_df, 1)
        .transform(outlier_df)
        .first()
        .prediction
        == max_label
    )


def test_network_tasks_unpickle_without_shelfcast_installed(tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['shelfcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(neural_tasks),
        cwd=tmp_path,
        check=True,
    )


def test_network_keeps_weights_from_best_epoch(fitting_and_held_out):
    high_lr_network = NeuralRegressor(
        hidden=(8,), learning_rate=0.3, max_epochs=500, patience=2, batch_rows=10
    )
    model = high_lr_network.fit(*fitting_and_held_out, seed=1)
    best_epoch = model.facts["best_epoch"]
    assert 0 < best_epoch < 20
    best_epoch_model = replace(high_lr_network, max_epochs=best_epoch).fit(
        *fitting_and_held_out, seed=1
    )
    np.testing.assert_array_equal(model.weights, best_epoch_model.weights)
    assert math.isfinite(held_out_rmse(model, fitting_and_held_out[1]))


def test_network_does_not_train_beyond_max_epochs(fitting_and_held_out, monkeypatch):
    epoch_stats = []
    original_aggregate = neural._add_up

    def aggregate_and_record(partials_df, count):
        epoch_stats.append(original_aggregate(partials_df, count))
        return epoch_stats[-1]

    monkeypatch.setattr(neural, "_add_up", aggregate_and_record)
    model = NeuralRegressor(hidden=(8,), max_epochs=2, rows_per_shard=600).fit(
        *fitting_and_held_out, seed=1
    )
    assert [stats["n_fitted"] > 0 for stats in epoch_stats] == [True, True, False]
    assert (
        epoch_stats[0]["n_checked"] == epoch_stats[2]["n_checked"] > 0
        and model.facts["best_epoch"] == 2
    )
