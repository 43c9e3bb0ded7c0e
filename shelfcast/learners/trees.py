"""Gradient-boosted trees with early stopping and a randomised forest, built on MLlib's distributed tree learner."""

import math
import random
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES, LABEL, PREDICTION
from shelfcast.learners.base import Learner, MLlibModel, to_labelled_vectors
from shelfcast.sources.scratch import checkpoint

MLLIB_MAX_DEPTH = 30

# An MLlib tree and its weight in a boosted model.
WeightedTree = tuple[JavaObject, float]


@dataclass(frozen=True)
class TreeLearner(Learner):
    """Shared tree hyperparameters. Features are sampled per split, and categorical codes are treated as numeric.

    Split candidates are ``split_borders`` quantiles of each feature. Each task shuffles one histogram per tree
    node, which dominates the cost on partitions of a few thousand rows; ``rows_per_task`` coalesces partitions
    to roughly that many rows. MLlib samples per partition, so changing it affects the model like changing the seed.
    """

    max_depth: int = 6
    min_leaf_rows: int = 5
    feature_fraction: float = 1.0
    split_borders: int = 63
    rows_per_task: int | None = None

    def _tree_settings(self) -> dict[str, Any]:
        return {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "featureSubsetStrategy": str(float(self.feature_fraction)),
            "maxBins": self.split_borders + 1,
        }

    def _training_set(self, train_df: DataFrame) -> DataFrame:
        train = to_labelled_vectors(train_df)
        n_rows = train_df.count() if self.rows_per_task else len(train_df.take(1))
        if not n_rows:
            raise ValueError("there are no labelled rows to fit on")
        return (
            train.coalesce(math.ceil(n_rows / self.rows_per_task))
            if self.rows_per_task
            else train
        )


@dataclass(frozen=True)
class BoostingRun:
    """The trees trained until boosting stopped, with the validation RMSE after each round."""

    weighted_trees: list[WeightedTree]
    valid_rmse: list[float]
    best_round: int

    @property
    def trees(self) -> GBTRegressionModel:
        """The model containing the trees from all rounds."""
        return _build_gbt_model(self.weighted_trees)

    @property
    def best_model(self) -> MLlibModel:
        """The model truncated at the best round."""
        metadata = {
            "best_round": self.best_round,
            "held_out_rmse": self.valid_rmse[self.best_round - 1],
        }
        return MLlibModel(
            _build_gbt_model(self.weighted_trees[: self.best_round]), metadata
        )


@dataclass(frozen=True)
class BoostedTrees(TreeLearner):
    """Squared-error gradient boosting that stops after ``patience`` rounds without a lower validation error.

    Rows are resampled for each tree. Residuals are checkpointed every ``block_rounds`` trees.
    """

    learning_rate: float = 0.1
    row_fraction: float = 1.0
    max_rounds: int = 5000
    patience: int = 150
    block_rounds: int = 50

    def fit(self, train_df: DataFrame, valid_df: DataFrame, seed: int) -> MLlibModel:
        """Train with early stopping and return the model from the best round."""
        return self.fit_early_stopped(train_df, valid_df, seed).best_model

    def fit_early_stopped(
        self, train_df: DataFrame, valid_df: DataFrame, seed: int
    ) -> BoostingRun:
        """Boost until early stopping or ``max_rounds``. No tree is retrained, and less than one block is discarded.

        MLlib's booster trains the ``patience`` rounds that are always needed, plus one block. It cannot
        warm-start from an existing model because it gives its first tree full weight. Later trees are therefore
        fitted one at a time to the checkpointed residuals, and never past the current early-stopping round.
        """
        train = self._training_set(train_df)
        valid = to_labelled_vectors(valid_df)
        rng = random.Random(seed)
        block = self._opening_rounds(train, seed)
        trees = list(block)
        errors = _rmse_by_round(_build_gbt_model(block), valid)
        while len(trees) < (
            stop_round := min(
                best_round(errors, self.patience) + self.patience, self.max_rounds
            )
        ):
            if len(block) >= self.block_rounds:
                train = checkpoint(_compute_residuals(train, block))
                valid = checkpoint(_compute_residuals(valid, block))
                block = []
            for _ in range(
                min(stop_round - len(trees), self.block_rounds - len(block))
            ):
                block.append(
                    self._next_round(
                        _compute_residuals(train, block), rng.getrandbits(31)
                    )
                )
                trees.append(block[-1])
            errors[len(trees) - len(block) :] = _rmse_by_round(
                _build_gbt_model(block), valid
            )
        return BoostingRun(
            trees[:stop_round], errors[:stop_round], best_round(errors, self.patience)
        )

    def _opening_rounds(self, train: DataFrame, seed: int) -> list[WeightedTree]:
        n_rounds = min(self.patience + self.block_rounds, self.max_rounds)
        # Halve the step size because MLlib fits each tree to twice the residual.
        params = {
            "stepSize": self.learning_rate / 2,
            "maxIter": n_rounds,
            "subsamplingRate": self.row_fraction,
        }
        model = GBTRegressor(
            lossType="squared", seed=seed, **params, **self._tree_settings()
        ).fit(train)
        return list(zip(model._java_obj.trees(), model.treeWeights))

    def _next_round(self, residuals: DataFrame, seed: int) -> WeightedTree:
        """Fit the next tree as a single-tree forest, since MLlib's decision tree cannot sample rows or features."""
        params = {
            "bootstrap": False,
            "subsamplingRate": self.row_fraction,
            "seed": seed,
        }
        model = RandomForestRegressor(
            numTrees=1, **params, **self._tree_settings()
        ).fit(residuals)
        return model._java_obj.trees()[0], float(self.learning_rate)


def best_round(errors: Sequence[float], patience: int) -> int:
    """Return the 1-based round with the lowest error before early stopping. Ties go to the earliest round."""
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        elif index - best_index >= patience:
            break
    return best_index + 1


def rmse_by_round(model: GBTRegressionModel, df: DataFrame) -> list[float]:
    """Compute the RMSE on ``df`` after each boosting round, in a single pass."""
    return _rmse_by_round(model, to_labelled_vectors(df))


def _rmse_by_round(model: GBTRegressionModel, vectors: DataFrame) -> list[float]:
    errors = [
        math.sqrt(loss) for loss in model.evaluateEachIteration(vectors, "squared")
    ]
    if math.isnan(errors[0]):
        raise ValueError("there are no labelled rows to measure the error on")
    return errors


def _compute_residuals(vectors: DataFrame, trees: list[WeightedTree]) -> DataFrame:
    if not trees:
        return vectors
    return (
        _build_gbt_model(trees)
        .transform(vectors)
        .select(FEATURES, (F.col(LABEL) - F.col(PREDICTION)).alias(LABEL))
    )


def _build_gbt_model(weighted_trees: list[WeightedTree]) -> GBTRegressionModel:
    """Build a GBT model from already trained trees. MLlib only exposes this constructor on the JVM."""
    gateway = SparkSession.active().sparkContext._gateway
    first_tree = weighted_trees[0][0]
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(
        regression.DecisionTreeRegressionModel, len(weighted_trees)
    )
    weights = gateway.new_array(gateway.jvm.double, len(weighted_trees))
    for index, weighted_tree in enumerate(weighted_trees):
        trees[index], weights[index] = weighted_tree
    return GBTRegressionModel(
        regression.GBTRegressionModel(
            first_tree.uid(), trees, weights, first_tree.numFeatures()
        )
    )


@dataclass(frozen=True)
class ForestModel:
    """A forest that is never fully in memory: its sub-forests are trained from their seeds on every prediction."""

    groves: Callable[[], Iterator[MLlibModel]]
    facts: dict[str, Any]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the mean over all trees. Each sub-forest is released once the sum is checkpointed."""
        scored_df = df.withColumn("_tree_sum", F.lit(0.0))
        n_remaining = self.facts["n_trees"]
        for subforest in self.groves():
            tree_sum = F.col("_tree_sum") + subforest.fitted.getNumTrees * F.col(
                PREDICTION
            )
            scored_df = (
                subforest.transform(scored_df)
                .withColumn("_tree_sum", tree_sum)
                .drop(PREDICTION)
            )
            n_remaining -= subforest.fitted.getNumTrees
            scored_df = checkpoint(scored_df) if n_remaining else scored_df
        return scored_df.withColumn(
            PREDICTION, F.col("_tree_sum") / self.facts["n_trees"]
        ).drop("_tree_sum")


@dataclass(frozen=True)
class RandomizedForest(TreeLearner):
    """A random forest without bootstrapping: each tree uses all rows and a random feature subset per split.

    The size of a deep tree scales with the data, and MLlib caches a counter per row for each tree in training.
    Trees are therefore trained in sub-forests of ``trees_per_grove``; lower it to reduce memory usage.
    """

    max_depth: int = MLLIB_MAX_DEPTH
    feature_fraction: float = 0.6
    split_borders: int = 31
    n_trees: int = 1000
    trees_per_grove: int = 25

    def fit(self, train_df: DataFrame, valid_df: DataFrame, seed: int) -> ForestModel:
        """Return a forest that is trained lazily on ``train_df``. ``valid_df`` is unused."""
        metadata = {"n_trees": self.n_trees, "max_depth": self.max_depth}
        return ForestModel(
            partial(self._groves, self._training_set(train_df), seed), metadata
        )

    def _groves(self, train: DataFrame, seed: int) -> Iterator[MLlibModel]:
        rng = random.Random(seed)
        for n_trained in range(0, self.n_trees, self.trees_per_grove):
            params = {
                "numTrees": min(self.trees_per_grove, self.n_trees - n_trained),
                "seed": rng.getrandbits(31),
            }
            yield MLlibModel(
                RandomForestRegressor(
                    bootstrap=False, **params, **self._tree_settings()
                ).fit(train)
            )
