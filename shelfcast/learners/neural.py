"""A data-parallel neural network regressor. MLlib only provides a neural network classifier.

Each epoch is one Spark job. Every task starts from the same weights and runs mini-batch updates on its
shard, and the results are averaged, weighted by row count (McMahan et al., "Communication-Efficient
Learning of Deep Networks from Decentralized Data", 2017). The training data stays on the executors.
Tasks are stateless between epochs, so a failed task can simply be retried.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES, LABEL, PREDICTION, ROW_ID
from shelfcast.functions.scalar import clip
from shelfcast.learners import neural_tasks, perceptron
from shelfcast.learners.base import Learner
from shelfcast.operators.vectors import feature_array

# Approximate maximum number of shard results that one task merges during tree aggregation.
MERGE_FAN_IN = 32


@dataclass(frozen=True)
class LabelScale:
    """Label standardisation parameters. Predictions are clipped to ``[minimum, maximum]``."""

    mean: float
    deviation: float
    minimum: float = -math.inf
    maximum: float = math.inf


@dataclass(frozen=True, eq=False)
class NetworkModel:
    """A fitted neural network with the weights from its best epoch."""

    sizes: tuple[int, ...]
    weights: np.ndarray
    labels: LabelScale
    facts: dict[str, Any]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        weights = self.weights
        sizes = self.sizes
        label_scale = self.labels

        @F.arrow_udf("double")
        def predict_udf(x: pa.Array) -> pa.Array:
            return neural_tasks.predict_batch(x, weights, sizes)

        output = predict_udf(
            F.coalesce(feature_array(df), F.array_repeat(F.lit(0.0), sizes[0])).cast(
                "array<float>"
            )
        )
        prediction = clip(
            output * label_scale.deviation + label_scale.mean,
            label_scale.minimum,
            label_scale.maximum,
        )
        return df.withColumn(
            PREDICTION, F.when(F.col(FEATURES).isNotNull(), prediction)
        )


@dataclass(frozen=True)
class NeuralRegressor(Learner):
    """A ReLU network trained with squared error loss. Expects standardised features.

    A ``check_share`` fraction of the training rows is reserved for early stopping: training ends after
    ``patience`` epochs without improvement on them. Each task trains on about ``rows_per_shard`` rows, regardless
    of core count. Smaller shards take fewer steps per epoch, while larger ones diverge more before averaging.
    Predictions are unbounded unless ``clip_to_labels`` is set, which clips them to the training label range.
    """

    hidden: tuple[int, ...] = (256, 128, 64)
    learning_rate: float = 0.001
    max_epochs: int = 500
    patience: int = 20
    check_share: float = 0.1
    batch_rows: int = 200
    l2: float = 0.0001
    rows_per_shard: int = 20_000
    clip_to_labels: bool = False

    def fit(
        self, train_df: DataFrame, validation_df: DataFrame, seed: int
    ) -> NetworkModel:
        """Train on random shards of ``train_df``. ``validation_df`` is not used."""
        label_aggs = (
            agg_func(LABEL) for agg_func in (F.count, F.avg, F.stddev_pop, F.min, F.max)
        )
        max_feature_count = F.max(F.size(feature_array(train_df)))
        n_features, n_rows, mean, stddev, *label_range = train_df.agg(
            max_feature_count, *label_aggs
        ).first()
        if not n_rows:
            raise ValueError("there are no labelled rows to fit on")
        labels = LabelScale(
            mean, stddev or 1.0, *(label_range if self.clip_to_labels else ())
        )

        sizes = (n_features, *self.hidden, 1)
        n_shards = math.ceil(n_rows / self.rows_per_shard)
        sharded_df = self._shards(train_df, labels, n_shards, seed).persist()
        try:
            weights, best_epoch = self._train(sharded_df, n_shards, sizes, seed)
        finally:
            sharded_df.unpersist()
        return NetworkModel(sizes, weights, labels, {"best_epoch": best_epoch})

    def _shards(
        self, train_df: DataFrame, labels: LabelScale, n_shards: int, seed: int
    ) -> DataFrame:
        """Hash-partition rows into representative shards, sorted so that a recomputed partition has the same order."""
        row_hash = F.xxhash64(F.lit(seed), ROW_ID)
        prepared_df = train_df.select(
            feature_array(train_df).cast("array<float>").alias("x"),
            ((F.col(LABEL) - labels.mean) / labels.deviation).cast("float").alias("y"),
            (F.pmod(row_hash, F.lit(1000)) < 1000 * self.check_share).alias("is_check"),
            row_hash.alias("draw"),
        )
        return (
            prepared_df.repartition(n_shards, "draw")
            .sortWithinPartitions("draw")
            .drop("draw")
        )

    def _train(
        self, sharded_df: DataFrame, n_shards: int, sizes: tuple[int, ...], seed: int
    ) -> tuple[np.ndarray, int]:
        """Return the best weights and their epoch. Each training pass also evaluates the previous epoch's weights."""
        weights = perceptron.init_weights(sizes, seed)
        state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
        steps = 0
        train_func = partial(
            neural_tasks.train_on_shard,
            sizes=sizes,
            batch_rows=self.batch_rows,
            rate=self.learning_rate,
            l2=self.l2,
        )
        best_error, best_epoch = math.inf, 0
        for epoch in range(self.max_epochs + 1):
            epoch_func = partial(
                train_func, state=state, steps=steps, shuffle_seed=(seed, epoch)
            )
            # Weights from the final pass would never be evaluated, so that pass reads only the early-stopping rows.
            epoch_df = (
                sharded_df if epoch < self.max_epochs else sharded_df.filter("is_check")
            )
            stats = _add_up(
                epoch_df.mapInArrow(epoch_func, neural_tasks.TRAINING_STATS_SCHEMA),
                n_shards,
            )
            # A tiny dataset may have no early-stopping rows, in which case the last epoch is treated as the best.
            if stats["squared_error"] < best_error or not stats["n_checked"]:
                best_error = stats["squared_error"]
                best_epoch = epoch
                weights = state[0]
            if epoch - best_epoch >= self.patience or not stats["n_fitted"]:
                break
            state = (
                (stats["state"] / stats["n_fitted"])
                .astype(np.float32)
                .reshape(state.shape)
            )
            steps = round(stats["steps"] / stats["n_fitted"])
        return weights, best_epoch


def _add_up(tallies: DataFrame, count: int) -> dict[str, Any]:
    """Sum per-task training stats by tree aggregation, so no process receives more than about ``MERGE_FAN_IN`` rows."""
    while count > MERGE_FAN_IN:
        count = math.ceil(count / MERGE_FAN_IN)
        repartitioned_df = (
            tallies.withColumn("task", F.spark_partition_id())
            .repartition(count, "task")
            .drop("task")
        )
        tallies = repartitioned_df.mapInArrow(
            neural_tasks.merge_tallies, neural_tasks.TRAINING_STATS_SCHEMA
        )
    (total,) = neural_tasks.merge_tallies(tallies.toArrow().to_batches())
    return {
        name: total[name].to_numpy(zero_copy_only=False)[0]
        for name in total.schema.names
    }
