"""Learner and model interfaces used by cross-validation, plus an adapter for MLlib regressors.

Learners read the columns ``row_id``, ``label`` and ``features`` (a numeric array or an MLlib vector).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RegressionModel, Regressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES, LABEL, PREDICTION
from shelfcast.concurrency import parallel_map
from shelfcast.learners.splits import RepeatedKFold, Split, choose_fit_parallelism
from shelfcast.operators.vectors import feature_vector


class Model(Protocol):
    """A fitted regressor."""

    @property
    def facts(self) -> dict[str, Any]:
        """Training metadata to store with the model's predictions."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is null where ``features`` is null."""


class Learner(ABC):
    """An unfitted regressor and its hyperparameters."""

    @abstractmethod
    def fit(self, train_df: DataFrame, validation_df: DataFrame, seed: int) -> Model:
        """Fit a model on ``train_df``. ``validation_df`` may only be used for early stopping."""

    def fit_split(self, df: DataFrame, split: Split) -> Model:
        """Fit the model for a single split."""
        return self.fit(split.fitting_rows(df), split.validation_rows(df), split.seed)

    def fit_splits(self, df: DataFrame, folds: RepeatedKFold) -> dict[Split, Model]:
        """Fit one model per split. Subclasses can override this to share computation across splits."""
        models = parallel_map(
            lambda split: self.fit_split(df, split),
            folds.splits,
            choose_fit_parallelism(df),
        )
        return dict(zip(folds.splits, models))


def predict_weighted_mean(
    df: DataFrame, weighted_models: Iterable[tuple[Model, Column]]
) -> DataFrame:
    """Add the weighted mean of the models' predictions as ``prediction``, in one pass. Weights may vary by row."""
    predictions_df = df
    weighted_sum = F.lit(0.0)
    total_weight = F.lit(0)
    for model, weight in weighted_models:
        prediction_col = f"_prediction_{len(predictions_df.columns)}"
        predictions_df = model.transform(predictions_df).withColumnRenamed(
            PREDICTION, prediction_col
        )
        weighted_sum += F.when(weight > 0, weight * F.col(prediction_col)).otherwise(
            0.0
        )
        total_weight += weight
    return predictions_df.select(
        *df.columns, (weighted_sum / total_weight).alias(PREDICTION)
    )


def to_labelled_vectors(df: DataFrame) -> DataFrame:
    """Select the ``features`` vector and ``label`` columns that MLlib regressors expect."""
    return df.select(feature_vector(df).alias(FEATURES), LABEL)


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib regressor."""

    fitted: RegressionModel
    facts: dict[str, Any] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. MLlib rejects null features, so they are scored as zeros and masked to null."""
        zero_vector = array_to_vector(
            F.array_repeat(F.lit(0.0), self.fitted.numFeatures)
        )
        vectors_df = df.withColumn(
            "_vector",
            F.when(F.col(FEATURES).isNull(), zero_vector).otherwise(feature_vector(df)),
        )
        predictions_df = (
            self.fitted.setFeaturesCol("_vector").transform(vectors_df).drop("_vector")
        )
        return predictions_df.withColumn(
            PREDICTION, F.when(F.col(FEATURES).isNotNull(), F.col(PREDICTION))
        )


@dataclass(frozen=True)
class MLlibLearner(Learner):
    """Adapter for any ``pyspark.ml`` regressor that uses the default column names."""

    regressor: Regressor

    def fit(
        self, train_df: DataFrame, validation_df: DataFrame, seed: int
    ) -> MLlibModel:
        """Fit a copy of the regressor, using the split's seed if it has a ``seed`` param."""
        seed_params = (
            {self.regressor.getParam("seed"): seed}
            if self.regressor.hasParam("seed")
            else {}
        )
        return MLlibModel(
            self.regressor.copy(seed_params).fit(to_labelled_vectors(train_df))
        )
