"""Least-squares regression on a few features, using a single aggregation for all folds, seeds and penalties."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from statistics import fmean
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FOLD, LABEL, PREDICTION, SEED
from shelfcast.learners.base import Learner, Model
from shelfcast.learners.splits import RepeatedKFold, Split
from shelfcast.operators.moments import LinearFunction, Moments, moments_by, moments_of
from shelfcast.operators.vectors import feature_array


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear regression model."""

    function: LinearFunction

    @property
    def facts(self) -> dict[str, Any]:
        """The intercept and coefficients."""
        return {
            "intercept": self.function.intercept,
            "coefficients": list(self.function.coefficients),
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return df.withColumn(
            PREDICTION, self.function(_features(df, len(self.function.coefficients)))
        )


@dataclass(frozen=True)
class LeastSquares(Learner):
    """Ridge regression: minimises mean squared error plus ``penalty`` times the sum of squared coefficients."""

    n_features: int = 1
    penalty: float = 0.0

    def fit(
        self, train_df: DataFrame, validation_df: DataFrame, seed: int
    ) -> LinearModel:
        """Compute the closed-form solution from a single aggregation."""
        return LinearModel(
            moments_of(train_df, _features(train_df, self.n_features), LABEL).fit(
                self.penalty
            )
        )

    def fit_splits(self, df: DataFrame, folds: RepeatedKFold) -> dict[Split, Model]:
        """Compute the closed-form solutions for all splits from a single aggregation."""
        fold_moments = _moments_by_fold(df, self.n_features, folds)
        return {
            split: LinearModel(
                _sum_training_moments(fold_moments, split).fit(self.penalty)
            )
            for split in folds.splits
        }


def cross_validate_penalties(
    df: DataFrame, n_features: int, penalties: Sequence[float], folds: RepeatedKFold
) -> list[float]:
    """Return the validation RMSE of ``LeastSquares`` for each penalty, as an unweighted mean over all splits."""
    fold_moments = _moments_by_fold(folds.assign(df), n_features, folds)
    moment_pairs = [
        (_sum_training_moments(fold_moments, split), validation)
        for split, validation in fold_moments.items()
    ]
    return [
        fmean(validation.rmse(train.fit(penalty)) for train, validation in moment_pairs)
        for penalty in penalties
    ]


def _features(df: DataFrame, n_features: int) -> list[Column]:
    return [feature_array(df)[index] for index in range(n_features)]


def _moments_by_fold(
    df_with_folds: DataFrame, n_features: int, folds: RepeatedKFold
) -> dict[Split, Moments]:
    moments = moments_by(
        folds.by_split(df_with_folds),
        _features(df_with_folds, n_features),
        LABEL,
        by=[SEED, FOLD],
    )
    return {Split(*key): moments[key] for key in sorted(moments)}


def _sum_training_moments(fold_moments: dict[Split, Moments], split: Split) -> Moments:
    train_moments = [
        moments
        for other, moments in fold_moments.items()
        if other.seed == split.seed and other != split
    ]
    if not train_moments:
        raise ValueError(
            f"no complete row lies outside fold {split.fold} under seed {split.seed}"
        )
    return reduce(add, train_moments)
