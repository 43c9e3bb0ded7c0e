"""Repeated K-fold cross-validation splits, which define the rows each model trains on and predicts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FOLD, IS_TRAIN, LABEL, SEED
from shelfcast.operators.folds import assign_folds, fold_column
from shelfcast.operators.vectors import has_features

MAX_CONCURRENT_FITS = 8
# Approximate number of cached training rows that fit in the memory available to one core.
CACHED_ROWS_PER_CORE = 2_000_000


@dataclass(frozen=True)
class Split:
    """A split identified by its seed and held-out fold. Applies to the output of ``RepeatedKFold.assign``."""

    seed: int
    fold: int

    @property
    def holds_out(self) -> Column:
        """Predicate matching the training rows in the held-out fold."""
        return F.col(IS_TRAIN) & (F.col(fold_column(self.seed)) == self.fold)

    @property
    def predicts(self) -> Column:
        """Predicate matching the rows this split's model predicts: the held-out fold and all scoring rows."""
        return self.holds_out | ~F.col(IS_TRAIN)

    def fitting_rows(self, df: DataFrame) -> DataFrame:
        """Return the training rows outside the held-out fold that have features and a label."""
        return df.filter(~self.predicts & has_features(df)).dropna(subset=LABEL)

    def validation_rows(self, df: DataFrame) -> DataFrame:
        """Return the training rows in the held-out fold that have features and a label."""
        return df.filter(self.holds_out & has_features(df)).dropna(subset=LABEL)


@dataclass(frozen=True)
class RepeatedKFold:
    """Hash-based K-fold cross-validation with ``n_folds`` folds, repeated once per seed."""

    seeds: tuple[int, ...]
    n_folds: int

    def __post_init__(self) -> None:
        if self.n_folds < 2 or not self.seeds or len(set(self.seeds)) < len(self.seeds):
            raise ValueError(
                "cross-validation needs two folds or more, and one or more distinct seeds"
            )

    @property
    def splits(self) -> list[Split]:
        """All splits, ordered by seed and then by fold."""
        return [
            Split(seed, fold) for seed in self.seeds for fold in range(self.n_folds)
        ]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add one fold column per seed. Raises ``ValueError`` if any fold has no training rows."""
        df_with_folds = assign_folds(df, self.seeds, self.n_folds)
        non_empty_splits = {
            Split(*row)
            for row in self.by_split(df_with_folds)
            .select(SEED, FOLD)
            .distinct()
            .collect()
        }
        empty_splits = [split for split in self.splits if split not in non_empty_splits]
        if empty_splits:
            raise ValueError(
                f"no training row falls into fold {empty_splits[0].fold} under seed {empty_splits[0].seed}"
            )
        return df_with_folds

    def by_split(self, df_with_folds: DataFrame) -> DataFrame:
        """Explode each training row into one row per seed, with ``random_state`` (the seed) and ``fold`` columns."""
        split_structs = [
            F.struct(F.lit(seed).alias(SEED), F.col(fold_column(seed)).alias(FOLD))
            for seed in self.seeds
        ]
        return (
            df_with_folds.filter(IS_TRAIN)
            .drop(SEED, FOLD)
            .select("*", F.inline(F.array(*split_structs)))
        )


def choose_fit_parallelism(df: DataFrame) -> int:
    """Return the number of models to fit concurrently on ``df``.

    On small datasets, concurrency fills the idle time between each fit's many short jobs. However, every fit
    caches its own copy of the data, so fits run sequentially on datasets large enough to saturate the cluster.
    """
    max_cached_rows = (
        CACHED_ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(max_cached_rows // (df.count() or 1), 1), MAX_CONCURRENT_FITS)
