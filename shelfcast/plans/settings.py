"""Training presets: ``FULL_SETTINGS`` for production forecasts, ``QUICK_SETTINGS`` for a one-minute smoke test."""

from dataclasses import dataclass, replace

from shelfcast.learners.neural import NeuralRegressor
from shelfcast.learners.splits import RepeatedKFold
from shelfcast.learners.trees import BoostedTrees, RandomizedForest
from shelfcast.learners.tuning import Range
from shelfcast.plans.recipe import N_FOLDS, N_TUNING_FOLDS, SEEDS

# Hyperparameter search space for the tuned booster.
SEARCH_SPACE = {
    "learning_rate": Range(0.003, 0.05, log_scale=True),
    "max_depth": Range(4, 10),
    "min_leaf_rows": Range(10, 60),
    "feature_fraction": Range(0.5, 1.0),
    "row_fraction": Range(0.5, 1.0),
}

# The two boosters with fixed hyperparameters.
SUBSAMPLED_TREES = BoostedTrees(
    learning_rate=0.007, max_depth=5, row_fraction=0.75, feature_fraction=0.49
)
BINNED_TREES = BoostedTrees(learning_rate=0.02, max_depth=6, split_borders=128)


@dataclass(frozen=True)
class Settings:
    """The training budget."""

    folds: RepeatedKFold = RepeatedKFold(SEEDS, N_FOLDS)
    tuning_folds: RepeatedKFold = RepeatedKFold(SEEDS[:1], N_TUNING_FOLDS)
    n_trials: int = 50
    trial_trees: BoostedTrees = BoostedTrees(max_rounds=3000, patience=50)
    max_rounds: int = 5000
    patience: int = 150
    # Lower bound on the boosters' learning rate, so that they make progress even with few rounds.
    min_learning_rate: float = 0.0
    # The boosters' ``TreeLearner.rows_per_task``.
    rows_per_task: int | None = None
    forest: RandomizedForest = RandomizedForest()
    network: NeuralRegressor = NeuralRegressor()

    def within_budget(self, booster: BoostedTrees) -> BoostedTrees:
        """Return a copy of the booster with this budget's rounds, patience, rows per task and learning rate floor."""
        overrides = {
            "max_rounds": self.max_rounds,
            "patience": self.patience,
            "rows_per_task": self.rows_per_task,
        }
        return replace(
            booster,
            learning_rate=max(booster.learning_rate, self.min_learning_rate),
            **overrides,
        )


FULL_SETTINGS = Settings()

_QUICK_ROWS_PER_TASK = 40_000
QUICK_SETTINGS = Settings(
    folds=RepeatedKFold(SEEDS[:1], n_folds=2),
    n_trials=2,
    trial_trees=BoostedTrees(
        max_rounds=2, patience=50, rows_per_task=_QUICK_ROWS_PER_TASK
    ),
    max_rounds=5,
    min_learning_rate=0.5,
    rows_per_task=_QUICK_ROWS_PER_TASK,
    forest=RandomizedForest(
        n_trees=12, max_depth=8, rows_per_task=_QUICK_ROWS_PER_TASK
    ),
    network=NeuralRegressor(learning_rate=0.003, max_epochs=6),
)
# A single booster with patience low enough to trigger early stopping within a short learning curve.
QUICK_BINNED_TREES = replace(
    QUICK_SETTINGS.within_budget(BINNED_TREES), max_rounds=12, patience=3
)
