"""Tests that the default (full) settings match the documented values and that stored stages are keyed by input."""

import inspect
from dataclasses import replace

import pytest
from shelfcast.learners.splits import RepeatedKFold
from shelfcast.plans.definitions import read_all_rows
from shelfcast.plans.settings import FULL_SETTINGS
from shelfcast.sources.literal import create_literal_df
from shelfcast.sources.store import Store

BEST_PARAMS = {
    "learning_rate": 0.01,
    "max_depth": 7,
    "min_leaf_rows": 20,
    "feature_fraction": 0.6,
    "row_fraction": 0.8,
}
STOPPING_PARAMS = {
    "max_rounds": 5000,
    "patience": 150,
    "min_leaf_rows": 5,
    "rows_per_task": None,
}


def test_full_settings_use_documented_validation_and_tuning_values():
    assert (FULL_SETTINGS.folds, FULL_SETTINGS.tuning_folds) == (
        RepeatedKFold((42, 123, 999), 5),
        RepeatedKFold((42,), 3),
    )
    assert (
        FULL_SETTINGS.n_trials,
        FULL_SETTINGS.trial_trees.max_rounds,
        FULL_SETTINGS.trial_trees.patience,
    ) == (50, 3000, 50)


def test_store_path_changes_when_value_moves_to_null_column(spark):
    def get_store_path(*row):
        return (
            Store(spark, "stages")
            .for_input(
                create_literal_df(spark, [row], "id int, size string, place string")
            )
            .path
        )

    assert (
        get_store_path(1, "Large", None)
        == get_store_path(1, "Large", None)
        != get_store_path(1, None, "Large")
    )
