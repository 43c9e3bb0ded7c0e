"""Per-key mean, standard deviation and median of the target, computed from training rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import IS_TRAIN
from shelfcast.functions.aggregates import out_of_fold_stats, sample_std
from shelfcast.operators.keys import Keys, aggregate_by, normalise_keys
from shelfcast.operators.lookup import Lookup, join_lookups
from shelfcast.operators.quantiles import (
    group_quantile,
    group_quantile_per_held_out_fold,
)
from shelfcast.operators.rows import fill_scalar

_MOMENT_AGGS = {"mean": F.avg, "std": sample_std}


def target_moment_aggs(target: str, stem: str) -> dict[str, Column]:
    """Build the aggregate expressions ``<stem>_mean`` and ``<stem>_std``."""
    return {f"{stem}_{name}": agg_fn(target) for name, agg_fn in _MOMENT_AGGS.items()}


def group_target_moments(
    train: DataFrame, target: str, by: Keys, stem: str, **extra_aggs: Column
) -> DataFrame:
    """Compute any extra aggregates per key, followed by the target's mean and sample standard deviation."""
    return aggregate_by(train, by, **extra_aggs, **target_moment_aggs(target, stem))


def group_target_profile(
    train: DataFrame, target: str, by: Keys, stem: str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``group_target_moments`` plus the exact median as ``<stem>_median``."""
    medians_df = group_quantile(train, target, by, 0.5, f"{stem}_median")
    return group_target_moments(train, target, by, stem, **extra_aggs).join(
        medians_df, list(normalise_keys(by)), "left"
    )


def attach_target_stats(
    df: DataFrame, lookups: Iterable[Lookup], fallback: float | None
) -> DataFrame:
    """Join stored target statistics to ``df``, filling their nulls with ``fallback`` on scoring rows only.

    A training row's statistics include its own target. Use ``held_out_target_profile`` to avoid this leakage.
    """
    joined_df = join_lookups(df, *lookups)
    stat_cols = [name for name in joined_df.columns if name not in df.columns]
    return fill_scalar(joined_df, stat_cols, fallback, where=~F.col(IS_TRAIN))


def held_out_target_moments(
    train: DataFrame, target: str, by: Keys, stem: str, fold: str, n_folds: int
) -> DataFrame:
    """Compute out-of-fold ``group_target_moments`` as arrays that ``join_lookups`` indexes by each row's fold."""
    out_of_fold_aggs = {
        f"{stem}_{name}": out_of_fold_stats(agg_fn, target, fold, n_folds)
        for name, agg_fn in _MOMENT_AGGS.items()
    }
    return aggregate_by(train, by, **out_of_fold_aggs)


def held_out_target_profile(
    train: DataFrame, target: str, by: Keys, stem: str, fold: str, n_folds: int
) -> DataFrame:
    """Compute ``held_out_target_moments`` plus the exact out-of-fold medians."""
    medians_df = group_quantile_per_held_out_fold(
        train, target, by, 0.5, f"{stem}_median", fold, n_folds
    )
    moments_df = held_out_target_moments(train, target, by, stem, fold, n_folds)
    return moments_df.join(medians_df, list(normalise_keys(by)), "left")
