"""Row-level operators that need no fitted statistics: union, split, filter and projection."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import FEATURES, IS_TRAIN, LABEL, ROW_ID, ROW_KEY
from shelfcast.functions.scalar import ColumnOrName, alias_columns, number, product


def union_splits(
    train_df: DataFrame, score_df: DataFrame, target: str | None = None
) -> DataFrame:
    """Union the training and scoring sets by column name, adding an ``is_train`` flag.

    ``target`` is always null on scoring rows, even if the scoring set contains that column.
    """
    score_df = score_df.drop(target) if target else score_df
    train_df, score_df = (
        df.select(F.lit(is_train).alias(IS_TRAIN), "*")
        for df, is_train in ((train_df, True), (score_df, False))
    )
    return train_df.unionByName(score_df, allowMissingColumns=True)


def split_rows(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows where ``predicate`` is true and those where it is false or null."""
    return df.filter(predicate), df.filter(~predicate.eqNullSafe(True))


def filter_missing(
    df: DataFrame, cols: Sequence[str], keep: Literal["present", "missing"]
) -> DataFrame:
    """Keep the rows with no nulls in ``cols`` (``"present"``) or those with at least one (``"missing"``)."""
    missing_df, present_df = split_rows(df, reduce(or_, map(F.isnull, cols)))
    return {"present": present_df, "missing": missing_df}[keep]


def fill_scalar(
    df: DataFrame, cols: Iterable[str], value: float | None, where: Column | None = None
) -> DataFrame:
    """Fill nulls in ``cols`` with a constant, optionally only on the rows matching ``where``."""
    fill_expr = number(value) if where is None else F.when(where, number(value))
    return df.withColumns({col: F.coalesce(col, fill_expr) for col in cols})


def add_interactions(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add the product of each column pair, named by its key in ``pairs``."""
    return df.withColumns({name: product(*pair) for name, pair in pairs.items()})


def select_features(
    df: DataFrame,
    cols: Sequence[ColumnOrName],
    keep: Sequence[ColumnOrName] = (*ROW_KEY, LABEL),
) -> DataFrame:
    """Select the model input: ``keep`` and ``features``, an array of doubles that is null if any value is null or NaN."""
    features = F.array(*cols).cast("array<double>")
    # array_contains returns true if there is a NaN, otherwise null if there is a null, and false only with neither.
    is_complete = F.array_contains(features, float("nan")).eqNullSafe(False)
    return df.select(*keep, F.when(is_complete, features).alias(FEATURES))


def dataset_shape(
    df: DataFrame, features: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Return one row with ``n_train``, ``n_score``, any extra aggregates and, if features are given, ``n_features``."""
    aggregates = {
        "n_train": F.count_if(IS_TRAIN),
        "n_score": F.count_if(~F.col(IS_TRAIN)),
        **extra_aggs,
    }
    shape_df = df.agg(*alias_columns(aggregates))
    return (
        shape_df.withColumn("n_features", F.lit(len(features)))
        if features
        else shape_df
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition by row ID if there are too few input files to use all cores."""
    has_too_few_files = (
        len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(ROW_ID) if has_too_few_files else df
