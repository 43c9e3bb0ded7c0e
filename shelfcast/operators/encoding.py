"""Frequency, label and smoothed target encoding of categorical columns.

Each operator takes any number of keys and fits all of them in one scan and one aggregation.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import (
    out_of_fold_stats,
    smooth_toward_prior,
    smoothed_mean,
)
from shelfcast.functions.scalar import (
    MISSING_CATEGORY,
    as_category,
    alias_columns,
    number,
)
from shelfcast.operators.groupstats import global_mean
from shelfcast.operators.keys import (
    KEY_NAME,
    KEY_VALUE,
    Keys,
    aggregate_by,
    cross_keys,
    melt_keys,
)
from shelfcast.operators.lookup import Lookup, join_lookups, lookups_by_key_name
from shelfcast.operators.ordering import with_running_totals
from shelfcast.operators.rows import fill_scalar
from shelfcast.operators.wide import add_codegen_barrier

DEFAULT_SMOOTH = 20

_MELTED_KEY_COLUMNS = [KEY_NAME, KEY_VALUE]


def frequency_encode(df: DataFrame, keys: Keys) -> DataFrame:
    """Add ``key_count`` for each key: the number of rows with the same key value."""
    counts = aggregate_by(melt_keys(df, keys), _MELTED_KEY_COLUMNS, count=F.count("*"))
    return join_lookups(df, *lookups_by_key_name(counts, keys).values())


def build_label_lookups(df: DataFrame, keys: Keys) -> dict[str, Lookup]:
    """Build a ``key_code`` lookup for each key, numbering its distinct strings from 0 in code point order.

    Nulls sort as, and share a code with, the string ``nan``.
    """
    categories = (
        melt_keys(df, keys).withColumn(KEY_VALUE, as_category(KEY_VALUE)).distinct()
    )
    indexed = with_running_totals(
        categories.withColumn("texts", F.lit(1)), [KEY_NAME], [KEY_VALUE], ["texts"]
    )
    category = F.col(KEY_VALUE)
    key_values = F.when(
        category == MISSING_CATEGORY, F.array(category, F.lit(None))
    ).otherwise(F.array(category))
    code = F.col("texts_before").cast("int")
    return lookups_by_key_name(
        indexed.select(
            KEY_NAME, F.explode(key_values).alias(KEY_VALUE), code.alias("code")
        ),
        keys,
    )


def label_encode(df: DataFrame, keys: Keys) -> DataFrame:
    """Add ``key_code`` for each key. The codes are dense and never null."""
    return join_lookups(df, *build_label_lookups(df, keys).values())


def smoothed_target_table(
    train_df: DataFrame,
    keys: Keys,
    target: str,
    prior: float | None,
    smooth: float = DEFAULT_SMOOTH,
) -> DataFrame:
    """Compute the target's count ``n``, ``mean`` and smoothed ``encoding`` per ``key_name`` and ``key_value``."""
    encoding = F.coalesce(smoothed_mean(target, prior, smooth), number(prior))
    melted = melt_keys(train_df, keys, target)
    return aggregate_by(
        melted,
        _MELTED_KEY_COLUMNS,
        n=F.count(target),
        mean=F.avg(target),
        encoding=encoding,
    )


def make_target_encoder(
    table: DataFrame, keys: Keys, prior: float | None
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``apply_target_encoding`` that builds its lookups only once for all batches."""
    lookups = lookups_by_key_name(
        table.select(*_MELTED_KEY_COLUMNS, F.col("encoding").alias("te")), keys
    )
    return lambda df: fill_scalar(
        join_lookups(df, *lookups.values()), [f"{key}_te" for key in lookups], prior
    )


def apply_target_encoding(
    df: DataFrame, table: DataFrame, keys: Keys, prior: float | None
) -> DataFrame:
    """Add ``key_te`` for each key from a ``smoothed_target_table``. Null and unseen values get the prior."""
    return make_target_encoder(table, keys, prior)(df)


def out_of_fold_encodings(
    target: str,
    fold_col: str,
    n_folds: int,
    prior: float | None,
    smooth: float = DEFAULT_SMOOTH,
) -> Column:
    """Return an aggregate of the key's encoding for each held-out fold, null where no training rows remain."""
    return out_of_fold_stats(
        lambda values: smoothed_mean(values, prior, smooth), target, fold_col, n_folds
    )


def build_out_of_fold_lookups(
    df: DataFrame,
    keys: Keys,
    target: str,
    fold_col: str,
    encodings: Column,
    keep_singletons: bool = False,
) -> dict[str, Lookup]:
    """Build a ``key_te`` lookup for each key, holding the ``out_of_fold_encodings`` of its values.

    A value that occurs in only one row of ``df`` cannot affect any other row's encoding, so it is dropped
    unless ``keep_singletons`` is set to reuse the lookups on later batches. This leaves the lookup of a
    near-unique key almost empty, which often avoids shuffling ``df``.
    """
    table = aggregate_by(
        melt_keys(df, keys, target, fold_col),
        _MELTED_KEY_COLUMNS,
        te=encodings,
        _rows=F.count("*"),
    )
    if not keep_singletons:
        table = table.filter(F.col("_rows") > 1)
    return lookups_by_key_name(table.drop("_rows"), keys)


def target_encode_oof(
    df: DataFrame,
    keys: Keys,
    target: str,
    fold_col: str,
    n_folds: int,
    smooth: float = DEFAULT_SMOOTH,
) -> DataFrame:
    """Add ``key_te`` for each key: the mean target for the row's key value, smoothed towards the global mean.

    Rows with a fold are encoded from the other folds only. Scoring rows have neither fold nor target, and
    are encoded from all folds.
    """
    prior = global_mean(df, target)
    lookups = build_out_of_fold_lookups(
        df,
        keys,
        target,
        fold_col,
        out_of_fold_encodings(target, fold_col, n_folds, prior, smooth),
    )
    return fill_scalar(
        join_lookups(df, *lookups.values(), fold=fold_col),
        [f"{key}_te" for key in lookups],
        prior,
    )


def cross_target_encode(
    df: DataFrame,
    pairs: Iterable[tuple[str, str]],
    target: str,
    fold_col: str,
    n_folds: int,
    smooth: float = DEFAULT_SMOOTH,
) -> DataFrame:
    """Apply ``target_encode_oof`` to pairs of columns, adding ``a_x_b_te`` for each pair."""
    return target_encode_oof(df, cross_keys(pairs), target, fold_col, n_folds, smooth)


def encoding_errors(
    train_df: DataFrame,
    keys: Keys,
    target: str,
    fold_col: str,
    n_folds: int,
    prior: float | None,
    smooth: float = DEFAULT_SMOOTH,
) -> DataFrame:
    """Evaluate each key's out-of-fold encoding as the sole predictor of the target, one row per ``key_name``.

    The metrics are ``n_rows``, ``n_fallback`` (rows that got the prior for lack of training data) and ``rmse``.
    Rows with the same value and fold share an encoding, so a value's squared error can be derived from its
    variance and per-fold counts and sums. One aggregation computes these without encoding any rows.
    """
    fold_aggs = []
    for held_out in (*range(n_folds), None):
        fold_target = F.when(F.col(fold_col).eqNullSafe(held_out), F.col(target))
        fold_aggs.append(
            F.struct(F.count(fold_target).alias("n"), F.sum(fold_target).alias("total"))
        )
    value_aggs = {
        "n_all": F.count(target),
        "total_all": F.sum(target),
        "variance": F.var_pop(target),
    }
    # An aggregation that spills sorts by its grouping keys, which is fast only if the first has high cardinality.
    grouped = melt_keys(train_df.dropna(subset=target), keys, target, fold_col).groupBy(
        F.xxhash64(*_MELTED_KEY_COLUMNS), *_MELTED_KEY_COLUMNS
    )
    value_stats = add_codegen_barrier(
        grouped.agg(*alias_columns(value_aggs), F.array(*fold_aggs).alias("folds"))
    )
    fold_stats = value_stats.select(
        *_MELTED_KEY_COLUMNS, *value_aggs, F.inline("folds")
    ).filter(F.col("n") > 0)

    n = F.col("n")
    total = F.col("total")
    mean = F.col("total_all") / F.col("n_all")
    oof_encoding = smooth_toward_prior(
        F.col("total_all") - total, F.col("n_all") - n, prior, smooth
    )
    bias = F.coalesce("history", number(prior)) - mean
    squared_error = n * (F.col("variance") + bias * bias) - 2 * bias * (
        total - n * mean
    )
    return aggregate_by(
        fold_stats.withColumn(
            "history", F.when(F.col(KEY_VALUE).isNotNull(), oof_encoding)
        ),
        KEY_NAME,
        n_rows=F.sum(n),
        n_fallback=F.sum(F.when(F.col("history").isNull(), n).otherwise(0)),
        rmse=F.sqrt(F.greatest(F.sum(squared_error), F.lit(0.0)) / F.sum(n)),
    )
