"""Helpers for specifying grouping keys and aggregating by them in wide or long format."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.scalar import ColumnOrName, cross_key, alias_columns
from shelfcast.sources.literal import create_literal_df

# A column name, a sequence of column names, or a mapping of alias to expression.
Keys = str | Sequence[str] | Mapping[str, Column]

KEY_NAME = "key_name"
KEY_VALUE = "key_value"


def normalise_keys(keys: Keys) -> dict[str, Column]:
    """Convert any key specification to a mapping of name to column expression."""
    if isinstance(keys, Mapping):
        return dict(keys)
    return {name: F.col(name) for name in ([keys] if isinstance(keys, str) else keys)}


def cross_keys(pairs: Iterable[tuple[str, str]]) -> dict[str, Column]:
    """Build a composite string key named ``a_x_b`` for each pair of columns."""
    return {"_x_".join(pair): cross_key(pair) for pair in pairs}


def aggregate_by(df: DataFrame, by: Keys, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, dropping groups with a missing key."""
    keys = normalise_keys(by)
    return (
        df.groupBy(*alias_columns(keys))
        .agg(*alias_columns(aggregates))
        .dropna(subset=list(keys))
    )


def melt_keys(df: DataFrame, keys: Keys, *id_cols: ColumnOrName) -> DataFrame:
    """Unpivot the keys into ``key_name`` and ``key_value``, producing one row per input row and key.

    Grouping by those two columns aggregates any number of separate keys in one scan and one shuffle.
    """
    string_keys = {
        name: expr.cast("string") for name, expr in normalise_keys(keys).items()
    }
    return df.unpivot(list(id_cols), alias_columns(string_keys), KEY_NAME, KEY_VALUE)


def add_missing_key_names(report_df: DataFrame, keys: Keys) -> DataFrame:
    """Add a row of nulls for each key that is absent from a report grouped by ``key_name``."""
    key_names_df = create_literal_df(
        report_df.sparkSession,
        [(name,) for name in normalise_keys(keys)],
        f"{KEY_NAME} string",
    )
    return key_names_df.join(report_df, KEY_NAME, "left")
