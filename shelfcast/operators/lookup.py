"""Join per-key aggregates back to the source rows, at any key cardinality or skew.

Every group-wise operator aggregates first and then joins here, because a window would put a whole
group into one task. Each lookup is materialized, and its measured size determines the join strategy:

- A small lookup is broadcast, so the source rows are not shuffled.
- A large lookup joined to few rows is first filtered to their keys, so the full lookup is never shuffled.
- Otherwise both sides are shuffled, and each hot key is salted in proportion to its frequency. A shuffle hash
  join avoids the sort if the lookup exceeds the broadcast limit but each of its partitions does not.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from shelfcast.concurrency import parallel_map
from shelfcast.functions.aggregates import get_out_of_fold_stat, get_all_folds_stat
from shelfcast.operators.keys import (
    KEY_NAME,
    KEY_VALUE,
    Keys,
    aggregate_by,
    normalise_keys,
)
from shelfcast.operators.rows import split_rows
from shelfcast.operators.skew import (
    find_hot_keys,
    null_safe_left_join,
    salted_left_join,
)
from shelfcast.operators.wide import add_codegen_barrier, chunked
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import new_scratch_path

BROADCAST_SETTING = "spark.shelfcast.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
# Cap on total broadcast size per ``join_lookups`` call, as a multiple of the per-lookup limit.
# All of a call's broadcast lookups are held in memory at once.
BROADCAST_BUDGET = 4
# Maximum broadcast joins per generated method, so that the code for wide rows stays small enough for the JVM to compile.
JOINS_PER_METHOD = 4

# In-memory size of a row that contains only a key hash.
_HASH_ROW_BYTES = 16


@dataclass(frozen=True, eq=False)
class Lookup:
    """A materialized table with at most one row per key, along with its row count and in-memory size.

    ``keys`` maps each key column of the table to the expression that computes it from a source row.
    Joins are null-safe, so a null key matches only if the table has a row for it.
    """

    table: DataFrame
    keys: dict[str, Column]
    n_entries: int = 0
    n_bytes: int = 0
    is_over_budget: bool = False

    @classmethod
    def store(cls, table: DataFrame, by: Keys, path: str | None = None) -> Lookup:
        """Write a table to ``path`` (scratch storage by default), collecting size metrics during the write."""
        spark = table.sparkSession
        path = path or new_scratch_path(table.sparkSession)
        sizes = Observation()
        _observe_sizes(table, sizes, {"size": F.lit(True)}).write.parquet(path)
        return cls(
            spark.read.schema(table.schema).parquet(path),
            normalise_keys(by),
            *sizes.get["size"],
        )

    @classmethod
    def learn(cls, df: DataFrame, by: Keys, **aggregates: Column) -> Lookup:
        """Aggregate ``df`` by key and materialize the result as a lookup."""
        return cls.store(aggregate_by(df, by, **aggregates), by)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, by: Keys, description: dict[str, Any]
    ) -> Lookup:
        """Load a lookup from Parquet, using the schema and size recorded in its ``description``."""
        table = spark.read.schema(StructType.fromJson(description["schema"])).parquet(
            path
        )
        return cls(
            table, normalise_keys(by), description["n_entries"], description["n_bytes"]
        )

    @property
    def description(self) -> dict[str, Any]:
        """The table's schema and size as JSON-serializable metadata."""
        return {
            "schema": self.table.schema.jsonValue(),
            "n_entries": self.n_entries,
            "n_bytes": self.n_bytes,
        }

    @property
    def is_small(self) -> bool:
        """Whether the table is within both the session's broadcast limit and the broadcast budget."""
        return not self.is_over_budget and self._may_broadcast(self.n_bytes)

    @property
    def fits_only_in_shares(self) -> bool:
        """Whether the table exceeds the broadcast limit but each of its evenly sized shuffle partitions does not."""
        partition_bytes = (
            self.n_bytes // get_shuffle_partitions(self.table.sparkSession) + 1
        )
        return self._may_broadcast(partition_bytes) and not self._may_broadcast(
            self.n_bytes
        )

    def over_all_folds(self) -> DataFrame:
        """Return the table with each ``out_of_fold_stats`` array, including map values, reduced to its all-folds entry.

        These are the statistics that apply to rows without a fold.
        """
        all_folds_exprs = {}
        for field in self.table.schema:
            if isinstance(field.dataType, ArrayType):
                all_folds_exprs[field.name] = get_all_folds_stat(field.name)
            elif isinstance(field.dataType, MapType) and isinstance(
                field.dataType.valueType, ArrayType
            ):
                all_folds_exprs[field.name] = F.transform_values(
                    field.name, lambda _, array: get_all_folds_stat(array)
                )
        return self.table.withColumns(all_folds_exprs)

    def narrowed_to(self, df: DataFrame, n_rows: int) -> Lookup:
        """Filter the lookup to the key hashes in ``df`` with a broadcast semi-join.

        The lookup is returned unchanged unless the hashes can be broadcast and ``n_rows`` is at most half its row count.
        """
        if 2 * n_rows > self.n_entries or not self._may_broadcast(
            n_rows * _HASH_ROW_BYTES
        ):
            return self
        key_hashes_df = F.broadcast(
            df.select(F.xxhash64(*self.keys.values()).alias("_asked"))
        )
        return Lookup.store(
            self.table.join(
                key_hashes_df, F.xxhash64(*self.keys) == F.col("_asked"), "left_semi"
            ),
            self.keys,
        )

    def _may_broadcast(self, n_bytes: int) -> bool:
        return n_bytes <= int(
            self.table.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
            )
        )


def materialize_by_key_name(
    melted_df: DataFrame, keys: Mapping[str, Keys], columns: Mapping[str, list]
) -> dict[str, Lookup]:
    """Write a table partitioned by ``key_name`` and return a lookup per partition, with its own ``columns`` and ``keys``."""
    spark = melted_df.sparkSession
    path = new_scratch_path(melted_df.sparkSession)
    sizes = Observation()
    partition_filters = {name: F.col(KEY_NAME) == name for name in keys}
    _observe_sizes(melted_df, sizes, partition_filters).write.partitionBy(
        KEY_NAME
    ).parquet(path)
    stored_df = spark.read.schema(melted_df.schema).parquet(path)
    size_metrics = sizes.get
    return {
        name: Lookup(
            stored_df.filter(partition_filters[name]).select(columns[name]),
            normalise_keys(by),
            *size_metrics[name],
        )
        for name, by in keys.items()
    }


def lookups_by_key_name(melted_df: DataFrame, keys: Keys) -> dict[str, Lookup]:
    """Split aggregated ``melt_keys`` output into one lookup per key, renaming each column ``c`` to ``<key>_c``."""
    stat_cols = [
        name for name in melted_df.columns if name not in (KEY_NAME, KEY_VALUE)
    ]
    string_keys = {
        key: {key: expr.cast("string")} for key, expr in normalise_keys(keys).items()
    }
    columns = {
        key: [
            F.col(KEY_VALUE).alias(key),
            *(F.col(c).alias(f"{key}_{c}") for c in stat_cols),
        ]
        for key in string_keys
    }
    return materialize_by_key_name(melted_df, string_keys, columns)


def join_lookups(df: DataFrame, *lookups: Lookup, fold: str | None = None) -> DataFrame:
    """Left join the non-key columns of each lookup to ``df``. Unmatched rows get nulls.

    If a ``fold`` column is given, each ``out_of_fold_stats`` array is reduced to the entry for the row's fold.
    To keep the shuffled rows narrow, large lookups are joined first, in ascending order of column count.
    """
    lookups = _apply_broadcast_budget(lookups)
    small_lookups = [lookup for lookup in lookups if lookup.is_small]
    large_lookups = sorted(
        (lookup for lookup in lookups if lookup not in small_lookups),
        key=lambda lookup: len(lookup.table.columns),
    )
    joined_df = _join_large_lookups(df, large_lookups, fold) if large_lookups else df
    if len(lookups) <= JOINS_PER_METHOD:
        return _join_small_lookups(joined_df, small_lookups, fold)
    for batch in chunked(small_lookups, JOINS_PER_METHOD):
        joined_df = _join_small_lookups(add_codegen_barrier(joined_df), batch, fold)
    return add_codegen_barrier(joined_df)


def join_lookup_where(df: DataFrame, predicate: Column, lookup: Lookup) -> DataFrame:
    """Join ``lookup`` to the rows that satisfy ``predicate``. Other rows are never shuffled and may get nulls."""
    if lookup.is_small:
        return join_lookups(df, lookup)
    selected_df, remaining_df = split_rows(df, predicate)
    return join_lookups(selected_df, lookup).unionByName(
        remaining_df, allowMissingColumns=True
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row in ``keys_df``. A small key set avoids shuffling ``df``."""
    key_lookup = Lookup.store(
        keys_df.distinct().withColumn("_is_wanted", F.lit(True)), keys_df.columns
    )
    return join_lookups(df, key_lookup).filter("_is_wanted").drop("_is_wanted")


def _apply_broadcast_budget(lookups: tuple[Lookup, ...]) -> tuple[Lookup, ...]:
    """Mark the largest lookups as over budget until the rest fit within ``BROADCAST_BUDGET``."""
    sorted_lookups = sorted(lookups, key=lambda lookup: lookup.n_bytes)
    budget_usage = dict(
        zip(
            sorted_lookups,
            accumulate(lookup.n_bytes // BROADCAST_BUDGET for lookup in sorted_lookups),
        )
    )
    return tuple(
        replace(lookup, is_over_budget=not lookup._may_broadcast(budget_usage[lookup]))
        for lookup in lookups
    )


def _join_small_lookups(
    df: DataFrame, lookups: list[Lookup], fold: str | None
) -> DataFrame:
    for lookup in lookups:
        df = null_safe_left_join(df, *_prepare_join(lookup))
    return _select_fold_entries(df, lookups, fold)


def _join_large_lookups(
    df: DataFrame, lookups: list[Lookup], fold: str | None
) -> DataFrame:
    """Join large lookups, profiling all join keys on the input ``df`` so that no join runs just to plan the next."""
    n_rows = df.count()

    def plan_join(lookup: Lookup) -> tuple[Lookup, DataFrame | None]:
        filtered_lookup = lookup.narrowed_to(df, n_rows)
        return filtered_lookup, (
            None
            if filtered_lookup.is_small
            else find_hot_keys(df, lookup.keys.values(), n_rows)
        )

    joined_df = df
    for lookup, hot_keys_df in parallel_map(plan_join, lookups):
        use_shuffle_hash = lookup.fits_only_in_shares
        joined_df = _select_fold_entries(
            salted_left_join(
                joined_df, *_prepare_join(lookup), hot_keys_df, use_shuffle_hash
            ),
            [lookup],
            fold,
        )
    return joined_df


def _prepare_join(lookup: Lookup) -> tuple[DataFrame, dict[str, Column]]:
    """Return the table with its keys aliased to avoid name collisions, and the source expression for each alias."""
    key_aliases = {name: f"_key_{name}" for name in lookup.keys}
    table = lookup.table.withColumnsRenamed(key_aliases)
    return F.broadcast(table) if lookup.is_small else table, {
        key_aliases[name]: key for name, key in lookup.keys.items()
    }


def _select_fold_entries(
    df: DataFrame, lookups: list[Lookup], fold: str | None
) -> DataFrame:
    array_cols = [
        name
        for lookup in lookups
        for name, dtype in lookup.table.dtypes
        if dtype.startswith("array")
    ]
    return (
        df.withColumns({name: get_out_of_fold_stat(name, fold) for name in array_cols})
        if fold and array_cols
        else df
    )


def _observe_sizes(
    table: DataFrame, sizes: Observation, filters: Mapping[str, Column]
) -> DataFrame:
    """Observe the row count and in-memory size per filter, estimated as 8 bytes per value plus variable-length data."""

    def build_size_sql(field_path: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            return " + ".join(
                [
                    "16",
                    *(
                        build_size_sql(f"{field_path}.`{field.name}`", field.dataType)
                        for field in data_type
                    ),
                ]
            )
        if isinstance(data_type, ArrayType):
            return f"24 + 8 * coalesce(array_size({field_path}), 0)"
        if isinstance(data_type, MapType):
            entry_size_sql = f"{build_size_sql('entry.key', data_type.keyType)} + {build_size_sql('entry.value', data_type.valueType)}"
            return f"24 + coalesce(aggregate(map_entries({field_path}), 0, (so_far, entry) -> so_far + {entry_size_sql}), 0)"
        return (
            f"16 + coalesce(octet_length({field_path}), 0)"
            if isinstance(data_type, StringType)
            else "8"
        )

    row_size_sql = " + ".join(
        build_size_sql(f"`{field.name}`", field.dataType)
        for field in table.schema
        if field.name != KEY_NAME
    )
    # Observed expressions are interpreted, so compute row sizes in a preceding projection that uses codegen.
    n_bytes = {
        name: F.when(predicate, F.col("_n_bytes"))
        for name, predicate in filters.items()
    }
    metrics = [
        F.struct(F.count(n), F.coalesce(F.sum(n), F.lit(0))).alias(name)
        for name, n in n_bytes.items()
    ]
    return (
        table.withColumn("_n_bytes", F.expr(f"8 + {row_size_sql}"))
        .observe(sizes, *metrics)
        .drop("_n_bytes")
    )
