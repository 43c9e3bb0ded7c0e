"""Operators for wide DataFrames that avoid unpivoting and keep generated methods small enough to compile.

This module is pickled by value with its tasks, so executors do not need the library installed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.scalar import alias_columns, nan_to_null

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Item = TypeVar("Item")

# Spark only uses whole-stage codegen for aggregations whose buffer has at most 100 fields.
COLUMNS_PER_AGGREGATE = 10
# Approximate number of values, across all columns, that a task buffers before summarizing them.
VALUES_PER_CHUNK = 8_000_000

_NOOP_COALESCE_PARTITIONS = 1 << 24


def chunked(items: Sequence[Item], size: int) -> list[Sequence[Item]]:
    """Split ``items`` into consecutive chunks of at most ``size`` elements."""
    return [items[start : start + size] for start in range(0, len(items), size)]


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Start a new whole-stage codegen stage without changing the rows or their partitioning.

    Spark fuses adjacent operators into one method, and the JVM does not JIT-compile methods over 8,000 bytes, so they
    run several times slower. Codegen never crosses a ``coalesce``, and one with this many partitions is a no-op.
    """
    return df.coalesce(_NOOP_COALESCE_PARTITIONS)


def aggregate_columns(
    df: DataFrame,
    cols: Sequence[str],
    agg_fn: Callable[[Column], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``agg_fn`` aggregates per group and ``column`` index. Each column is read once, with NaN as null."""
    value_cols = [f"_value_{i}" for i in range(min(len(cols), COLUMNS_PER_AGGREGATE))]
    agg_structs = [
        F.struct(*alias_columns(agg_fn(nan_to_null(F.col(col).cast("double")))))
        for col in value_cols
    ]

    def aggregate_chunk(indices: range) -> DataFrame:
        values_df = df.select(*by, *(cols[i] for i in indices)).toDF(
            *by, *value_cols[: len(indices)]
        )
        agg_df = values_df.groupBy(*by).agg(
            F.array(*agg_structs[: len(indices)]).alias("_figures")
        )
        exploded_df = agg_df.select(
            *by, F.posexplode("_figures").alias("_slot", "_of_slot")
        )
        return exploded_df.select(
            *by, (F.col("_slot") + indices.start).alias("column"), "_of_slot.*"
        )

    chunk_dfs = map(aggregate_chunk, chunked(range(len(cols)), COLUMNS_PER_AGGREGATE))
    return reduce(lambda acc, chunk_df: acc.union(chunk_df), chunk_dfs)


def summarize_sorted(
    df: DataFrame,
    cols: Sequence[str],
    summarize: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``summarize`` to sorted chunks of each column, returning partial summaries tagged by ``column`` index.

    Every non-null, non-NaN value belongs to exactly one chunk, and no chunk is empty.
    """
    rows_per_chunk = VALUES_PER_CHUNK // (len(cols) or 1)

    def summarize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, rows_per_chunk):
            for col_index in range(len(cols)):
                values = np.concatenate(
                    [
                        batch.column(col_index).to_numpy(zero_copy_only=False)
                        for batch in chunk
                    ]
                )
                values = np.sort(values[~np.isnan(values)])
                if len(values):
                    summary = pa.record_batch(dict(summarize(values)))
                    yield summary.append_column(
                        "column", pa.array(np.full(len(summary), col_index, np.int32))
                    )

    numeric_df = df.select(
        *(F.col(col).cast("double").alias(f"_value_{i}") for i, col in enumerate(cols))
    )
    return numeric_df.mapInArrow(summarize_chunks, f"{schema}, `column` int")


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group batches into chunks of about ``n_rows`` rows. The yielded list is cleared before the next chunk is read."""
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= n_rows:
            yield chunk
            chunk.clear()
    if chunk:
        yield chunk
