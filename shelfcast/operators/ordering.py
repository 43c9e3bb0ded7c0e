"""Distributed running totals over groups of any size, used for exact ranks, quantiles and ordinal encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.scalar import alias_columns
from shelfcast.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """For each count column ``c``, add its exclusive running sum ``c_before`` and its group total ``c_total``.

    ``by`` must be non-null, and ``order_by`` must be unique within each group.

    A window over the group would sort all of it in one task. Instead, the rows are range-partitioned
    into roughly equal sizes, so a large group spans many partitions. Windows run within each partition,
    and only one subtotal per group and partition is needed to compute the offsets. The partitioned data
    is materialized because Spark resamples the range boundaries on every evaluation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_cols = [*by, "_range"]

    group_window = Window.partitionBy(*by)
    subtotals_df = partitioned_df.groupBy(partition_cols).agg(
        *(F.sum(col).alias(col) for col in count_cols)
    )
    offsets = {
        f"{col}_before": _exclusive_running_sum(col, group_window.orderBy("_range"))
        for col in count_cols
    }
    totals = {f"{col}_total": F.sum(col).over(group_window) for col in count_cols}

    partition_window = Window.partitionBy(partition_cols).orderBy(*order_by)
    local_sums = {
        f"_{col}_within": _exclusive_running_sum(col, partition_window)
        for col in count_cols
    }
    return (
        partitioned_df.withColumns(local_sums)
        .join(
            subtotals_df.select(
                *partition_cols, *alias_columns(offsets), *alias_columns(totals)
            ),
            partition_cols,
        )
        .withColumns(
            {
                offset_col: F.col(offset_col) + F.col(local_col)
                for offset_col, local_col in zip(offsets, local_sums)
            }
        )
        .drop("_range", *local_sums)
    )


def _exclusive_running_sum(col: str, window: WindowSpec) -> Column:
    return F.sum(col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(col)
