"""Incrementally update smoothed target encoding lookups as labelled rows and corrections arrive.

Only counts and sums are stored per key. Every row changes the prior, and therefore every key's
encoding, so encodings are computed at read time. Each batch then only writes the keys it affects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ROW_ID
from shelfcast.functions.aggregates import smooth_toward_prior
from shelfcast.functions.scalar import (
    ColumnOrName,
    cross_key,
    alias_columns,
    number,
    safe_divide,
)
from shelfcast.operators.lookup import filter_by_keys
from shelfcast.plans.corrections import TrainingTable
from shelfcast.plans.recipe import ITEM, OUTLET_TYPE, SALES, SMOOTHING
from shelfcast.sources.keyed_table import KeyedTable, rows_without_keys
from shelfcast.sources.scratch import materialize, temporary_scratch
from shelfcast.sources.store import Store
from shelfcast.sources.tables import read_table
from shelfcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_foreach_batch,
    upsert_into_table,
)


def stream_target_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the target encoding lookup by item and outlet type from a stream of labelled rows, and return it."""
    train_stream = read_stream(spark, data_dir, "train_rows", pace)
    totals_stream = _aggregate_sales(
        train_stream, cross_key([ITEM, OUTLET_TYPE]).alias("cross_key")
    )
    totals_df = upsert_into_table(
        totals_stream, ["cross_key"], Store.at(spark, output_dir), pace
    )
    return _with_target_encoding(totals_df).select("cross_key", "n_sales", "encoding")


def stream_refresh_item_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the target encoding lookup by item from a stream of training table corrections, and return it."""
    store = Store.at(spark, output_dir)
    item_sales = ItemSalesState.open(store, read_table(spark, data_dir, "train_rows"))
    updates_stream = read_stream(spark, data_dir, "train_updates", pace)
    run_foreach_batch(
        updates_stream, lambda batch_df, _: item_sales.apply(batch_df), store, pace
    )
    return item_sales.read()


@dataclass(frozen=True)
class ItemSalesState:
    """Sales totals per item, and the current training rows (``ledger``) they are aggregated from."""

    ledger: TrainingTable
    totals: KeyedTable

    @classmethod
    def open(cls, store: Store, initial_df: DataFrame) -> ItemSalesState:
        """Open both tables in ``store``, initializing them from ``initial_df`` if they do not exist."""
        ledger = TrainingTable.open(
            store / "ledger", initial_df.select(ROW_ID, ITEM, SALES), ITEM
        )
        totals = KeyedTable(store / "table", [ITEM])
        if not totals.exists():
            totals.upsert(_aggregate_sales(ledger.read(), ITEM))
        return cls(ledger, totals)

    def apply(self, updates_df: DataFrame) -> None:
        """Apply a batch of updates, recomputing the totals of every item that gains or loses a row.

        Recomputing avoids the floating-point error that subtracting replaced values would introduce.
        Totals are written before the ledger to keep replays idempotent: after a crash between the two
        writes, the replayed batch detects the same changes and writes the same totals.
        """
        previous_item_col = f"previous_{ITEM}"
        with temporary_scratch(updates_df.sparkSession):
            changes_df = materialize(self.ledger.changes(updates_df, previous=[ITEM]))
            upserts_df = changes_df.drop(previous_item_col)
            affected_keys_df = changes_df.select(
                F.explode(F.array(ITEM, previous_item_col)).alias(ITEM)
            )
            existing_df = filter_by_keys(
                self.ledger.table.read(around=affected_keys_df), affected_keys_df
            )
            unchanged_df = rows_without_keys(existing_df, upserts_df.select(ROW_ID))
            # Add placeholder rows for the affected items so that an item with no remaining rows is reset to zero.
            merged_df = unchanged_df.unionByName(upserts_df).unionByName(
                affected_keys_df, allowMissingColumns=True
            )
            self.totals.upsert(_aggregate_sales(merged_df, ITEM))
            self.ledger.table.upsert(upserts_df)

    def read(self) -> DataFrame:
        """Return ``n_sales``, ``mean_sales`` and the smoothed ``encoding`` for each item with at least one row."""
        items_df = _with_target_encoding(self.totals.read()).filter(
            F.isnotnull(ITEM) & (F.col("n_rows") > 0)
        )
        return items_df.select(
            ITEM,
            "n_sales",
            safe_divide("total_sales", "n_sales").alias("mean_sales"),
            "encoding",
        )


def _aggregate_sales(df: DataFrame, key: ColumnOrName) -> DataFrame:
    """Aggregate counts and total sales by key. Null keys are included because their sales contribute to the prior."""
    agg_exprs = {
        "n_rows": F.count(ROW_ID),
        "n_sales": F.count(SALES),
        "total_sales": F.sum(SALES),
    }
    return df.groupBy(key).agg(*alias_columns(agg_exprs))


def _with_target_encoding(totals_df: DataFrame) -> DataFrame:
    prior = totals_df.agg(safe_divide(F.sum("total_sales"), F.sum("n_sales"))).first()[
        0
    ]
    encoding = smooth_toward_prior(
        F.col("total_sales"), F.col("n_sales"), prior, SMOOTHING
    )
    return totals_df.withColumn("encoding", F.coalesce(encoding, number(prior)))
