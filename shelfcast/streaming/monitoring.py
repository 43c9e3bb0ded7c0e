"""Monitor an external cross-validation run by streaming its prediction log."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import FOLD, LABEL, MODEL, PREDICTION, ROW_ID, SEED
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.metrics import rmse
from shelfcast.plans.blending import read_labelled_rows
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.store import Store
from shelfcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    upsert_into_table,
)


def stream_fold_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of held-out RMSE per model, seed and fold, and return it.

    Duplicates can arrive arbitrarily late, so the key of every counted record stays in the state
    store. Records without a label or a prediction are dropped before the stateful deduplication.
    Labels are read once, when the stream starts.
    """
    fit_keys = [MODEL, SEED, FOLD]
    predictions_stream = read_stream(spark, data_dir, "fold_predictions", pace).dropna(
        subset=PREDICTION
    )
    with ready_to_join(
        read_labelled_rows(spark, data_dir).select(ROW_ID, LABEL), ROW_ID
    ) as labels_df:
        labelled_stream = _deduplicate_within_batches(predictions_stream).join(
            labels_df, ROW_ID
        )
        rmse_stream = rmse(
            labelled_stream.dropDuplicates([ROW_ID, *fit_keys]), by=fit_keys
        )
        return upsert_into_table(
            rmse_stream, fit_keys, Store.at(spark, output_dir), pace
        )


@contextmanager
def ready_to_join(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a snapshot of a table with a unique join key, which micro-batches can join without reshuffling it.

    It is broadcast if its measured size is small enough, and otherwise partitioned and sorted by the key and cached.
    """
    lookup = Lookup.store(table, key)
    if lookup.is_small:
        yield F.broadcast(lookup.table)
        return
    cached_df = (
        lookup.table.repartition(get_shuffle_partitions(table.sparkSession), key)
        .sortWithinPartitions(key)
        .persist()
    )
    try:
        # Spark only knows the partitioning of a cached table once the cache is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side aggregation and would shuffle all duplicates of a row to one task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)
