"""Read input tables as file streams, and write streams to tables with checkpointing to recover from restarts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import filesystem
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.store import Store
from shelfcast.sources.tables import SCHEMAS, table_path, replace_nan_with_null

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a streaming query.

    Each micro-batch reads up to ``max_batch_bytes``, but always at least one file. If ``poll_seconds`` is set,
    the query polls for new files at that interval. Otherwise it stops after processing all available input.
    """

    max_batch_bytes: int = 4 << 30
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, trigger: TriggerConfig
) -> DataFrame:
    """Read an input table as a stream with its declared schema, replacing NaN with null."""
    path = table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob that matches it.
        path = table_path(data_dir, f"{{{name}}}")
    # By default Spark ignores files over a week older than the newest one, which could drop late-arriving data.
    reader = spark.readStream.options(
        maxBytesPerTrigger=trigger.max_batch_bytes, maxFileAge="36500d"
    )
    return replace_nan_with_null(reader.schema(SCHEMAS[name]).parquet(path))


def append_to_table(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    store: Store,
    trigger: TriggerConfig,
) -> DataFrame:
    """Append each transformed micro-batch to ``table`` exactly once, and return the table when the stream ends.

    ``transform`` receives batch DataFrames, so it can choose join strategies based on each batch's size and hot keys.
    """
    table = store / "table"
    last_committed_batch_id = (
        table.current().notes["batch_id"] if table.exists() else -1
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > last_committed_batch_id:
            table.build(lambda: transform(batch_df), batch_id=batch_id)

    run_foreach_batch(stream, append_batch, store, trigger)
    return table.read_appended() if table.exists() else transform(_empty_like(stream))


def upsert_into_table(
    agg_stream: DataFrame, keys: Sequence[str], store: Store, trigger: TriggerConfig
) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into ``table``, and return the table when the stream ends."""
    table = KeyedTable(store / "table", keys)
    run_foreach_batch(
        agg_stream, lambda batch_df, _: table.upsert(batch_df), store, trigger
    )
    return table.read() if table.exists() else _empty_like(agg_stream)


def run_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    store: Store,
    trigger: TriggerConfig,
) -> None:
    """Call ``batch_fn`` with each micro-batch's new and updated rows and ID. A restart may replay the last batch."""
    trigger_args = (
        {"processingTime": f"{trigger.poll_seconds} seconds"}
        if trigger.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(batch_fn)
        .trigger(**trigger_args)
    )
    with _default_to_rocksdb(store.spark):
        query = writer.start(checkpointLocation=(store / "checkpoint").path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _empty_like(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema)


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless one is configured, since state in these queries never expires."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
