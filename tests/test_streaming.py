"""Test that streaming results match batch results regardless of batch size, arrival order, restarts and crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.sources.store import Store
from shelfcast.streaming import lookups, monitoring
from shelfcast.streaming.runner import TriggerConfig
from tests.awkward_tables import make_edge_case_tables
from tests.support import add_table_file, write_tables

ONE_FILE_PER_BATCH = TriggerConfig(max_batch_bytes=1)


def prepare_stream_inputs(data_dir, stream_table, n_files):
    tables = make_edge_case_tables()
    rows = tables.pop(stream_table)
    return write_tables(data_dir, tables), [
        rows[part::n_files] for part in reversed(range(n_files))
    ]


def test_correction_fully_retracts_replaced_row(spark, tmp_path):
    def row(row_id, item, sales):
        return {
            "update_id": row_id,
            "row_id": row_id,
            "item_identifier": item,
            "item_outlet_sales": sales,
        }

    train = [row(1, "kept", 0.25), row(2, "kept", 1e300), row(3, "emptied", 7.0)]
    data_dir = write_tables(
        tmp_path,
        {
            "train_rows": train,
            "train_updates": [row(2, "kept", 0.75), row(3, None, 0.5)],
        },
    )
    assert lookups.stream_refresh_item_encoding(spark, data_dir).collect() == [
        ("kept", 2, 0.5, 0.5)
    ]


def test_late_file_with_old_mtime_is_not_dropped(spark, tmp_path):
    row = {"row_id": 1, "item_outlet_sales": 3.0}
    add_table_file(tmp_path, "train_rows", [row])
    lookups.stream_target_table(spark, str(tmp_path), str(tmp_path / "out"))
    os.utime(add_table_file(tmp_path, "train_rows", [row]), (1e9, 1e9))
    assert lookups.stream_target_table(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect() == [("nan_nan", 2, 3.0)]


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path):
    output = Store(spark, str(tmp_path / "out"))
    table = output / "table"
    add_table_file(tmp_path, "train_rows", [{"row_id": 0, "item_outlet_sales": 3.0}])
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            lookups.stream_target_table,
            spark,
            str(tmp_path),
            output.path,
            TriggerConfig(poll_seconds=1),
        )
        while not (table.exists() or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            add_table_file(
                tmp_path, "train_rows", [{"row_id": 1, "item_outlet_sales": 5.0}]
            )
            while table.current().number < 2 and not job.done():
                time.sleep(0.1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert job.result().collect() == [("nan_nan", 2, 4.0)]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "train_rows.parquet").mkdir()
    assert lookups.stream_target_table(spark, str(tmp_path)).collect() == []


def test_stream_static_join_does_not_reread_or_reshuffle_large_labels(
    spark, tmp_path, as_if_large
):
    spark.range(0, 1000, 7, 2).write.parquet(str(tmp_path / "entries"))
    entries = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "entries"))
    )
    with monitoring.ready_to_join(
        spark.range(500).selectExpr("id", "id / 2 AS label"), "id"
    ) as labels:
        writer = (
            entries.join(labels, "id")
            .writeStream.format("memory")
            .queryName("labelled_entries")
        )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "progress")
        )
        query.awaitTermination()
        plan_above_scan, cache_scan, _ = query._jsq.explainInternal(False).partition(
            "InMemoryTableScan"
        )
    assert (
        cache_scan and plan_above_scan.count("Exchange") == 1 and not labels.is_cached
    )
    assert sorted(spark.table("labelled_entries").collect()) == [
        (i, i / 2) for i in range(0, 500, 7)
    ]
