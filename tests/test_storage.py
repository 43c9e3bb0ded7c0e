"""Tests for published results, keyed tables and scratch storage, including interrupted writes."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelfcast.concurrency import parallel_map
from shelfcast.sources import filesystem
from shelfcast.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    resolve_checkpoint_dir,
    materialize,
    temporary_scratch,
)
from shelfcast.sources.store import VERSION_POINTER_FILE, Store
from shelfcast.sources.tables import read_table
from shelfcast.streaming.lookups_sql import CORRECTED_ITEM_LOOKUP


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_rerun_replaces_result_and_preserves_unrelated_files(spark, store):
    store.write(spark.range(3))
    unrelated_file = Path(store.path) / "notes.txt"
    unrelated_file.write_text("kept")
    store.write(spark.range(5), origin="second")
    assert (store.read().count(), store.current().notes["origin"]) == (5, "second")
    assert unrelated_file.read_text() == "kept"


def test_uncommitted_write_is_ignored(spark, store):
    def write_then_fail(path):
        spark.range(9).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.publish(write_then_fail)
    with pytest.raises(FileNotFoundError):
        store.read()
    assert store.read_or_build(lambda: spark.range(3)).count() == 3
    with pytest.raises(InterruptedError):
        store.publish(write_then_fail)
    assert store.read_or_build(lambda: spark.range(7)).count() == 3


@pytest.mark.parametrize("left_behind", ["v000001", ""])
def test_store_updates_version_pointer_and_tolerates_stale_or_empty_pointer(
    store, left_behind
):
    pointer = Path(store.path) / VERSION_POINTER_FILE
    for step in range(3):
        store.publish(step=step)
    assert pointer.read_text() == Path(store.current().path).name == "v000003"
    filesystem.overwrite_text(store.spark, str(pointer), left_behind)
    assert (store.current().notes, store.publish().number) == ({"step": 2}, 4)


def test_filesystem_calls_per_batch_stay_constant(store, monkeypatch):
    locate, calls = filesystem._locate, []
    store.publish()
    monkeypatch.setattr(
        filesystem,
        "_locate",
        lambda spark, path: calls[-1].append(path) or locate(spark, path),
    )
    monkeypatch.delattr(filesystem, "list_names")
    for batch_id in range(50):
        calls.append([])
        assert store.publish(batch_id=batch_id) == store.current()
    assert len(set(map(len, calls))) == 1


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = resolve_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_scratch_deletes_only_its_own_files(spark):
    def is_on_disk(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        (inner_df,) = parallel_map(materialize, [spark.range(3)])
        assert is_on_disk(inner_df)
    assert is_on_disk(outer_df) and not is_on_disk(inner_df)


def make_session_stub(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_requires_shared_checkpoint_dir():
    session, checkpoint_dirs = make_session_stub(
        "yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert [resolve_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        resolve_checkpoint_dir(make_session_stub("yarn", {})[0])


def test_parallel_map_preserves_order_and_inherits_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("caller", "test")
    try:
        actual = parallel_map(
            lambda item: (item, context.getLocalProperty("caller")), range(5), limit=2
        )
    finally:
        context.setLocalProperty("caller", None)
    assert actual == [(item, "test") for item in range(5)]
