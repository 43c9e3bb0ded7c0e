"""Scratch space in the cluster's shared checkpoint directory, where results survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet options for wide numeric tables. Codes and flags fit in this small dictionary. Continuous columns overflow
# it within their first page and fall back to plain encoding, avoiding a lookup in a large hash table for each value.
HIGH_CARDINALITY_WRITE_OPTIONS = {"parquet.dictionary.page.size": "4096"}

_app_scratch_dirs: dict[str, str] = {}
_current_scratch_dir: ContextVar[str | None] = ContextVar(
    "scratch_folder", default=None
)


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, which must be configured unless running in local mode.

    Also set it on the SparkContext if unset, because MLlib needs that to checkpoint long-running fits.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the enclosing ``temporary_scratch`` (or else the application) exits."""
    return f"{_current_scratch_dir.get() or _get_app_scratch_dir(spark)}/{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written within this context on exit. Anything needed later must be stored elsewhere."""
    with filesystem.new_folder_for_block(
        spark, resolve_checkpoint_dir(spark)
    ) as scratch_dir:
        token = _current_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _current_scratch_dir.reset(token)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = resolve_checkpoint_dir(spark)
    if checkpoint_dir not in _app_scratch_dirs:
        _app_scratch_dirs[checkpoint_dir] = filesystem.create_temp_dir(
            spark, checkpoint_dir
        )
    return _app_scratch_dirs[checkpoint_dir]


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate lineage, get size statistics and allow column pruning."""
    path = new_scratch_path(df.sparkSession)
    df.write.options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory. Useful in loops, as Spark can clean up superseded checkpoints."""
    resolve_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
