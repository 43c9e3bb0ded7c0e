"""File operations that the DataFrame API does not provide, for any file system that Spark can access."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size on disk of all files under ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def try_read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it is missing or unreadable (e.g. mid-overwrite)."""
    try:
        return read_text(spark, path) if is_file(spark, path) else ""
    except Py4JJavaError:
        return ""


def overwrite_text(spark: SparkSession, path: str, text: str) -> None:
    """Overwrite a small UTF-8 file. This is not atomic: readers may briefly see an empty file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory in ``parent`` that is deleted when the application exits."""
    path = _create_random_dir(spark, parent)
    fs, hadoop_path = _locate(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def new_folder_for_block(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named directory in ``parent`` that is deleted when the context exits."""
    path = _create_random_dir(spark, parent)
    fs, hadoop_path = _locate(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _create_random_dir(spark: SparkSession, parent: str) -> str:
    path = f"{parent}/shelfcast-{uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    return path
