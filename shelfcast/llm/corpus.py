"""Corpus table readers, document keys, and helpers for joining results back to the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import table_path

KEY = "key"
KEY_TYPE = "struct<id: bigint, tag: bigint>"
NULL_ID_RANK = 2**63 - 1

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def limit_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and a batch of 10,000 documents is large.
    """
    if not spark.conf.get(BATCH_SETTING, None):
        spark.conf.set(BATCH_SETTING, str(DEFAULT_BATCH_BYTES))


def document_key(id_col: str, text_col: str) -> Column:
    """Build the key that identifies and orders a document: its id, plus a text hash for null or duplicate ids."""
    sort_id = F.coalesce(F.col(id_col).cast("bigint"), F.lit(NULL_ID_RANK))
    # Match the nullable fields of a materialised key, so joins need no cast and can reuse existing partitioning.
    return F.struct(
        sort_id.alias("id"), F.xxhash64(text_col, F.isnull(id_col)).alias("tag")
    ).cast(KEY_TYPE)


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only the ``key`` and ``text`` of each row."""
    return docs.select(
        document_key(id_col, text_col).alias(KEY), F.col(text_col).alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(
    docs: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a narrow table with at most one row per ``key``. It is the hash join's build side, so no text is sorted."""
    key_col = unique_column_name(docs, KEY)
    build_side = results.withColumnRenamed(KEY, key_col).hint("shuffle_hash")
    return (
        docs.drop(*build_side.columns)
        .join(build_side, key == F.col(key_col), how)
        .drop(key_col)
    )


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of an expensive struct expression to ``df`` as a column.

    Wrapping the struct in ``explode`` stops the optimiser from re-evaluating it for each reference in a filter.
    """
    struct_col = unique_column_name(df, "record")
    with_struct = df.withColumn(struct_col, F.explode(F.array(struct_expr)))
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Each task deduplicates before the shuffle, which limits skew from hot keys."""
    row_number_col = unique_column_name(df, "place")
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        df.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def find_duplicate_occurrences(
    occurrences: DataFrame, group_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Return all but the first row of each ``group_cols`` group, ordered by ``key`` and then ``position_col``.

    The first occurrences are aggregated and materialised. That leaves a plain shuffle join, in which
    adaptive query execution can split skewed partitions.
    """
    sort_key = F.struct(KEY, position_col)
    first_occurrences = occurrences.groupBy(*group_cols).agg(
        F.min(sort_key).alias("earliest"), F.count("*").alias("n")
    )
    duplicate_groups = materialize(first_occurrences.filter("n > 1").drop("n"))
    return (
        occurrences.join(duplicate_groups, list(group_cols))
        .filter(sort_key > F.col("earliest"))
        .drop("earliest")
    )
