"""Near-duplicate detection: circulant MinHash, LSH banding, exact verification and connected components.

Documents with identical shingle sets are represented by the one with the smallest key. Representatives that share
a bucket are candidates. Their full shingle sets are compared in bounded-size tiles (see ``neighbourhoods``), and
each tile emits only the edges of a spanning forest.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import with_component_roots
from shelfcast.llm.corpus import (
    KEY,
    join_results,
    document_key,
    limit_batches,
    deduplicate_by_key,
    unique_column_name,
)
from shelfcast.llm.minhash import EDGES_SCHEMA, SKETCHES_SCHEMA, MinHash
from shelfcast.llm.neighbourhoods import (
    BLOCK_SIZE,
    JaccardComparator,
    component_columns,
    find_verified_components,
)
from shelfcast.sources.scratch import materialize


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    block_size: int = BLOCK_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept``, reading only the id and text columns.

    Two documents share an edge if the Jaccard similarity of their full shingle sets is at least the threshold.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document. Null or empty
    texts have no shingles and no edges. Null ids sort last, so ``component_id`` is null only if all ids in the
    component are null. Ties between different texts with the same id are broken by hash. Duplicate rows get the same
    result. Empty input produces empty output. ``block_size``, the number of texts compared at a time, affects only
    performance.
    """
    with_roots = _assign_components(docs, minhash, block_size, id_col, text_col)
    return with_roots.select(
        F.col("id").alias(id_col), "n_shingles", *component_columns()
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    block_size: int = BLOCK_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` flags as kept, with all columns. Repeated rows are deduplicated."""
    duplicates = _assign_components(docs, minhash, block_size, id_col, text_col).filter(
        F.col("root") != F.col(KEY)
    )
    key_col = unique_column_name(docs, KEY)
    distinct_docs = deduplicate_by_key(
        docs.withColumn(key_col, document_key(id_col, text_col)), key_col
    )
    return join_results(
        distinct_docs, F.col(key_col), duplicates.select(KEY).distinct(), "left_anti"
    ).drop(key_col)


def _assign_components(
    docs: DataFrame, minhash: MinHash, block_size: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``id``, ``key`` and ``n_shingles``, with the smallest key in its component as ``root``."""
    limit_batches(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).cast("bigint"), document_key(id_col, text_col), text_col
    ).toDF("id", KEY, "text")
    sketches = materialize(texts.mapInArrow(minhash.sketches, SKETCHES_SCHEMA))
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    representatives = materialize(
        by_digest.agg(F.min(KEY).alias(KEY), F.any_value("buckets").alias("buckets"))
    )

    def find_edges(tiled: DataFrame) -> DataFrame:
        return (
            tiled.repartition("tile")
            .sortWithinPartitions("tile", KEY)
            .mapInArrow(minhash.links, EDGES_SCHEMA)
        )

    @F.arrow_udf("array<bigint>")
    def shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view("int64") for hashes in minhash.shingle_sets(batch)],
            pa.list_(pa.int64()),
        )

    comparator = JaccardComparator(
        shingles("text"), minhash.threshold, F.octet_length("text"), find_edges
    )
    bucket_entries = representatives.select(KEY, F.explode("buckets").alias("bucket"))
    contents = deduplicate_by_key(texts, KEY)
    components = find_verified_components(
        bucket_entries, contents.drop("id"), comparator, block_size
    )
    roots = with_component_roots(representatives, KEY, components)
    with_roots = sketches.drop("buckets").join(
        roots.select("digest", "root"), "digest", "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", KEY))
