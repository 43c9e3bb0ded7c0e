"""Conversions of ``features`` between arrays and MLlib vectors, and a Parquet layout that reads back as vectors.

MLlib makes several passes over its input in each fit, and ``array_to_vector`` boxes every value on every pass.
"""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.columns import FEATURES
from shelfcast.functions.scalar import alias_columns
from shelfcast.sources.scratch import HIGH_CARDINALITY_WRITE_OPTIONS, new_scratch_path

_DENSE_VECTOR_TYPE = 1
_HAS_FEATURES = f"_has_{FEATURES}"


def feature_vector(df: DataFrame) -> Column:
    """Return the ``features`` column as an MLlib vector."""
    return F.col(FEATURES) if _has_vectors(df) else array_to_vector(F.col(FEATURES))


def feature_array(df: DataFrame) -> Column:
    """Return the ``features`` column as an array."""
    if not _has_vectors(df):
        return F.col(FEATURES)
    struct = F.unwrap_udt(FEATURES)
    return F.when(
        struct["type"] != _DENSE_VECTOR_TYPE, vector_to_array(F.col(FEATURES))
    ).otherwise(struct["values"])


def has_features(df: DataFrame) -> Column:
    """Return whether ``features`` is non-null, using the stored flag if present so counts need not scan the vectors."""
    return (
        F.col(_HAS_FEATURES) if _HAS_FEATURES in df.columns else F.isnotnull(FEATURES)
    )


def to_vector_layout(df: DataFrame) -> tuple[DataFrame, StructType]:
    """Convert feature arrays to the Parquet layout of dense vectors, and return the result with its read schema.

    Single-precision values are written unchanged and widened to double on read.
    """
    df, udt_schema = (
        df.withColumn(_HAS_FEATURES, F.isnotnull(FEATURES)),
        VectorUDT.sqlType(),
    )
    header = {"type": _DENSE_VECTOR_TYPE, "size": None, "indices": None}
    literals = {
        name: F.lit(value).cast(udt_schema[name].dataType)
        for name, value in header.items()
    }
    fields = [
        StructField(FEATURES, VectorUDT()) if field.name == FEATURES else field
        for field in df.schema
    ]
    struct = F.when(
        F.col(FEATURES).isNotNull(),
        F.struct(*alias_columns(literals), F.col(FEATURES).alias("values")),
    )
    return df.withColumn(FEATURES, struct), StructType(fields)


def materialize_as_vectors(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back with ``features`` as vectors."""
    (struct_df, schema), path = to_vector_layout(df), new_scratch_path(df.sparkSession)
    struct_df.write.options(**HIGH_CARDINALITY_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def _has_vectors(df: DataFrame) -> bool:
    return isinstance(df.schema[FEATURES].dataType, VectorUDT)
