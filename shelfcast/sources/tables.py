"""Input tables and their declared schemas. Each table is stored as ``<name>.parquet``, a file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfcast.functions.scalar import nan_to_null


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_UNLABELLED_FIELDS = {
    "item_identifier": StringType(),
    "item_weight": DoubleType(),
    "item_fat_content": StringType(),
    "item_visibility": DoubleType(),
    "item_type": StringType(),
    "item_mrp": DoubleType(),
    "outlet_identifier": StringType(),
    "outlet_establishment_year": IntegerType(),
    "outlet_size": StringType(),
    "outlet_location_type": StringType(),
    "outlet_type": StringType(),
}
_LABELLED_FIELDS = {**_UNLABELLED_FIELDS, "item_outlet_sales": DoubleType()}
_CSV_LINES_SCHEMA = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)

UNLABELLED_SCHEMA = _build_schema(**_UNLABELLED_FIELDS)
LABELLED_SCHEMA = _build_schema(**_LABELLED_FIELDS)

SCHEMAS = {
    "train_rows": _build_schema(row_id=LongType(), **_LABELLED_FIELDS),
    "score_rows": _build_schema(row_id=LongType(), **_UNLABELLED_FIELDS),
    "train_updates": _build_schema(
        update_id=LongType(),
        row_id=LongType(),
        reported_at=TimestampType(),
        **_LABELLED_FIELDS,
    ),
    "train_csv_lines": _CSV_LINES_SCHEMA,
    "score_csv_lines": _CSV_LINES_SCHEMA,
    "blend_rows": _build_schema(
        row_id=LongType(),
        is_train=BooleanType(),
        item_identifier=StringType(),
        outlet_identifier=StringType(),
        item_outlet_sales=DoubleType(),
    ),
    "fold_predictions": _build_schema(
        row_id=LongType(),
        model_name=StringType(),
        random_state=IntegerType(),
        fold=IntegerType(),
        prediction=DoubleType(),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since all operators expect missing values to be null."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, replacing NaN with null."""
    return replace_nan_with_null(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def check_schema(actual: StructType, expected: StructType) -> None:
    """Raise ``ValueError`` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    mismatches = [
        field.simpleString()
        for field in expected
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise ValueError(
            f"columns are missing or of another type: expected {', '.join(mismatches)}"
        )
