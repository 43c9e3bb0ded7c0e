"""Test that the feature matrix loads as MLlib vectors and that learners handle vectors and arrays identically."""

import pytest
from pyspark.ml.linalg import Vectors
from shelfcast.learners.linear import LeastSquares
from shelfcast.learners.neural import NeuralRegressor
from shelfcast.learners.trees import BoostedTrees
from shelfcast.operators.vectors import feature_array, to_vector_layout
from tests.support import values


@pytest.mark.parametrize(
    "learner",
    [
        BoostedTrees(max_rounds=2, max_depth=2),
        NeuralRegressor(hidden=(4,), max_epochs=1),
        LeastSquares(2),
    ],
)
def test_predictions_match_for_stored_vectors_and_arrays(spark, tmp_path, learner):
    features_expr = (
        "IF(id = 3, NULL, array(float(id / 70), float(sin(id)))) AS features"
    )
    array_df = spark.range(60, numPartitions=1).selectExpr(
        "id AS row_id", "sqrt(id) AS label", features_expr
    )
    storage_df, schema = to_vector_layout(array_df)
    storage_df.write.parquet(str(tmp_path / "matrix"))
    vector_df = spark.read.schema(schema).parquet(str(tmp_path / "matrix"))
    expected, actual = (
        values(learner.fit(df.dropna(), df.dropna(), 1).transform(df), "prediction")
        for df in (array_df, vector_df)
    )
    assert actual == expected and [
        index for index, value in enumerate(actual) if value is None
    ] == [3]


def test_feature_array_handles_dense_sparse_and_null_vectors(spark):
    vectors = [Vectors.dense(1, 2), Vectors.sparse(2, {1: 5}), None]
    df = spark.createDataFrame(enumerate(vectors), ["row_id", "features"]).coalesce(1)
    assert values(df.withColumn("x", feature_array(df)), "x") == [[1, 2], [0, 5], None]
