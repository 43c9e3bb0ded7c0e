"""Tests for assembling scaled columns into the feature array used by the learners."""

from shelfcast.operators.scaling import ScalerParams, select_scaled_features


def test_feature_array_is_built_without_boxing(spark, capsys):
    df = spark.range(2, numPartitions=1).selectExpr(
        "id", "double(id) AS a", "double(nullif(id, 0)) AS b"
    )
    features_df = select_scaled_features(
        df,
        {"a": ScalerParams(0.0, 2.0, 4.0), "b": ScalerParams(7.0, 1.0, 2.0)},
        keep=["id"],
    )
    assert features_df.collect() == [(0, [-0.5, 3.0]), (1, [-0.25, 0.0])]
    assert (
        features_df.dtypes[1]
        == select_scaled_features(df, {}, keep=["id"]).dtypes[1]
        == ("features", "array<float>")
    )
    features_df.explain("codegen")
    generated_code = capsys.readouterr().out
    assert "setFloat" in generated_code and "GenericArrayData" not in generated_code
