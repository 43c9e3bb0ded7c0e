"""Tests for the rows a split selects from a materialized feature matrix and the columns scanned to count them."""

import re

from shelfcast.learners.splits import Split
from shelfcast.operators.vectors import materialize_as_vectors
from tests.support import get_executed_plan, values


def test_complete_rows_are_counted_without_scanning_feature_vectors(spark):
    label_expr = (
        "CASE id WHEN 2 THEN NULL WHEN 3 THEN double('NaN') ELSE 1D END AS label"
    )
    column_exprs = (
        "id < 8 AS is_train",
        "id AS row_id",
        "id % 2 AS fold_1",
        "IF(id < 2, NULL, array(1F)) AS features",
    )
    array_df = spark.range(10, numPartitions=1).selectExpr(*column_exprs, label_expr)
    vector_df = materialize_as_vectors(array_df)
    split = Split(seed=1, fold=0)
    for select_rows, expected in (
        (split.fitting_rows, [5, 7]),
        (split.validation_rows, [4, 6]),
    ):
        assert (
            values(select_rows(vector_df), "row_id")
            == values(select_rows(array_df), "row_id")
            == expected
        )
        assert not re.search(
            r"\bfeatures#", get_executed_plan(select_rows(vector_df).groupBy().count())
        )
