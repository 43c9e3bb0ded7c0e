"""Tests that scaler means and standard deviations are computed from the same buckets used to locate the medians."""

from dataclasses import astuple

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.scaling import fit_scalers


def test_scalers_match_numpy_across_buckets_nulls_and_large_offsets(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"signed": rng.normal(size=500).round(1), "offset": 1e6 + rng.normal(size=500)}
    )
    pdf.loc[::7, "signed"] = np.nan
    scalers = fit_scalers(
        spark.createDataFrame(pdf.assign(empty=np.nan)), [*pdf, "empty"]
    )
    assert list(scalers) == list(pdf)
    for name, imputed in pdf.fillna(pdf.median()).items():
        expected = pdf[name].median(), imputed.mean(), imputed.std(ddof=0)
        assert astuple(scalers[name]) == pytest.approx(expected, rel=1e-9)


def test_fit_scalers_scans_label_encoded_column_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def encode_and_count(row_id):
        rows_read.add(1)
        return float(row_id % 3)

    df = spark.range(30, numPartitions=1).select(
        F.udf(encode_and_count, "double").asNondeterministic()("id").alias("code")
    )
    assert astuple(fit_scalers(df, ["code"])["code"]) == pytest.approx(
        (1, 1, np.std([0, 1, 2]))
    )
    assert rows_read.value == 30
