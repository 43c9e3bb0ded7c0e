"""Tests that exact median sales per outlet are computed by sorting only the values near each median."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.ordering import with_running_totals
from shelfcast.operators.quantiles import interpolate_at_position
from shelfcast.plans import feature_lookups
from shelfcast.plans.recipe import OUTLET, SALES
from shelfcast.sources.tables import replace_nan_with_null


def test_medians_are_exact_without_full_sort(spark, monkeypatch):
    samples = np.random.default_rng(1).lognormal(size=2000)
    sales_by_outlet = {
        "even": samples,
        "odd": -samples[1:],
        "apart": [-9, 0, 50, 900],
        "one": [3, np.nan],
        "none": [np.nan],
        None: [1],
    }
    pdf = pd.DataFrame(
        [
            (outlet, float(x))
            for outlet, sales in sales_by_outlet.items()
            for x in sales
        ],
        columns=[OUTLET, SALES],
    )
    sorted_row_counts = []

    def running_totals_spy(counts_df, *args):
        sorted_row_counts.append(counts_df.count())
        return with_running_totals(counts_df, *args)

    monkeypatch.setattr(feature_lookups, "with_running_totals", running_totals_spy)
    [median_lookup] = feature_lookups._build_order_statistic_lookups(
        replace_nan_with_null(spark.createDataFrame(pdf)), {}
    ).values()
    medians_df = median_lookup.table.groupBy(OUTLET).agg(
        interpolate_at_position(SALES, "n", (F.col("n_total") - 1) / 2)
    )
    assert dict(medians_df.collect()) == pytest.approx(
        pdf.groupby(OUTLET)[SALES].median().dropna().to_dict(), rel=1e-15
    )
    assert sorted_row_counts[0] < len(pdf) / 10
