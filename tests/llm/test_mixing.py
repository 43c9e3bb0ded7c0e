"""Tests for source mixing: per-source targets, exponentially tilted sampling rates and rounding."""

import re

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.mixing import (
    mix_sources,
    cyclic_weights,
    resample,
    allocate_by_weight,
)
from tests.llm.support import WORD_PATTERN, table
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_executed_plan,
    session_settings,
)


def reference_mixture_targets(sizes):
    """Compute targets for cyclic weights 3, 1, 2, redistributing the excess until no target exceeds its cap."""
    weights = np.resize([3, 1, 2], len(sizes))
    is_capped = np.zeros(len(sizes), bool)
    while True:
        remaining_budget = 1.5 * sizes.sum() - 2 * sizes[is_capped].sum()
        targets = np.where(
            is_capped, 2 * sizes, remaining_budget * weights / weights[~is_capped].sum()
        )
        if (targets <= 2 * sizes).all():
            return targets
        is_capped |= targets > 2 * sizes


@pytest.fixture(scope="module")
def mix(spark, larger_sample_dir):
    return queries.source_mix(spark, larger_sample_dir)


def test_each_source_meets_target_within_half_a_document(mix):
    rows = mix.toPandas()
    by_source = rows.groupby("source")
    np.testing.assert_array_equal(
        by_source.source_size.first(), by_source["size"].sum()
    )
    np.testing.assert_allclose(
        by_source.target.first(),
        reference_mixture_targets(by_source["size"].sum().to_numpy()),
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (
        rows.taken.equals(rows.copies * rows["size"])
        and ((rows.copies - rows.rate).abs() < 1).all()
    )


def test_sampling_rates_are_capped_exponential_in_size_and_meet_targets(mix):
    for _, rows in mix.toPandas().groupby("source"):
        assert (rows.rate * rows["size"]).sum() == pytest.approx(
            rows.target.iloc[0], rel=1e-4
        )
        tilt = (np.log(rows.rate) / rows["size"]).max()
        np.testing.assert_allclose(
            np.log(rows.rate), np.minimum(np.log(2), tilt * rows["size"])
        )


def test_mix_is_deterministic_across_plans_and_avoids_hash_shuffles_and_python_udfs(
    spark, larger_sample_dir, mix
):
    assert not re.search("Exchange hash|Python|Arrow", get_executed_plan(mix))
    with session_settings(spark, LARGE_DATA_CONF):
        assert_same_rows(queries.source_mix(spark, larger_sample_dir), mix)


def test_counts_all_edge_case_rows_and_sorts_null_source_last(odd_docs):
    rows = mix_sources(odd_docs, cyclic_weights(3, 1, 2), budget=0.0005).collect()
    assert len(rows) == odd_docs.count() and all(
        row["size"] == len(WORD_PATTERN.findall(row.text or "")) for row in rows
    )
    assert all(row.copies == 0 for row in rows if not row["size"])
    unit_target = 0.0005 * sum(row["size"] for row in rows) / 6
    assert {row.source: row.target for row in rows} == pytest.approx(
        {"a": 3 * unit_target, "b": unit_target, None: 2 * unit_target}
    )


def test_resample_upsamples_rows_and_drops_unweighted_sources(spark):
    rows = [
        (1, "x y", "wanted", "own"),
        (2, "x y", "other", "own"),
        (3, None, "wanted", "own"),
    ]
    docs = table(
        spark, rows, "doc_id bigint, text string, source string, copies string"
    )
    assert (
        resample(docs, {"wanted": 1, "absent": 5}, budget=9, max_copies=3).collect()
        == rows[:1] * 3
    )


def test_allocation_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_by_weight(
        100, {"a": 2, "b": 1, "c": 1}, {"a": 10, "b": 30, "c": 99}
    ) == {"a": 10, "b": 30, "c": 60}
    with pytest.raises(ValueError, match="not negative"):
        allocate_by_weight(1, {"a": -1}, {"a": 1})
