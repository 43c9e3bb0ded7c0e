"""Tests for the physical plans used on large data: column pruning, shuffle counts and disallowed operators."""

import re

import pytest

from shelfcast.operators.scaling import (
    ScalerParams,
    apply_scalers,
    select_scaled_features,
)
from shelfcast.plans import (
    audit,
    blending,
    feature_groups,
    feature_lookups,
    repair,
    sales_history,
    validation,
)
from shelfcast.plans.definitions import read_all_rows
from shelfcast.plans.features import feature_table
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import read_table
from tests.support import assert_same_rows, get_executed_plan, session_settings


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[-+] Exchange ", plan))


def max_generated_method_size(df, capsys) -> int:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.select("*").explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (audit.validate_rows, 0),
        (validation.assign_folds, 0),
        (validation.oof_predict_linear, 0),
        (audit.repeated_pairs, 1),
        (audit.approx_key_cardinality, 1),
        # One shuffle each to deduplicate predictions, aggregate them per row, and join the rows to the result.
        (blending.stack_predictions, 3),
        (blending.prediction_coverage_audit, 3),
        (blending.cv_report, 4),
    ],
)
def test_job_has_expected_shuffle_count(spark, sample_dir, as_if_large, job, expected):
    assert count_shuffles(get_executed_plan(job(spark, sample_dir))) == expected


def test_job_prunes_unused_columns(spark, sample_dir, as_if_large):
    scans = re.findall(
        r"FileScan parquet \[(row_id.*?)\]",
        get_executed_plan(repair.impute_group_mean(spark, sample_dir)),
    )
    null_scan_cols = "row_id,item_identifier,item_weight"
    non_null_scan_cols = "row_id,item_weight"
    assert {re.sub(r"#\d+L?", "", scan) for scan in scans} == {
        null_scan_cols,
        non_null_scan_cols,
    }


def test_feature_table_with_small_lookups_is_single_pass_without_python_udfs(
    spark, sample_dir
):
    plan = get_executed_plan(feature_table(read_all_rows(spark, sample_dir)))
    assert count_shuffles(plan) == 0
    assert not re.search("Window|NestedLoop|Cartesian|Python|Arrow", plan)


def test_feature_table_spark_job_count_is_bounded(spark, sample_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "feature_table")
    try:
        feature_table(read_all_rows(spark, sample_dir)).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("feature_table")) <= 60


def test_item_outlet_type_encodings_need_no_separate_join(
    spark, awkward_dir, as_if_large, monkeypatch
):
    embedded_df = feature_table(read_all_rows(spark, awkward_dir))
    monkeypatch.setattr(feature_lookups, "MAX_CARRIED_OUTLET_TYPES", 0)
    separate_join_df = feature_table(read_all_rows(spark, awkward_dir))
    plans = [get_executed_plan(df) for df in (embedded_df, separate_join_df)]
    assert plans[0].count("SortMergeJoin") == plans[1].count("SortMergeJoin") - 1
    assert re.search(r"SortMergeJoin .*_key_item_identifier#.*_salt", plans[0])
    assert_same_rows(embedded_df, separate_join_df)


def test_percentile_rank_avoids_window_over_input_rows(spark, sample_dir, as_if_large):
    assert "Window" not in get_executed_plan(
        feature_groups.price_percentile_rank(spark, sample_dir)
    )


def test_feature_table_codegen_stays_under_jit_method_size_limit(
    spark, sample_dir, capsys
):
    assert (
        max_generated_method_size(
            feature_table(read_all_rows(spark, sample_dir)), capsys
        )
        < 8000
    )


def test_wide_table_scaling_codegen_stays_under_jit_method_size_limit(spark, capsys):
    scalers = {f"c{index}": ScalerParams(1.0, 2.0, 4.0) for index in range(58)}
    wide_df = materialize(
        spark.range(1).selectExpr("id", *(f"double(id) AS {name}" for name in scalers))
    )
    features_df = select_scaled_features(wide_df, scalers, keep=["id"])
    assert features_df.collect() == [(0, [-0.5] * 58)]
    assert all(
        max_generated_method_size(df, capsys) < 8000
        for df in (features_df, apply_scalers(wide_df, scalers))
    )


def test_encoding_strength_report_avoids_sorting_values(spark, sample_dir, as_if_large):
    plan = get_executed_plan(sales_history.encoding_strength_report(spark, sample_dir))
    assert (
        "Window" not in plan
        and len(re.findall(r"Exchange hashpartitioning\(.*key_value", plan)) == 1
    )
