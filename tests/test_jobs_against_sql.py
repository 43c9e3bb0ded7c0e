"""Tests that every job expressible in SQL matches its reference query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.plans import (
    audit,
    audit_sql,
    blending,
    blending_sql,
    feature_groups,
    feature_groups_sql,
    features,
    features_sql,
    repair,
    repair_sql,
    sales_history,
    sales_history_sql,
    validation,
    validation_sql,
)
from shelfcast.sources.tables import SCHEMAS
from shelfcast.streaming import lookups, lookups_sql, monitoring, monitoring_sql
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_sql,
    session_settings,
    write_tables,
)

SQL_BY_JOB = {
    features.build_features: features_sql.FEATURE_TABLE,
    features.scaled_feature_matrix: features_sql.SCALED_FEATURE_MATRIX,
    audit.union_splits: audit_sql.UNIONED_SPLITS,
    audit.dataset_shape: audit_sql.DATASET_SHAPE,
    audit.missing_value_profile: audit_sql.MISSING_VALUE_PROFILE,
    audit.validate_rows: audit_sql.RULE_VIOLATIONS,
    audit.repeated_pairs: audit_sql.DUPLICATE_PAIRS,
    audit.unseen_key_report: audit_sql.UNSEEN_KEYS,
    repair.repair_rows: repair_sql.IMPUTED_ROWS,
    repair.unrepaired_rows: repair_sql.ROWS_MISSING_AFTER_IMPUTATION,
    repair.item_mean_lookup: repair_sql.ITEM_MEANS,
    repair.impute_group_mean: repair_sql.IMPUTED_WEIGHTS,
    repair.impute_group_mode: repair_sql.IMPUTED_SIZES,
    repair.impute_sentinel: repair_sql.IMPUTED_VISIBILITIES,
    repair.recode_fat_content: repair_sql.NORMALISED_FAT_CONTENT,
    repair.impute_median: repair_sql.MEDIAN_IMPUTED_ROWS,
    repair.standardize: repair_sql.STANDARDISED_ROWS,
    feature_groups.outlet_age_flags: feature_groups_sql.OUTLET_AGE_FLAGS,
    feature_groups.price_features: feature_groups_sql.PRICE_FEATURES,
    feature_groups.outlet_visibility_ratio: feature_groups_sql.OUTLET_VISIBILITY_RATIOS,
    feature_groups.outlet_price_stats: feature_groups_sql.OUTLET_PRICE_STATS,
    feature_groups.category_price_ratio: feature_groups_sql.CATEGORY_PRICE_RATIOS,
    feature_groups.price_percentile_rank: feature_groups_sql.PRICE_PERCENTILES,
    feature_groups.item_outlet_spread: feature_groups_sql.ITEM_OUTLET_COUNTS,
    feature_groups.frequency_encode: feature_groups_sql.FREQUENCIES,
    feature_groups.label_encode: feature_groups_sql.LABEL_CODES,
    feature_groups.interaction_features: feature_groups_sql.INTERACTIONS,
    sales_history.outlet_sales_profile: sales_history_sql.OUTLET_SALES_PROFILE,
    sales_history.item_sales_moments: sales_history_sql.ITEM_SALES_MOMENTS,
    sales_history.attach_target_stats: sales_history_sql.SALES_STATISTICS,
    sales_history.attach_target_stats_oof: sales_history_sql.HELD_OUT_SALES_STATISTICS,
    sales_history.smoothed_target_table: sales_history_sql.SMOOTHED_TARGET_TABLE,
    sales_history.target_encode_oof: sales_history_sql.TARGET_ENCODINGS,
    sales_history.cross_target_encode: sales_history_sql.CROSS_TARGET_ENCODINGS,
    sales_history.encoding_strength_report: sales_history_sql.ENCODING_STRENGTHS,
    sales_history.quantile_cap: sales_history_sql.QUANTILE_CAP,
    validation.assign_folds: validation_sql.FOLDS,
    validation.oof_predict_linear: validation_sql.PRICE_REGRESSION_PREDICTIONS,
    validation.resume_cross_validation: validation_sql.PRICE_REGRESSION_FITS,
    validation.tune_ridge_penalty: validation_sql.RIDGE_PENALTY_TRIALS,
    blending.average_folds: blending_sql.FOLD_AVERAGES,
    blending.average_seeds: blending_sql.SEED_AVERAGES,
    blending.stack_predictions: blending_sql.STACKED_PREDICTIONS,
    blending.prediction_coverage_audit: blending_sql.COVERAGE_GAPS,
    blending.cv_report: blending_sql.POOLED_ERRORS,
    blending.cv_fold_scores: blending_sql.RUN_SCORES,
    blending.rmse_by_outlet: blending_sql.OUTLET_ERRORS,
    blending.model_error_matrix: blending_sql.ERROR_MATRIX,
    blending.weighted_blend: blending_sql.WEIGHTED_BLEND,
    blending.write_predictions: blending_sql.SUBMISSION_RECORDS,
    lookups.stream_target_table: lookups_sql.ITEM_BY_OUTLET_TYPE_LOOKUP,
    lookups.stream_refresh_item_encoding: lookups_sql.CORRECTED_ITEM_LOOKUP,
    monitoring.stream_fold_errors: monitoring_sql.FIT_ERRORS,
}

FITTING_JOBS = {
    validation.oof_predict_linear,
    validation.resume_cross_validation,
    validation.tune_ridge_penalty,
}


@pytest.fixture(scope="module")
def nearly_empty_dir(tmp_path_factory):
    """Write a dataset of ID-only rows, with no scoring rows, updates, CSV files or logged predictions."""
    minimal_rows = {
        "train_rows": [{"row_id": 1}, {"row_id": 2}],
        "blend_rows": [{"row_id": 1, "is_train": True}],
    }
    return write_tables(
        tmp_path_factory.mktemp("nearly_empty"),
        {name: minimal_rows.get(name, []) for name in SCHEMAS},
    )


@pytest.fixture(
    scope="module", params=["sample_dir", "awkward_dir", "nearly_empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(spark, request, data_dir, awkward_dir):
    """Run the selected jobs concurrently to save time. The edge-case dataset uses the large-data query plans."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }
    with session_settings(
        spark, LARGE_DATA_CONF if data_dir == awkward_dir else {}
    ), ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(rows_of, job, spark, data_dir)
            for job in SQL_BY_JOB
            if job in selected_jobs
        }


def rows_of(job, spark, data_dir):
    return job(spark, data_dir).toArrow()


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(outcomes, data_dir, nearly_empty_dir, job):
    if data_dir == nearly_empty_dir and job in FITTING_JOBS:
        with pytest.raises(ValueError, match="no training row falls into fold"):
            outcomes[job].result()
    else:
        assert_same_rows(outcomes[job].result(), run_sql(SQL_BY_JOB[job], data_dir))


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_reference_sql_returns_rows_on_edge_case_data(awkward_dir, job):
    assert run_sql(SQL_BY_JOB[job], awkward_dir).num_rows
