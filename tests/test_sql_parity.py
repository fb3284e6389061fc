"""Check that every job with a deterministic result matches its reference SQL."""

import inspect

import pytest

from tests.support import Run, assert_same_rows, query_duckdb
from yearmark.plans import (
    encoding,
    encoding_sql,
    errors,
    errors_sql,
    ingest,
    ingest_sql,
    matrices,
    matrices_sql,
    profiling,
    profiling_sql,
    reports,
    reports_sql,
    validation,
    validation_sql,
)
from yearmark.streaming import feeds, feeds_sql

SQL_BY_JOB = {
    ingest.validate_json_files: ingest_sql.FILE_VALIDATION_SQL,
    ingest.read_json_records: ingest_sql.ACCEPTED_RECORDS_SQL,
    ingest.rejected_json_records: ingest_sql.REJECTED_RECORDS_SQL,
    ingest.read_json_blank_filled: ingest_sql.BLANK_FILLED_RECORDS_SQL,
    ingest.union_train_test: ingest_sql.FILLED_UNION_SQL,
    ingest.write_scored_records: ingest_sql.MEAN_SCORED_RECORDS_SQL,
    feeds.stream_json_ingest: ingest_sql.ACCEPTED_RECORDS_SQL,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE_SQL,
    profiling.describe_numeric: profiling_sql.NUMERIC_SUMMARY_SQL,
    profiling.category_counts: profiling_sql.CATEGORY_COUNTS_SQL,
    profiling.distinct_categories: profiling_sql.DISTINCT_CATEGORIES_SQL,
    profiling.year_quantiles: profiling_sql.YEAR_QUANTILES_SQL,
    profiling.year_histogram: profiling_sql.YEAR_HISTOGRAM_SQL,
    profiling.year_density: profiling_sql.YEAR_DENSITY_SQL,
    profiling.publisher_mean_year: profiling_sql.PUBLISHER_MEAN_YEAR_SQL,
    profiling.top_publisher_year_boxes: profiling_sql.TOP_PUBLISHER_YEAR_BOXES_SQL,
    profiling.author_count_boxes: profiling_sql.AUTHOR_COUNT_BOXES_SQL,
    profiling.year_mention_correlation: profiling_sql.YEAR_MENTION_CORRELATION_SQL,
    profiling.name_frequencies: profiling_sql.NAME_FREQUENCIES_SQL,
    profiling.top_author_year_stats: profiling_sql.TOP_AUTHOR_YEAR_STATS_SQL,
    reports.publication_report: reports_sql.PUBLICATION_REPORT_SQL,
    reports.profile_test_records: reports_sql.TEST_RECORD_PROFILE_SQL,
    encoding.record_scalar_features: encoding_sql.SCALAR_FEATURES_SQL,
    encoding.one_hot_categories: encoding_sql.ONE_HOT_CATEGORIES_SQL,
    encoding.one_hot_columns: encoding_sql.ONE_HOT_COLUMNS_SQL,
    encoding.entrytype_totals: encoding_sql.ENTRYTYPE_TOTALS_SQL,
    encoding.author_indicators: encoding_sql.AUTHOR_INDICATORS_SQL,
    encoding.editor_indicators: encoding_sql.EDITOR_INDICATORS_SQL,
    encoding.uniform_bins: encoding_sql.UNIFORM_BINS_SQL,
    matrices.prepare_standard_features: matrices_sql.STANDARD_FEATURES_SQL,
    matrices.final_feature_matrix: matrices_sql.FINAL_FEATURES_SQL,
    matrices.feature_catalog: matrices_sql.FEATURE_CATALOG_SQL,
    matrices.encode_test_by_column: matrices_sql.TEST_FEATURES_BY_COLUMN_SQL,
    matrices.non_binary_features: matrices_sql.NON_BINARY_FEATURES_SQL,
    matrices.year_trend_lines: matrices_sql.YEAR_TREND_LINES_SQL,
    matrices.select_k_best_features: matrices_sql.TOP_FEATURES_SQL,
    matrices.select_k_best_categories: matrices_sql.TOP_CATEGORIES_SQL,
    validation.cross_validate_mean: validation_sql.CROSS_VALIDATED_MEAN_SQL,
    errors.residual_summary: errors_sql.RESIDUAL_SUMMARY_SQL,
    errors.residual_outliers: errors_sql.RESIDUAL_OUTLIERS_SQL,
    errors.large_errors: errors_sql.LARGE_ERRORS_SQL,
    errors.papers_without_outliers: errors_sql.PAPERS_WITHOUT_OUTLIERS_SQL,
    errors.error_cohort_profiles: errors_sql.COHORT_PROFILES_SQL,
    errors.error_cohort_densities: errors_sql.COHORT_DENSITIES_SQL,
    errors.high_error_correlations: errors_sql.HIGH_ERROR_CORRELATIONS_SQL,
    errors.training_error_correlations: errors_sql.TRAINING_ERROR_CORRELATIONS_SQL,
    feeds.stream_encode_titles: feeds_sql.ENCODED_MESSAGE_TITLES_SQL,
    feeds.stream_missing_profile: feeds_sql.DAILY_MISSING_VALUES_SQL,
}

# Together, these jobs cover every operator code path for tables that exceed the size thresholds.
SIZE_SENSITIVE_JOBS = [
    profiling.category_counts,
    profiling.describe_numeric,
    profiling.author_count_boxes,
    encoding.one_hot_categories,
    encoding.one_hot_columns,
    matrices.final_feature_matrix,
    validation.cross_validate_mean,
    errors.residual_summary,
]

# Every job runs on the edge-case ("awkward") dataset. Without --full-size, the other datasets only run against
# the modules they stress most: those with top-k cutoffs, and those whose statistics can be undefined.
QUICK_MODULES = {
    "single": (profiling,),
    "sf0.01": (),
}


def make_parity_case(run: Run):
    modules = QUICK_MODULES.get(run.tables)
    is_quick = modules is None or inspect.getmodule(run.job) in modules
    return pytest.param(
        run,
        SQL_BY_JOB[run.job],
        id=run.name,
        marks=() if is_quick else pytest.mark.full_size,
    )


RUNS = [
    Run(job, dataset) for dataset in ("awkward", *QUICK_MODULES) for job in SQL_BY_JOB
]
RUNS += [Run(job, "awkward", tight=True) for job in SIZE_SENSITIVE_JOBS]


@pytest.mark.parametrize(
    ("outcome", "sql"), [make_parity_case(run) for run in RUNS], indirect=["outcome"]
)
def test_job_matches_reference_sql(outcome, sql):
    assert_same_rows(outcome.table.to_pylist(), query_duckdb(outcome.input_dir, sql))
