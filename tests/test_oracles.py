"""Jobs against their SQL statements, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from kopascore.plans import customers, ingest, preparation, profiling, scoring
from kopascore.streaming import features as stream_features
from kopascore.streaming import upsert
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (customers.time_features, customers.TIME_FEATURES_SQL),
    (customers.resolve_event_time, customers.LEGACY_EVENT_TIME_SQL),
    (customers.customer_stats, customers.CUSTOMER_STATS_SQL),
    (customers.attach_customer_stats, customers.ATTACH_CUSTOMER_STATS_SQL),
    (customers.rfm, customers.RFM_SQL),
    (customers.customer_features, customers.CUSTOMER_FEATURES_SQL),
    (customers.activity_span, customers.ACTIVITY_SPAN_SQL),
    (customers.customer_labels, customers.CUSTOMER_LABELS_SQL),
    (customers.attach_labels, customers.ATTACH_LABELS_SQL),
    (customers.training_table, customers.TRAINING_TABLE_SQL),
    (customers.fractional_rank, customers.FRACTIONAL_RANK_SQL),
    (customers.rank_risk_score, customers.RANK_RISK_SCORE_SQL),
    (customers.riskiest_tenth, customers.RISKIEST_TENTH_SQL),
    (customers.top_quantile_labels, customers.TOP_QUANTILE_LABELS_SQL),
    (customers.resolve_labels, customers.RESOLVE_LABELS_SQL),
    (customers.label_distribution, customers.LABEL_DISTRIBUTION_SQL),
    (customers.category_risk_rates, customers.CATEGORY_RISK_RATES_SQL),
    (customers.transactions_by_hour, customers.TRANSACTIONS_BY_HOUR_SQL),
    (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    (profiling.profile_transactions, profiling.PROFILE_TRANSACTIONS_SQL),
    (profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    (profiling.amount_quantiles, profiling.AMOUNT_QUANTILES_SQL),
    (profiling.amount_histogram, profiling.AMOUNT_HISTOGRAM_SQL),
    (profiling.amount_density, profiling.AMOUNT_DENSITY_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.amount_box_summary, profiling.AMOUNT_BOX_SUMMARY_SQL),
    (profiling.amount_outliers, profiling.AMOUNT_OUTLIERS_SQL),
    (profiling.category_counts, profiling.CATEGORY_COUNTS_SQL),
    (profiling.varying_columns, profiling.VARYING_COLUMNS_SQL),
    (profiling.preview_transactions, profiling.PREVIEW_TRANSACTIONS_SQL),
    (scoring.score_customers, scoring.SCORE_CUSTOMERS_SQL),
    (scoring.risk_band_summary, scoring.RISK_BAND_SUMMARY_SQL),
    (scoring.production_model_report, scoring.PRODUCTION_MODEL_REPORT_SQL),
    (scoring.score_contributions, scoring.SCORE_CONTRIBUTIONS_SQL),
    (scoring.evaluate_production_model, scoring.EVALUATE_PRODUCTION_MODEL_SQL),
    (scoring.compare_model_versions, scoring.COMPARE_MODEL_VERSIONS_SQL),
    (preparation.impute_median, preparation.IMPUTE_MEDIAN_SQL),
    (preparation.impute_constant, preparation.IMPUTE_CONSTANT_SQL),
    (preparation.standardize, preparation.STANDARDIZE_SQL),
    (preparation.one_hot, preparation.ONE_HOT_SQL),
    (preparation.quantile_bins, preparation.QUANTILE_BINS_SQL),
    (preparation.target_rate_by_bin, preparation.TARGET_RATE_BY_BIN_SQL),
    (preparation.feature_importance, preparation.FEATURE_IMPORTANCE_SQL),
    (preparation.preprocess, preparation.PREPROCESS_SQL),
    (ingest.ingest_transactions, ingest.INGEST_TRANSACTIONS_SQL),
    (stream_features.stream_customer_features, customers.CUSTOMER_FEATURES_SQL),
    (upsert.upsert_customer_features, customers.CUSTOMER_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_rows(sql, odd_dir))


@pytest.mark.parametrize("job,sql", CASES[:18], ids=[c[0].__name__ for c in CASES[:18]])
def test_job_matches_sql_on_smallest_tables(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir).collect(), duck_rows(sql, small_dir))


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = customers.riskiest_tenth(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(got, duck_rows(customers.RISKIEST_TENTH_SQL, odd_dir))
