"""Test every SQL-expressible job against its reference query on typical and edge-case datasets."""

from contextlib import nullcontext

import pytest

from farelake.plans import (
    dashboards,
    dashboards_sql,
    experiments,
    experiments_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    recommendations,
    recommendations_sql,
    serving,
    serving_sql,
)
from farelake.streaming import cleaning, results_sql, scoring, totals
from tests.support import as_if_large, assert_matches_sql, run_jobs_concurrently

SQL_BY_JOB = {
    ingestion.preprocess_flights: ingestion_sql.CLEANED_FLIGHTS,
    ingestion.outlier_audit: ingestion_sql.OUTLIER_AUDIT,
    ingestion.iqr_outlier_filter: ingestion_sql.FLIGHTS_WITHIN_FENCES,
    ingestion.load_flight_files: ingestion_sql.LOADED_FLIGHTS,
    ingestion.load_hotel_files: ingestion_sql.LOADED_HOTELS,
    ingestion.load_user_files: ingestion_sql.LOADED_USERS,
    ingestion.delivery_audit: ingestion_sql.DELIVERY_AUDIT,
    ingestion.infer_file_schemas: ingestion_sql.FILE_SCHEMAS,
    exploration.exploration_report: exploration_sql.EXPLORATION_REPORT,
    exploration.column_profile: exploration_sql.COLUMN_PROFILE,
    exploration.describe_numeric: exploration_sql.PRICE_AND_AGE_SUMMARY,
    exploration.distinct_choices: exploration_sql.DISTINCT_CHOICES,
    exploration.preview_flights: exploration_sql.FLIGHT_PREVIEW,
    exploration.preview_hotels: exploration_sql.HOTEL_PREVIEW,
    exploration.preview_users: exploration_sql.USER_PREVIEW,
    exploration.flight_calendar: exploration_sql.FLIGHT_CALENDAR,
    exploration.flights_with_users: exploration_sql.FLIGHTS_WITH_USERS,
    exploration.bookings_with_users: exploration_sql.BOOKINGS_WITH_USERS,
    exploration.user_join_audit: exploration_sql.USER_JOIN_AUDIT,
    dashboards.overview_dashboard: dashboards_sql.OVERVIEW_PAGE,
    dashboards.insights_dashboard: dashboards_sql.INSIGHTS_PAGE,
    dashboards.overview_kpis: dashboards_sql.OVERVIEW_KPIS,
    dashboards.value_counts: dashboards_sql.GENDER_AND_AGENCY_COUNTS,
    dashboards.flight_type_share: dashboards_sql.FLIGHT_TYPE_SHARE,
    dashboards.monthly_volume: dashboards_sql.MONTHLY_VOLUME,
    dashboards.price_histogram: dashboards_sql.PRICE_HISTOGRAM,
    dashboards.avg_price_by: dashboards_sql.MEAN_PRICES,
    dashboards.price_pivot: dashboards_sql.PRICE_HEATMAP,
    dashboards.stay_distribution: dashboards_sql.STAY_DISTRIBUTION,
    dashboards.top_flight_destinations: dashboards_sql.TOP_FLIGHT_DESTINATIONS,
    dashboards.top_hotel_places: dashboards_sql.TOP_HOTEL_PLACES,
    recommendations.recommend_hotels: recommendations_sql.NORMALIZED_RECOMMENDATIONS,
    recommendations.recommend_hotels_raw: recommendations_sql.RAW_RECOMMENDATIONS,
    recommendations.recommendation_grid: recommendations_sql.RECOMMENDATION_GRID,
    recommendations.recommender_agreement: recommendations_sql.RECOMMENDER_AGREEMENT,
    recommendations.recommender_precision_at_5: recommendations_sql.PRECISION_AT_FIVE,
    recommendations.budget_matches: recommendations_sql.BUDGET_MATCHES,
    recommendations.hotel_stats: recommendations_sql.HOTEL_STATS,
    features.label_codes: features_sql.LABEL_CODES,
    features.price_training_set: features_sql.PRICE_TRAINING_SET,
    features.gender_training_set: features_sql.GENDER_TRAINING_SET,
    features.scaled_gender_features: features_sql.SCALED_GENDER_FEATURES,
    features.class_balance: features_sql.CLASS_BALANCE,
    serving.validate_price_requests: serving_sql.VALIDATED_PRICE_REQUESTS,
    serving.validate_gender_requests: serving_sql.VALIDATED_GENDER_REQUESTS,
    serving.encode_price_requests: serving_sql.ENCODED_PRICE_REQUESTS,
    serving.encode_gender_requests: serving_sql.ENCODED_GENDER_REQUESTS,
    serving.unseen_category_report: serving_sql.UNSEEN_CATEGORIES,
    experiments.run_comparison: experiments_sql.RUN_COMPARISON,
    experiments.run_setting_summary: experiments_sql.SETTING_SUMMARY,
    experiments.registered_model_versions: experiments_sql.MODEL_VERSIONS,
    scoring.stream_hotel_recommendations: results_sql.STREAMED_RECOMMENDATIONS,
    cleaning.stream_flight_cleaning: results_sql.FLIGHT_VERDICTS,
    totals.stream_flight_totals: results_sql.FLIGHT_TOTALS,
    totals.stream_request_health: results_sql.REQUEST_HEALTH,
    totals.stream_hotel_stats: results_sql.CURRENT_HOTEL_STATS,
    totals.stream_latest_run_metrics: experiments_sql.LATEST_READINGS,
}


@pytest.fixture(
    scope="module", params=["medium", "awkward", "awkward as_large", "extreme", "empty"]
)
def finished(request, spark):
    dataset, _, simulate_large = request.param.partition(" ")
    data_dir = request.getfixturevalue(f"{dataset}_data")
    with as_if_large(spark) if simulate_large else nullcontext():
        return data_dir, run_jobs_concurrently(
            SQL_BY_JOB, lambda job: job(spark, data_dir)
        )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(finished, job):
    data_dir, futures = finished
    assert_matches_sql(futures[job].result(), SQL_BY_JOB[job], data_dir)
