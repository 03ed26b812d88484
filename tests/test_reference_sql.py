"""Each job against a DuckDB statement of what it returns, on the sf0.01 tables."""

import pytest

from caremart.operators.sql import reference_sql
from caremart.plans import access_jobs, activity_jobs, mart_jobs, sync_jobs
from caremart.operators import marts
from caremart.sources.warehouse import load_base
from tests.compare import assert_same, duck

CASES = {
    "doctor_history": mart_jobs.doctor_history,
    "consultation_reconciliation": mart_jobs.consultation_reconciliation,
    "ranking_changes_page": mart_jobs.ranking_changes,
    "user_retention": activity_jobs.user_retention,
    "resource_usage": activity_jobs.resource_usage,
    "source_statistics": activity_jobs.source_statistics,
    "source_scorecard": activity_jobs.source_scorecard,
    "user_activity_month": activity_jobs.user_activity_month,
    "refused_moves": access_jobs.menu_move_check,
    "user_activity": activity_jobs.user_activity,
    "login_trend": activity_jobs.login_trend,
    "active_users_change": activity_jobs.active_users_change,
    "system_alerts": activity_jobs.system_alerts,
    "user_counts": activity_jobs.user_counts,
    "usage_statistics": activity_jobs.usage_statistics,
    "daily_executions": activity_jobs.daily_executions,
    "latest_metric": activity_jobs.latest_metric,
    "metric_history": activity_jobs.metric_history,
    "utilisation": activity_jobs.utilisation,
    "session_overflow": activity_jobs.session_overflow,
    "rate_violations": activity_jobs.rate_violations,
    "mask_columns": activity_jobs.mask_columns,
    "search_users": activity_jobs.search_users,
    "history_page": activity_jobs.history_page,
    "primary_role": access_jobs.primary_role,
    "effective_permissions": access_jobs.effective_permissions,
    "default_role_backfill": access_jobs.default_role_backfill,
    "hierarchy_descendants": access_jobs.hierarchy_descendants,
    "hierarchy_children": access_jobs.hierarchy_children,
    "period_bucket": sync_jobs.period_bucket,
    "minmax_normalize_report": mart_jobs.department_scores,
    "hierarchy_visible": access_jobs.hierarchy_visible,
    "task_status": activity_jobs.task_status,
    "mart_etl_run_page": mart_jobs.mart_etl_run,
    "mart_etl_incremental_page": mart_jobs.mart_etl_incremental,
    "task_statistics": activity_jobs.task_statistics,
    "user_activity_by_period": activity_jobs.user_activity_by_period,
    "active_today": activity_jobs.active_today,
    "online_users": activity_jobs.online_users,
    "system_logs": activity_jobs.system_logs,
    "enrich_clients": activity_jobs.enrich_clients,
    "recent_users": access_jobs.recent_users,
    "entitlement_audit": access_jobs.entitlement_audit,
    "conform_to_schema": sync_jobs.conform_to_schema,
    "row_count_audit": sync_jobs.row_count_audit,
    "ingest_with_rejects": sync_jobs.ingest_with_rejects,
    "table_sync_full": sync_jobs.table_sync_full,
    "table_sync_incremental": sync_jobs.table_sync_incremental,
    "incremental_ingest": sync_jobs.incremental_ingest,
    "publish_query_result": sync_jobs.publish_query_result,
    "mart_publish": sync_jobs.mart_publish,
}

REPORTS = {
    "consultation_trend_report": mart_jobs.consultation_trend,
    "department_service_report": mart_jobs.department_service,
    "recent_volume_report": mart_jobs.recent_volume,
    "hospital_ranking_report": mart_jobs.hospital_ranking,
    "daily_trend_chart_report": mart_jobs.daily_trend_chart,
    "region_resources_report": mart_jobs.region_resources,
    "department_distribution_report": mart_jobs.department_distribution,
    "overview_indicators_mart": mart_jobs.overview_indicators,
    "doctor_ranking_report": mart_jobs.doctor_ranking,
    "doctor_ranking_end_report": mart_jobs.doctor_ranking_end,
    "doctors_by_title_report": mart_jobs.doctors_by_title,
    "department_satisfaction_report": mart_jobs.department_satisfaction,
    "realtime_volume_report": mart_jobs.realtime_volume,
    "consultation_trend_by_month_report": mart_jobs.consultation_trend_by_month,
    "disease_ranking_page": mart_jobs.disease_ranking,
    "disease_breakdown_page": mart_jobs.disease_breakdown,
    "hospital_level_page": mart_jobs.hospital_level_analysis,
    "price_range_page": mart_jobs.price_range_analysis,
    "satisfaction_page": mart_jobs.satisfaction_analysis,
    "doctor_title_page": mart_jobs.doctor_title_analysis,
    "city_comparison_page": mart_jobs.city_comparison,
    "city_detail_page": mart_jobs.city_detail,
}

MARTS = {
    "hospital_ranking_mart": "ads_hospital_ranking",
    "doctor_ranking_mart": "ads_doctor_ranking",
    "consultation_trend_mart": "ads_consultation_trend",
    "department_service_mart": "ads_department_service_analysis",
    "disease_analysis_mart": "ads_disease_analysis",
    "overview_kpis_mart": "ads_overview",
    "region_resource_mart": "ads_region_medical_resource",
    "doctor_title_mart": "ads_doctor_title_analysis",
    "hospital_level_mart": "ads_hospital_level_analysis",
    "price_range_mart": "ads_price_range_analysis",
    "satisfaction_mart": "ads_satisfaction_analysis",
    "city_comparison_mart": "ads_city_medical_comparison",
}


@pytest.mark.parametrize("name", sorted(MARTS))
def test_newest_snapshot_mart_matches_reference_sql(spark, sf001, name):
    base = load_base(spark, sf001)
    newest = marts.snapshot_dates(base.doctors)[-1]
    got = marts.build_mart(base, MARTS[name], [newest], as_of="2024-06-30 12:00:00").collect()
    assert_same(got, duck(sf001, reference_sql(name)))


def test_written_partition_equals_built_mart(spark, sf001):
    got = mart_jobs.build_hospital_ranking(spark, sf001).collect()
    assert_same(got, duck(sf001, reference_sql("hospital_ranking_mart")))


def test_sketch_counts_are_close_to_exact(spark, sf001):
    approx = {r.login_date: r.users for r in activity_jobs.login_trend_approx(spark, sf001).collect()}
    exact = dict(duck(sf001, reference_sql("login_trend_exact")))
    assert set(approx) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def test_caller_sql_matches_duckdb(spark, sf001):
    got = sync_jobs.sql_query(spark, sf001).collect()
    assert_same(got, duck(sf001, sync_jobs.DEPARTMENT_VOLUME_SQL + " LIMIT 100"), ordered=True)
