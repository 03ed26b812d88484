"""Reports read from a completed warehouse run give the same rows as reports built in memory."""

from caremart.operators import marts, reports
from caremart.plans import etl, mart_jobs
from caremart.sources.warehouse import load_base
from tests.compare import assert_same

REPORTS = {
    "department_service": lambda m: reports.department_service(m["ads_department_service_analysis"]),
    "consultation_trend": lambda m: reports.consultation_trend(m["ads_consultation_trend"], period="week"),
    "hospital_ranking": lambda m: reports.hospital_ranking_page(m["ads_hospital_ranking"]),
    "disease_ranking": lambda m: reports.disease_ranking(m["ads_disease_analysis"]),
    "overview": lambda m: reports.overview_indicators(m["ads_overview"]),
    "city_comparison": lambda m: reports.city_comparison_page(m["ads_city_medical_comparison"]),
}
TABLES = ["ads_department_service_analysis", "ads_consultation_trend", "ads_hospital_ranking",
          "ads_disease_analysis", "ads_overview", "ads_city_medical_comparison"]


def test_stored_and_built_marts_agree(spark, sf001):
    base = load_base(spark, sf001)
    summaries = marts.build_summaries(base, marts.snapshot_dates(base.doctors))
    built = {t: marts.build_mart(base, t, as_of="2024-06-30 12:00:00", summaries=summaries) for t in TABLES}
    expected = {name: f(built).collect() for name, f in REPORTS.items()}
    mart_jobs.mart_etl_run(spark, sf001).collect()
    base = load_base(spark, sf001)
    assert etl.stored_snapshots(spark, mart_jobs.warehouse_dir(spark, sf001), base) == ["20240629", "20240630"]
    stored = mart_jobs.mart_frames(spark, sf001, TABLES)
    for name, f in REPORTS.items():
        assert_same(f(stored).collect(), expected[name])


def test_single_snapshot_build_from_stored_summaries_matches_reference(spark, sf001):
    from caremart.operators.sql import reference_sql
    from tests.compare import duck
    mart_jobs.mart_etl_run(spark, sf001).collect()
    for job, sql in [(mart_jobs.build_hospital_ranking, "hospital_ranking_mart"),
                     (mart_jobs.build_disease_analysis, "disease_analysis_mart"),
                     (mart_jobs.build_overview_kpis, "overview_kpis_mart"),
                     (mart_jobs.build_department_service, "department_service_mart")]:
        assert_same(job(spark, sf001).collect(), duck(sf001, reference_sql(sql)))
