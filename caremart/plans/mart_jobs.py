"""Runnable mart and dashboard jobs: each takes a session and the folder of input tables.

The builders write their snapshot partition into the warehouse under the
session's shared folder and return the stored rows; the reports build the
marts they need for every snapshot and return a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions.exprs import DEFAULT_AS_OF
from caremart.operators import history, marts, reports
from caremart.plans import etl
from caremart.session import job_dir
from caremart.sources.ranked import kept_ranking, ranked_page, ranked_rows
from caremart.sources.warehouse import load_base


def warehouse_dir(spark: SparkSession, root: str) -> str:
    return job_dir(spark, root, "warehouse")


def mart_frames(spark: SparkSession, root: str, tables: list[str], dt: str | None = None) -> dict[str, DataFrame]:
    """The marts for every snapshot, or for ``dt`` alone: stored ones if they are up to date, else built here.

    A dashboard reads the marts the warehouse runs wrote (a partition-pruned
    Parquet scan); only when some snapshot's input has changed since
    are they built anew, from the consultations kept in the warehouse.
    """
    base = load_base(spark, root)
    warehouse = warehouse_dir(spark, root)
    stored = etl.stored_snapshots(spark, warehouse, base)
    if stored is not None:
        wanted = [d for d in stored if dt in (None, d)]
        return {t: etl.read_mart(spark, warehouse, t).where(F.col("dt").isin(wanted)) for t in tables}
    dts = marts.snapshot_dates(base.doctors, dt)
    return etl.new_marts(base, warehouse, dts, tables, as_of=DEFAULT_AS_OF)


def _mart(spark: SparkSession, root: str, table: str) -> DataFrame:
    return mart_frames(spark, root, [table])[table]


def _marts(spark: SparkSession, root: str, tables: list[str]) -> dict[str, DataFrame]:
    return mart_frames(spark, root, tables)


def _build(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return etl.write_mart_partition(spark, load_base(spark, root), warehouse_dir(spark, root), table,
                                        as_of=DEFAULT_AS_OF)
    job.__name__ = f"build_{table}"
    job.__doc__ = f"Build {table} for the newest snapshot, replace its partition and return the stored rows."
    return job


build_overview_kpis = _build("ads_overview")
build_hospital_ranking = _build("ads_hospital_ranking")
build_doctor_ranking = _build("ads_doctor_ranking")
build_disease_analysis = _build("ads_disease_analysis")
build_region_resource = _build("ads_region_medical_resource")
build_department_service = _build("ads_department_service_analysis")
build_consultation_trend = _build("ads_consultation_trend")
build_doctor_title = _build("ads_doctor_title_analysis")
build_hospital_level = _build("ads_hospital_level_analysis")
build_price_range = _build("ads_price_range_analysis")
build_satisfaction = _build("ads_satisfaction_analysis")
build_city_comparison = _build("ads_city_medical_comparison")


def build_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Write the six summary tables for every snapshot; rows per (summary, dt) as stored."""
    base = load_base(spark, root)
    dts = marts.snapshot_dates(base.doctors)
    warehouse = warehouse_dir(spark, root)
    stored = etl.persist_summaries(spark, base, warehouse, dts, etl.stored_facts(base, warehouse)[0])
    out = None
    for name in etl.SUMMARY_TABLES:
        part = stored[name].groupBy("dt").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("summary"), "dt", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def mart_etl_run(spark: SparkSession, root: str) -> DataFrame:
    return etl.run_etl(spark, load_base(spark, root), warehouse_dir(spark, root), mode="full", as_of=DEFAULT_AS_OF)


def mart_etl_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the newest snapshot only."""
    base = load_base(spark, root)
    newest = marts.snapshot_dates(base.doctors)[-1]
    return etl.run_etl(spark, base, warehouse_dir(spark, root), dt=newest, mode="incremental", as_of=DEFAULT_AS_OF)


# ------------------------------------------------------------ reports

def overview_indicators(spark: SparkSession, root: str) -> DataFrame:
    return reports.overview_indicators(_mart(spark, root, "ads_overview"))


def department_service(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_service(_mart(spark, root, "ads_department_service_analysis"))


def department_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_satisfaction(_mart(spark, root, "ads_department_service_analysis"))


def department_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_distribution(_mart(spark, root, "ads_department_service_analysis"))


def department_scores(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_scores(_mart(spark, root, "ads_department_service_analysis"))


def region_resources(spark: SparkSession, root: str) -> DataFrame:
    return reports.region_resources(_mart(spark, root, "ads_region_medical_resource"))


def consultation_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.consultation_trend(_mart(spark, root, "ads_consultation_trend"), period="day")


def consultation_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.consultation_trend(_mart(spark, root, "ads_consultation_trend"), period="month")


def daily_trend_chart(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_trend_chart(_mart(spark, root, "ads_consultation_trend"))


def recent_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_volume(_mart(spark, root, "ads_consultation_trend"))


def realtime_volume(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's realtime strip: the 24 latest dates of volume, oldest first."""
    return reports.realtime_volume(_mart(spark, root, "ads_consultation_trend"))


def disease_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.disease_breakdown(_mart(spark, root, "ads_disease_analysis"))


def hospital_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.hospital_ranking_page(_mart(spark, root, "ads_hospital_ranking"))


def doctor_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.doctor_ranking_page(_mart(spark, root, "ads_doctor_ranking"))


def doctor_ranking_end(spark: SparkSession, root: str, page_size: int = 10) -> DataFrame:
    """The last page of the doctor ranking: those with the fewest consultations.

    The ranking is stored in its order once for each state of the base tables, so no page sorts the mart again.
    """
    mart, order = _mart(spark, root, "ads_doctor_ranking"), reports.doctor_order()
    name = job_dir(spark, root, "rankings", f"doctors-{etl.input_signature(load_base(spark, root))}")
    folder = kept_ranking(mart, order, name, int(spark.conf.get("spark.sql.shuffle.partitions")))
    last = max(1, -(-ranked_rows(spark, folder) // page_size))
    return reports.ranked_doctors(ranked_page(spark, folder, mart.schema, order, last, page_size))


def doctors_by_title(spark: SparkSession, root: str) -> DataFrame:
    # Chief physician, the most senior title.
    return reports.doctors_by_title(_mart(spark, root, "ads_doctor_ranking"), "主任医师")


def disease_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.disease_ranking(_mart(spark, root, "ads_disease_analysis"))


def hospital_level_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.hospital_level_page(_mart(spark, root, "ads_hospital_level_analysis"))


def price_range_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_range_page(_mart(spark, root, "ads_price_range_analysis"))


def satisfaction_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.satisfaction_page(_mart(spark, root, "ads_satisfaction_analysis"))


def doctor_title_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.doctor_title_page(_mart(spark, root, "ads_doctor_title_analysis"))


def city_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_comparison_page(_mart(spark, root, "ads_city_medical_comparison"))


def city_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail of the city with the most doctors in the newest snapshot."""
    mart = _mart(spark, root, "ads_city_medical_comparison")
    busiest = (reports.at_dt(mart).where(F.col("city").isNotNull())
               .orderBy(F.col("doctor_count").desc(), F.col("city").asc()).limit(1).select("city").scalar())
    return reports.city_detail(mart, busiest)


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    tables = sorted({spec[0] for spec in reports.CHART_SPECS.values()} | {"ads_consultation_trend"})
    return reports.all_chart_series(_marts(spark, root, tables))


def chart_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.chart_table(_marts(spark, root, ["ads_doctor_ranking"]), "doctor_ranking")


def consultation_trend_week(spark: SparkSession, root: str) -> DataFrame:
    """Weeks of the spring term, its first and last week cut to the days in range."""
    return reports.consultation_trend(_mart(spark, root, "ads_consultation_trend"), "2024-02-07", "2024-05-22", "week",
                                      limit=None)


def department_service_by_name(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_service(_mart(spark, root, "ads_department_service_analysis"), department="心血管内科")


def chart_series_by_chart(spark: SparkSession, root: str) -> DataFrame:
    """The series of all seven dashboard charts."""
    tables = sorted({reports.CHART_SPECS[c][0] for c in reports.DASHBOARD_CHARTS if c != "trend"})
    built = mart_frames(spark, root, [*tables, "ads_consultation_trend"])
    return reduce(DataFrame.unionByName, [reports.dashboard_chart(built, c) for c in reports.DASHBOARD_CHARTS])


def snapshot_rankings(spark: SparkSession, root: str) -> DataFrame:
    """All ranking pages of the oldest snapshot."""
    oldest = load_base(spark, root).doctors.agg(F.min("dt")).first()[0]
    tables = sorted({table for table, *_ in reports.RANKING_PAGES.values()})
    return reports.snapshot_rankings(mart_frames(spark, root, tables, oldest), oldest)


def doctor_history(spark: SparkSession, root: str) -> DataFrame:
    return history.doctor_history(load_base(spark, root))


def consultation_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return history.consultation_reconciliation(load_base(spark, root))


def ranking_changes(spark: SparkSession, root: str) -> DataFrame:
    """Moves in the three rankings between all snapshots."""
    tables = ["ads_hospital_ranking", "ads_doctor_ranking", "ads_disease_analysis"]
    return history.ranking_changes(mart_frames(spark, root, tables), marts.snapshot_dates(load_base(spark, root).doctors))
