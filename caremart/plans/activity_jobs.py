"""Runnable log-analytics jobs: each takes a session and the folder of input tables.

``as_of`` is fixed at the end of the loaded half-year so that runs are
reproducible; the operators themselves take it as a parameter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.functions.exprs import DEFAULT_AS_OF
from caremart.operators import activity, history, lockout, reports
from caremart.operators.marts import MART_SCHEMAS
from caremart.plans.mart_jobs import mart_frames
from caremart.sources.warehouse import BASE_TABLES, LOG_TABLES, row_count_audit, table_scan

AS_OF = DEFAULT_AS_OF


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return table_scan(spark, root, name)


def user_activity(spark, root):
    return activity.user_activity(_t(spark, root, "audit_logs"), AS_OF)


def user_activity_month(spark, root):
    return activity.user_activity(_t(spark, root, "audit_logs"), AS_OF, period="month")


def user_activity_by_period(spark, root):
    return activity.user_activity_by_period(_t(spark, root, "audit_logs"), AS_OF)


def active_users_change(spark, root):
    return activity.active_users_change(_t(spark, root, "audit_logs"), AS_OF)


def active_today(spark, root):
    return activity.active_today(_t(spark, root, "audit_logs"), _t(spark, root, "users"), AS_OF)


def online_users(spark, root):
    return activity.online_users(_t(spark, root, "device_sessions"), _t(spark, root, "audit_logs"), AS_OF)


def login_trend(spark, root):
    return activity.login_trend(_t(spark, root, "audit_logs"), AS_OF)


def login_trend_approx(spark, root):
    return activity.login_trend_approx(_t(spark, root, "audit_logs"))


def system_alerts(spark, root):
    return activity.system_alerts(_t(spark, root, "audit_logs"), AS_OF)


def user_counts(spark, root):
    return activity.user_counts(_t(spark, root, "users"), AS_OF)


def resource_usage(spark, root):
    return activity.resource_usage(_t(spark, root, "cluster_metrics"), _t(spark, root, "database_metrics"),
                                   _t(spark, root, "users"), AS_OF)


def usage_statistics(spark, root):
    return activity.usage_statistics(_t(spark, root, "datasource_usage"), AS_OF)


def daily_executions(spark, root):
    return activity.daily_executions(_t(spark, root, "collection_executions"), AS_OF)


def task_statistics(spark, root):
    return activity.task_statistics(_t(spark, root, "collection_tasks"))


def task_status(spark, root):
    return activity.task_status(_t(spark, root, "collection_tasks"), _t(spark, root, "collection_sources"),
                                _t(spark, root, "collection_executions"))


def source_statistics(spark, root):
    return activity.source_statistics(_t(spark, root, "datasources"))


def source_scorecard(spark, root):
    return activity.source_scorecard(_t(spark, root, "datasources"), _t(spark, root, "datasource_usage"),
                                     _t(spark, root, "database_metrics"), AS_OF)


def search_sources(spark, root):
    """The relational sources of the registry, the default one first."""
    return activity.search_sources(_t(spark, root, "datasources"), type_="mysql")


def system_logs(spark, root):
    return activity.system_logs(_t(spark, root, "audit_logs"), AS_OF)


def history_page(spark, root):
    return activity.history_page(_t(spark, root, "datasource_usage"))


def search_users(spark, root):
    return activity.search_users(_t(spark, root, "users"), search="river")


def latest_metric(spark, root):
    return activity.latest_metric(_t(spark, root, "cluster_metrics"))


def metric_history(spark, root):
    return activity.metric_history(_t(spark, root, "cluster_metrics"))


def utilisation(spark, root):
    return activity.utilisation(_t(spark, root, "cluster_metrics"))


def session_overflow(spark, root):
    return activity.session_overflow(_t(spark, root, "device_sessions"))


def rate_violations(spark, root):
    return activity.rate_violations(_t(spark, root, "audit_logs"))


def lockout_audit(spark, root):
    return lockout.lockout_audit(_t(spark, root, "audit_logs"))


def enrich_clients(spark, root):
    return activity.enrich_clients(_t(spark, root, "audit_logs"))


def mask_columns(spark, root):
    return activity.mask_columns(_t(spark, root, "users"), ["phone", "email"])


def home_summary(spark: SparkSession, root: str) -> DataFrame:
    """One home-page row: user, session, alert, overview and row-count figures with four short lists."""
    audit, users = _t(spark, root, "audit_logs"), _t(spark, root, "users")
    sessions = _t(spark, root, "device_sessions")
    built = mart_frames(spark, root, ["ads_overview", "ads_department_service_analysis", "ads_disease_analysis",
                                      "ads_consultation_trend"])
    overview, departments = built["ads_overview"], built["ads_department_service_analysis"]
    diseases, trend = built["ads_disease_analysis"], built["ads_consultation_trend"]
    tables = {n: _t(spark, root, n) for n in (*BASE_TABLES, *LOG_TABLES)}
    total_rows = row_count_audit(tables).where(F.col("table_name").isNull()).select(
        F.col("row_count").alias("total_rows"))

    def as_list(df: DataFrame, name: str, order: str, *fields: str) -> DataFrame:
        # Each list is already cut to at most 30 rows.
        return df.agg(F.sort_array(F.collect_list(F.struct(order, *fields))).alias(name))

    login = as_list(activity.login_trend(audit, AS_OF), "login_trend", "login_date", "users")
    dist = reports.department_distribution(departments).withColumn(
        "_o", F.row_number().over(Window.orderBy(F.col("value").desc(), "name")))
    dept_list = as_list(dist, "department_distribution", "_o", "name", "value")
    vol = as_list(reports.recent_volume(trend), "recent_volume", "consultation_date", "value")
    top = reports.at_dt(diseases).orderBy(F.col("consultation_count").desc(), "disease_name",
                                          F.col("disease_category").asc_nulls_first()).limit(10) \
        .withColumn("_o", F.row_number().over(Window.orderBy(
            F.col("consultation_count").desc(), "disease_name", F.col("disease_category").asc_nulls_first())))
    top_list = as_list(top, "top_diseases", "_o", "disease_name", "consultation_count")
    parts = [
        activity.active_today(audit, users, AS_OF), activity.online_users(sessions, audit, AS_OF),
        activity.system_alerts(audit, AS_OF), activity.user_counts(users, AS_OF),
        reports.overview_indicators(overview).drop("dt"), total_rows, login, dept_list, vol, top_list,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


def home_page(spark: SparkSession, root: str) -> DataFrame:
    """The admin home page as one row of counts, two trends and two top-10 lists."""
    audit, users = _t(spark, root, "audit_logs"), _t(spark, root, "users")
    built = mart_frames(spark, root, list(MART_SCHEMAS))
    total = reduce(DataFrame.unionByName, [mart.agg(F.count(F.lit(1)).alias("n")) for mart in built.values()])

    def entries(rows: DataFrame, name: str, key: str, value: str, label: str, order: Column) -> DataFrame:
        # Every list is cut to at most 30 rows before it gets here.
        pair = F.struct(F.col(key).alias(label), F.col(value).cast("long").alias("value"))
        listed = rows.select(F.row_number().over(Window.orderBy(order, key)).alias("_at"), pair.alias("_entry"))
        return listed.agg(F.transform(F.array_sort(F.collect_list(F.struct("_at", "_entry"))),
                                      lambda e: e["_entry"]).alias(name))

    diseases = built["ads_disease_analysis"].orderBy(
        F.col("consultation_count").desc_nulls_last(), F.col("disease_name").asc_nulls_first()).limit(10)
    parts = [
        activity.user_counts(users, AS_OF), activity.active_today(audit, users, AS_OF),
        activity.online_users(_t(spark, root, "device_sessions"), audit, AS_OF), activity.system_alerts(audit, AS_OF),
        reports.overview_indicators(built["ads_overview"]).select(
            "hospitals", "doctors", "consultations", "diseases", "cities", "departments"),
        total.agg(F.sum("n").alias("total_records")),
        entries(activity.login_trend(audit, AS_OF), "login_trend", "login_date", "users", "date", F.col("login_date")),
        entries(reports.recent_volume(built["ads_consultation_trend"]), "recent_trend", "consultation_date", "value",
                "date", F.col("consultation_date").desc()),
        entries(reports.department_distribution(built["ads_department_service_analysis"]), "department_dist", "name",
                "value", "name", F.col("value").desc()),
        entries(diseases, "disease_dist", "disease_name", "consultation_count", "name",
                F.col("consultation_count").desc()),
    ]
    return reduce(DataFrame.crossJoin, parts)  # one row each


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    return history.user_retention(_t(spark, root, "users"), _t(spark, root, "audit_logs"), AS_OF)
