"""Operational analytics over the back end's logs: logins, sessions, alerts, usage and metrics.

All functions take the log tables as DataFrames and an ``as_of`` time
(``yyyy-MM-dd HH:mm:ss``, read as TIMESTAMP_NTZ) instead of the wall clock,
so any past day can be replayed. Rows after ``as_of`` are ignored.
One-row summaries are single global aggregates (partial aggregation on
every task, one merge), combined with one-row cross joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.exprs import (
    DEFAULT_AS_OF, SYSTEM_USER, UNKNOWN_IP, as_of_lit, blank_to, epoch_micros, first_match, half_up_change,
    interval, is_login, mask, period_label, relative_age,
)


def _until(df: DataFrame, as_of, column: str = "created_at") -> DataFrame:
    return df.where(F.col(column) <= as_of_lit(as_of))


def _today(as_of) -> F.Column:
    return F.to_date(as_of_lit(as_of))


def _day_start(as_of, days_back: int, column: str = "created_at") -> F.Column:
    """``column`` on or after midnight ``days_back`` days before the day of ``as_of``.

    The bound is worked out here, so the filter reaches the Parquet reader as
    a literal comparison and row groups outside the window are skipped.
    """
    import datetime as _dt
    if as_of is None:
        as_of = DEFAULT_AS_OF
    t = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
    start = _dt.datetime.combine(t.date() - _dt.timedelta(days=days_back), _dt.time())
    return F.col(column) >= as_of_lit(start)


def login_rows(audit: DataFrame, as_of) -> DataFrame:
    return _until(audit, as_of).where(is_login("action"))


# ------------------------------------------------------------ logins

def user_activity(audit: DataFrame, as_of=None, period: str = "week", limit: int = 30) -> DataFrame:
    """Login rows and distinct login users per day over a trailing span (no zero fill)."""
    span = min(31 * limit, 365) if period == "month" else min(limit, 90)
    day = F.to_date("created_at")
    rows = login_rows(audit, as_of).where(_day_start(as_of, span - 1)).where(
        (day >= F.date_sub(_today(as_of), span - 1)) & (day <= _today(as_of)))
    return (rows.groupBy(day.alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("login_count"), F.count_distinct("user_id").alias("active_users"))
            .orderBy("activity_date"))


def user_activity_by_period(audit: DataFrame, as_of=None, period: str = "week", limit: int = 30) -> DataFrame:
    """Login rows and distinct users per day, Monday week or month over the last ``limit`` days."""
    if period not in ("day", "week", "month"):
        raise ValueError("period is day, week or month")
    rows = login_rows(audit, as_of).where(F.col("created_at") >= as_of_lit(as_of) - interval(limit, "DAYS"))
    out = (rows.groupBy(period_label(F.to_date("created_at"), period).alias("period"))
           .agg(F.count(F.lit(1)).alias("login_count"), F.count_distinct("user_id").alias("active_users")))
    return out.orderBy(F.col("period").desc()).limit(limit).orderBy("period")


def active_users_change(audit: DataFrame, as_of=None) -> DataFrame:
    """Distinct users whose action is exactly ``login`` (any case) today and yesterday, and the change."""
    day = F.to_date("created_at")
    today = _today(as_of)
    rows = (_until(audit, as_of).where(_day_start(as_of, 1)).where(F.lower("action") == "login")
            .where(day >= F.date_sub(today, 1)))
    counts = rows.agg(
        F.count_distinct(F.when(day == today, F.col("user_id"))).alias("today_users"),
        F.count_distinct(F.when(day == F.date_sub(today, 1), F.col("user_id"))).alias("yesterday_users"))
    change = (F.when(F.col("yesterday_users") > 0, half_up_change("today_users", "yesterday_users"))
              .when(F.col("today_users") > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
    return counts.select("today_users", "yesterday_users", change.alias("change_percent"))


def active_today(audit: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Distinct login users today; if none, undeleted users whose last login is today."""
    today = _today(as_of)
    n = (login_rows(audit, as_of).where(_day_start(as_of, 0)).where(F.to_date("created_at") == today)
         .agg(F.count_distinct("user_id").alias("n")))
    fallback = (users.where(~F.col("is_deleted"))
                .where((F.to_date("last_login") == today) & (F.col("last_login") <= as_of_lit(as_of)))
                .agg(F.count(F.lit(1)).alias("m")))
    return n.crossJoin(fallback).select(
        F.when(F.col("n") > 0, F.col("n")).otherwise(F.col("m")).cast("long").alias("active_today"))


def online_users(sessions: DataFrame, audit: DataFrame, as_of=None) -> DataFrame:
    """Distinct users with an active, unexpired session; if none, login users of the last 45 minutes."""
    t = as_of_lit(as_of)
    n = (sessions.where(F.col("is_active") & (F.col("created_at") <= t)
                        & (F.col("expired_at").isNull() | (F.col("expired_at") > t)))
         .agg(F.count_distinct("user_id").alias("n")))
    recent = (login_rows(audit, as_of).where(F.col("created_at") > t - interval(45, "MINUTES"))
              .agg(F.count_distinct("user_id").alias("m")))
    return n.crossJoin(recent).select(
        F.when(F.col("n") > 0, F.col("n")).otherwise(F.col("m")).cast("long").alias("online_users"))


def login_trend(audit: DataFrame, as_of=None, days: int = 14) -> DataFrame:
    """Distinct login users per day over the last ``days`` calendar days, today included."""
    day = F.to_date("created_at")
    rows = (login_rows(audit, as_of).where(F.col("user_id").isNotNull())
            .where(_day_start(as_of, days - 1)).where(day >= F.date_sub(_today(as_of), days - 1)))
    return (rows.groupBy(day.alias("login_date")).agg(F.count_distinct("user_id").alias("users"))
            .orderBy("login_date"))


def login_trend_approx(audit: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct login users per day over the whole history.

    Each task folds its rows into one HLL sketch per day (2^k registers,
    about 0.8% standard error at k = 14); only sketches are shuffled, so
    the cost does not grow with the number of distinct users. Small days
    stay in the sketch's exact coupon mode.
    """
    rows = audit.where(is_login("action")).where(F.col("user_id").isNotNull())
    return (rows.groupBy(F.to_date("created_at").alias("login_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_config_k)).cast("long").alias("users"))
            .orderBy("login_date"))


# ------------------------------------------------------------ counts

def system_alerts(audit: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    t = as_of_lit(as_of)
    rows = audit.where((F.col("created_at") >= t - interval(days, "DAYS")) & (F.col("created_at") <= t))
    return rows.agg(F.count_if(F.lower("status").isin("failed", "error")).cast("long").alias("system_alerts"))


def user_counts(users: DataFrame, as_of=None) -> DataFrame:
    """Undeleted users joined by ``as_of``: total, active, and logged in within 7 days."""
    t = as_of_lit(as_of)
    rows = users.where(~F.col("is_deleted")).where(F.col("date_joined") <= t)
    recent = (F.col("last_login") >= t - interval(7, "DAYS")) & (F.col("last_login") <= t)
    return rows.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("is_active")).alias("active_users"),
        F.count_if(recent).alias("recent_users"))


def resource_usage(metrics: DataFrame, databases: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Cluster and database samples of the last 24 hours with mean CPU, memory and disk, and the user counts.

    NULL measures count as 0. Memory comes from the clusters, or from the databases if no cluster reports any.
    """
    t = as_of_lit(as_of)
    recent = (F.col("created_at") >= t - interval(24, "HOURS")) & (F.col("created_at") <= t)

    def mean0(c: str) -> F.Column:
        return F.coalesce(F.avg(F.coalesce(F.col(c), F.lit(0.0))), F.lit(0.0))

    def rounded(c: F.Column) -> F.Column:
        return F.round(c, 1)

    clusters = metrics.where(recent).agg(
        F.count_distinct("cluster_id").alias("clusters"), F.count(F.lit(1)).alias("_cluster_samples"),
        mean0("cpu_usage").alias("_cpu"), mean0("memory_percent").alias("_memory"), mean0("hdfs_percent").alias("_disk"))
    sources = databases.where(recent).agg(
        F.count_distinct("datasource_id").alias("databases"), F.count(F.lit(1)).alias("_database_samples"),
        mean0("memory_percent").alias("_database_memory"))
    memory = F.when(F.col("_memory") > 0, F.col("_memory")).otherwise(F.col("_database_memory"))
    return clusters.crossJoin(sources).select(
        "clusters", "databases", (F.col("_cluster_samples") + F.col("_database_samples")).alias("samples"),
        rounded(F.col("_cpu")).alias("avg_cpu"), rounded(memory).alias("avg_memory"),
        rounded(F.col("_disk")).alias("avg_disk")).crossJoin(user_counts(users, as_of))


def usage_statistics(usage: DataFrame, as_of=None, datasource_id=None, days: int = 7) -> DataFrame:
    """Per operation type and overall (type NULL): total, success, failure, durations, success fraction."""
    t = as_of_lit(as_of)
    rows = usage.where((F.col("created_at") >= t - interval(days, "DAYS")) & (F.col("created_at") <= t))
    if datasource_id is not None:
        rows = rows.where(F.col("datasource_id") == F.lit(datasource_id))
    measures = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success")).alias("success"),
        F.coalesce(F.sum(F.coalesce("duration", F.lit(0))), F.lit(0)).cast("long").alias("total_duration"),
    ]
    per = rows.groupBy("operation_type").agg(*measures)
    overall = rows.agg(*measures).select(F.lit(None).cast("string").alias("operation_type"), "*")
    out = per.unionByName(overall)
    return out.select(
        "operation_type", "total", "success", (F.col("total") - F.col("success")).alias("failure"),
        "total_duration",
        F.when(F.col("total") > 0, F.col("total_duration") / F.col("total")).otherwise(F.lit(0.0))
        .alias("avg_duration"),
        F.when(F.col("total") > 0, F.col("success") / F.col("total")).otherwise(F.lit(0.0)).alias("success_rate"))


def daily_executions(executions: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Runs per day for the ``days`` days before today, zero-filled, labelled ``MM-dd``."""
    today = _today(as_of)
    spark = executions.sparkSession
    first = F.to_date(as_of_lit(as_of) - interval(days, "DAYS"))
    calendar = spark.range(1).select(F.explode(F.sequence(first, F.date_sub(today, 1))).alias("run_date"))
    runs = (_until(executions, as_of).where(F.col("start_time").isNotNull())
            .where((F.to_date("start_time") >= first) & (F.to_date("start_time") < today))
            .groupBy(F.to_date("start_time").alias("run_date")).agg(F.count(F.lit(1)).alias("run_count")))
    # The calendar holds ``days`` rows.
    return (F.broadcast(calendar).join(runs, "run_date", "left")
            .select("run_date", F.date_format("run_date", "MM-dd").alias("label"),
                    F.coalesce("run_count", F.lit(0)).cast("long").alias("run_count"))
            .orderBy("run_date"))


def task_statistics(tasks: DataFrame) -> DataFrame:
    """Total, running, completed, failed; success percent of all tasks; mean positive duration (2 places)."""
    agg = tasks.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "running").alias("running"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.avg(F.when(F.col("duration") > 0, F.col("duration"))).alias("_d"))
    from caremart.functions.exprs import half_up_ratio
    return agg.select(
        "total", "running", "completed", "failed",
        F.coalesce(half_up_ratio("completed", "total"), F.lit(0.0)).alias("success_rate"),
        F.coalesce(F.round("_d", 2), F.lit(0.0)).alias("avg_duration"))


def task_status(tasks: DataFrame, sources: DataFrame, executions: DataFrame) -> DataFrame:
    """Every task with its source and newest execution; NULLs where it has none."""
    copied = ["start_time", "end_time", "total_records", "success_records", "failed_records", "error_message"]
    newest = executions.groupBy("task_id").agg(
        F.max_by(F.struct("id", "status", *copied), F.struct("created_at", "id")).alias("e"))
    named = sources.select(F.col("id").alias("source_id"), F.col("name").alias("source_name"),
                           F.col("type").alias("source_type"))
    known = tasks.select(F.col("id").alias("task_id"), F.col("name").alias("task_name"),
                         F.col("status").alias("task_status"), "source_id")
    return known.join(named, "source_id", "left").join(newest, "task_id", "left").select(
        "task_id", "task_name", "task_status", "source_id", "source_name", "source_type",
        F.col("e.id").alias("execution_id"), F.col("e.status").alias("execution_status"),
        *[F.col(f"e.{c}").alias(c) for c in copied])


def source_statistics(sources: DataFrame) -> DataFrame:
    """Active sources: total, online, offline, default, mean latency ignoring NULL and 0, and per health."""
    measured = F.when(F.col("latency") != 0, F.col("latency"))
    return sources.where("is_active").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("is_connected").alias("online"),
        F.count_if(~F.coalesce("is_connected", F.lit(False))).alias("offline"),
        F.count_if("is_default").alias("default_count"),
        F.avg(measured).alias("avg_latency"),
        *[F.count_if(F.col("health") == health).alias(health) for health in ("healthy", "unhealthy", "inactive")])


def source_scorecard(sources: DataFrame, usage: DataFrame, samples: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Every active source with its recent operations, its last use ever, and its newest memory reading."""
    t = as_of_lit(as_of)
    recent = F.col("created_at") >= t - interval(days, "DAYS")
    used = _until(usage, as_of).groupBy("datasource_id").agg(
        F.count_if(recent).alias("operations"),
        F.avg(F.when(recent, F.col("success").cast("double"))).alias("success_rate"),
        F.avg(F.when(recent, F.coalesce("duration", F.lit(0)))).alias("avg_duration"),
        F.max("created_at").alias("last_used"))
    newest = _until(samples, as_of, "timestamp").groupBy("datasource_id").agg(
        F.max_by("memory_percent", F.struct("timestamp", "id")).alias("memory_percent"))
    active = sources.where("is_active").select(F.col("id").alias("datasource_id"), "name", "type")
    return active.join(used, "datasource_id", "left").join(newest, "datasource_id", "left").select(
        "datasource_id", "name", "type", F.coalesce("operations", F.lit(0)).alias("operations"),
        F.coalesce("success_rate", F.lit(0.0)).alias("success_rate"),
        F.coalesce("avg_duration", F.lit(0.0)).alias("avg_duration"), "last_used", "memory_percent")


# ------------------------------------------------------------ listings

def system_logs(audit: DataFrame, as_of=None, level: str | None = None, limit: int = 20) -> DataFrame:
    """Newest audit rows as log lines with display defaults and an age label."""
    rows = _until(audit, as_of)
    if level is not None:
        rows = rows.where(F.col("status") == F.lit(level))
    top = rows.orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(limit)
    return top.select(
        "id", blank_to("username", SYSTEM_USER).alias("user"), F.col("action").alias("description"),
        blank_to("ip_address", UNKNOWN_IP).alias("ip"), blank_to("status", "info").alias("status"),
        "created_at", relative_age("created_at", as_of_lit(as_of)).alias("age")
    ).orderBy(F.col("created_at").desc(), F.col("id").desc())


def history_page(log: DataFrame, filters: dict | None = None, skip: int = 0, limit: int = 100,
                 order: str = "created_at") -> DataFrame:
    """Equality filters, newest first, rows ``skip+1 .. skip+limit``, with total and page flags."""
    rows = log
    for column, value in (filters or {}).items():
        if value is not None:
            rows = rows.where(F.col(column) == F.lit(value))
    top = rows.orderBy(F.col(order).desc(), F.col("id").desc())
    if skip:
        top = top.offset(skip)
    top = top.limit(limit)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return top.crossJoin(F.broadcast(total)).select(
        *log.columns, "total", F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("pages"),
        (F.lit(skip + limit) < F.col("total")).alias("has_next"), F.lit(skip > 0).alias("has_previous"))


def search_users(users: DataFrame, search: str | None = None, status: str | None = None,
                 role: str | None = None, page_no: int = 1, page_size: int = 10) -> DataFrame:
    """Undeleted users matching a term in username, phone or email (any case), with filters, paged by id."""
    rows = users.where(~F.col("is_deleted"))
    if search:
        term = search.lower()
        rows = rows.where(F.lower("username").contains(term) | F.lower("phone").contains(term)
                          | F.lower("email").contains(term))
    if status == "active":
        rows = rows.where(F.col("is_active"))
    elif status == "inactive":
        rows = rows.where(~F.col("is_active"))
    if role == "super":
        rows = rows.where(F.col("is_superuser"))
    elif role == "staff":
        rows = rows.where(F.col("is_staff") & ~F.col("is_superuser"))
    elif role == "normal":
        rows = rows.where(~F.col("is_staff") & ~F.col("is_superuser"))
    top = rows.orderBy("id").offset((page_no - 1) * page_size).limit(page_size)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return top.crossJoin(F.broadcast(total)).select("id", "username", "email", "phone", "is_active", "total")


def search_sources(sources: DataFrame, type_: str | None = None, keyword: str | None = None,
                   connected: bool | None = None, skip: int = 0, limit: int = 100) -> DataFrame:
    """Active sources by type and keyword (name, host, database); default first, then latest update."""
    rows = sources.where(F.col("is_active"))
    if type_:
        rows = rows.where(F.lower("type") == type_.lower())
    if keyword:
        k = keyword.lower()
        rows = rows.where(F.lower("name").contains(k) | F.lower("host").contains(k) | F.lower("database").contains(k))
    if connected is True:
        rows = rows.where(F.col("is_connected"))
    elif connected is False:
        rows = rows.where(~F.coalesce(F.col("is_connected"), F.lit(False)))
    top = rows.orderBy(F.col("is_default").desc_nulls_last(), F.col("updated_at").desc_nulls_last(), F.col("id"))
    if skip:
        top = top.offset(skip)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return top.limit(limit).crossJoin(F.broadcast(total))


# ------------------------------------------------------------ metrics and sessions

def latest_metric(metrics: DataFrame, key: str = "cluster_id") -> DataFrame:
    """Newest sample per key (greatest timestamp, then greatest id), as one partial-then-final aggregate."""
    cols = [c for c in metrics.columns if c != key]
    newest = metrics.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct("timestamp", "id")).alias("r"))
    return newest.select(*[F.col(f"r.{c}").alias(c) if c != key else F.col(key) for c in metrics.columns])


def metric_history(metrics: DataFrame, key: str = "cluster_id", limit: int = 100) -> DataFrame:
    """Newest ``limit`` samples per key with their position (1 = newest).

    ``row_number() <= limit`` lets Spark cut each group to ``limit`` rows on
    every map task before the shuffle, so a key with most of the samples
    still moves only ``limit`` rows per task.
    """
    w = Window.partitionBy(key).orderBy(F.col("timestamp").desc(), F.col("id").desc())
    return (metrics.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= limit).withColumn("position", F.col("position").cast("int")))


def utilisation(metrics: DataFrame) -> DataFrame:
    """Memory and storage percent of each sample; NULL when used is NULL or total is NULL or 0."""
    def pct(used: str, total: str) -> F.Column:
        return F.when(F.col(total) != 0, F.col(used) / F.col(total) * F.lit(100.0))
    return metrics.select("id", "cluster_id", "timestamp", pct("memory_used", "memory_total").alias("memory_util"),
                          pct("hdfs_used", "hdfs_total").alias("storage_util"))


def session_overflow(sessions: DataFrame, max_sessions: int = 3) -> DataFrame:
    """For users with at least ``max_sessions`` active sessions, their least recently active one."""
    active = sessions.where(F.col("is_active"))
    seen = F.coalesce(F.col("last_active_at"), F.col("created_at"))
    per = active.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_sessions"), F.min(F.struct(seen.alias("t"), F.col("id"))).alias("s"))
    return per.where(F.col("active_sessions") >= max_sessions).select(
        "user_id", F.col("s.id").alias("session_id"), "active_sessions")


def rate_violations(events: DataFrame, key: str = "ip_address", window_s: int = 60,
                    max_requests: int = 100, time_col: str = "created_at") -> DataFrame:
    """Requests per key in ``(t - window, t]`` for every row, flagged above ``max_requests``.

    Time is cut into buckets one window wide. Each row is placed in its own
    bucket and, as context, in the next one; a row's window then lies inside
    its own (key, bucket) partition. A busy key is therefore spread over
    many tasks, each holding at most two windows of its rows.
    """
    us = epoch_micros(time_col)
    width = window_s * 1_000_000
    rows = events.where(F.col(key).isNotNull()).select("id", key, time_col, us.alias("_us"))
    rows = rows.withColumn("_bucket", F.floor(F.col("_us") / F.lit(width)))
    own = rows.withColumn("_own", F.lit(True))
    context = rows.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy(key, "_bucket").orderBy("_us").rangeBetween(-(width - 1), 0)
    counted = own.unionByName(context).withColumn("request_count", F.count(F.lit(1)).over(w))
    return counted.where("_own").select(
        "id", key, time_col, F.col("request_count").cast("long").alias("request_count"),
        (F.col("request_count") > max_requests).alias("flagged"))


# ------------------------------------------------------------ client details

# Browser and OS names as matched in the agent string, first match wins.
BROWSERS = [("Chrome", "Chrome"), ("Firefox", "Firefox"), ("Safari", "Safari"), ("Edge", "Edge")]
SYSTEMS = [("Windows", "Windows"), ("Mac", "macOS"), ("Linux", "Linux"), ("Android", "Android"), ("iPhone", "iOS")]
MOBILE_MARKERS = ["Mobile", "Android", "iPhone"]
LOCAL_ADDRESSES = ["127.0.0.1", "::1", "localhost"]


def enrich_clients(audit: DataFrame) -> DataFrame:
    """Browser, OS, device class, client address and location label of each audit row."""
    agent = F.col("user_agent")
    empty = agent.isNull() | (agent == "")
    mobile = F.lit(False)
    for m in MOBILE_MARKERS:
        mobile = mobile | agent.contains(m)
    client_ip = F.trim(F.split_part(F.col("ip_address"), F.lit(","), F.lit(1)))
    client_ip = F.when(F.col("ip_address").isNull(), F.lit(None).cast("string")).otherwise(client_ip)
    local = client_ip.isNull() | (client_ip == "") | client_ip.isin(LOCAL_ADDRESSES)
    return audit.select(
        "id",
        F.when(empty, F.lit("unknown")).otherwise(first_match(agent, BROWSERS, "Unknown")).alias("browser"),
        F.when(empty, F.lit("unknown")).otherwise(first_match(agent, SYSTEMS, "Unknown")).alias("os"),
        F.when(empty, F.lit("unknown")).when(mobile, F.lit("Mobile")).otherwise(F.lit("Desktop")).alias("device"),
        client_ip.alias("client_ip"),
        F.when(local, F.lit("本地")).otherwise(F.lit("未知地区")).alias("location"))


def mask_columns(df: DataFrame, columns: list[str], visible: int = 3, key: str = "id") -> DataFrame:
    return df.select(key, *[mask(c, visible).alias(c) for c in columns])
