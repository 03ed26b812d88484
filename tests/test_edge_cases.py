"""Hand-computed edge cases on small rows built here (the values are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caremart.functions.exprs import half_up_change, mask, relative_age, as_of_lit
from caremart.operators import activity, reports, lockout
from caremart.operators.access import hierarchy_visible

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_department_weighting_and_blank_departments(spark):
    rows = [("内科", 10, 0, 1, 100.0, 4.0, 50.0, "A", "20240630"),
            ("内科", 30, 0, 1, None, 5.0, 50.0, "B", "20240630"),
            (None, 5, 0, 1, 1.0, 1.0, 1.0, "C", "20240630"),
            ("  ", 5, 0, 1, 1.0, 1.0, 1.0, "C", "20240630")]
    mart = spark.createDataFrame(rows, "department string, consultation_count bigint, doctor_count bigint, "
                                       "hospital_count bigint, avg_consultation_price double, "
                                       "avg_recommendation_star double, online_ratio double, top_hospital string, "
                                       "dt string")
    out = reports.department_service(mart).collect()
    assert len(out) == 1
    assert out[0].consultation_count == 40 and out[0].avg_consultation_price == pytest.approx(25.0)
    assert out[0].top_hospital == "B"


def test_zero_weights_give_zero_means(spark):
    mart = spark.createDataFrame([("外科", 0, 3.0, "20240630")],
                                 "department string, consultation_count bigint, avg_recommendation_star double, "
                                 "dt string").withColumn("top_hospital", F.lit("H"))
    out = reports.department_satisfaction(mart).collect()
    assert out[0].avg_recommendation_star == 0.0


def test_week_and_month_trend_buckets(spark):
    rows = [(dt.date(2024, 1, 7), 2), (dt.date(2024, 1, 8), 3), (dt.date(2024, 1, 9), 0)]
    mart = spark.createDataFrame(rows, "consultation_date date, consultation_count bigint") \
        .withColumns({"avg_interactions": F.lit(1.0), "male_ratio": F.lit(50.0), "female_ratio": F.lit(50.0)})
    weeks = [(r.period, r.consultation_count) for r in reports.consultation_trend(mart, period="week").collect()]
    assert weeks == [("2024-01-01", 2), ("2024-01-08", 3)]
    rows = [(dt.date(2024, 1, 5), 1), (dt.date(2024, 3, 5), 1), (dt.date(2024, 6, 5), 1)]
    mart = spark.createDataFrame(rows, "consultation_date date, consultation_count bigint") \
        .withColumns({"avg_interactions": F.lit(1.0), "male_ratio": F.lit(0.0), "female_ratio": F.lit(0.0)})
    months = [r.period for r in reports.consultation_trend(mart, period="month", limit=2).collect()]
    assert months == ["2024-03", "2024-06"]


def test_unknown_period_is_an_error(spark):
    mart = spark.createDataFrame([(dt.date(2024, 1, 5), 1)], "consultation_date date, consultation_count bigint")
    with pytest.raises(ValueError):
        reports.consultation_trend(mart, period="year")


def test_disease_defaults_merge_null_and_empty_only(spark):
    rows = [(None, "x", 1, "20240630"), ("", "x", 2, "20240630"), (" ", "x", 4, "20240630")]
    mart = spark.createDataFrame(rows, "disease_category string, disease_name string, consultation_count bigint, "
                                       "dt string")
    out = {(r.category, r.consultation_count) for r in reports.disease_breakdown(mart).collect()}
    assert out == {("未分类", 3), (" ", 4)}


def test_stored_rank_or_position_on_page_two(spark):
    rows = [("H1", 10, None), ("H2", 9, None), ("H3", 8, None), ("H4", 7, 9)]
    mart = (spark.createDataFrame(rows, "hospital_id string, consultation_count bigint, ranking bigint")
            .withColumns({"hospital_name": F.lit("n"), "hospital_level": F.lit("l"), "city": F.lit("c"),
                          "doctor_count": F.lit(1).cast("long"), "avg_consultation_price": F.lit(1.0),
                          "avg_recommendation_star": F.lit(1.0), "dt": F.lit("20240630")}))
    out = reports.hospital_ranking_page(mart, page_no=2, page_size=2).collect()
    assert [r.rank for r in out] == [3, 9] and all(r.total == 4 for r in out)


def test_percent_change(spark):
    df = spark.createDataFrame([(0, 0), (5, 0), (4, 3)], "t long, y long")
    change = F.when(F.col("y") > 0, half_up_change("t", "y")).when(F.col("t") > 0, 100.0).otherwise(0.0)
    assert [r[0] for r in df.select(change).collect()] == [0.0, 100.0, 33.33]


def test_cpu_mean_counts_null_as_zero(spark):
    metrics = spark.createDataFrame([(1, 1, at(10), 50.0), (2, 1, at(20), None)],
                                    "id long, cluster_id long, created_at timestamp_ntz, cpu_usage double") \
        .withColumns({"memory_percent": F.lit(1.0), "hdfs_percent": F.lit(1.0)})
    users = spark.createDataFrame([], "id long, is_deleted boolean, is_active boolean, last_login timestamp_ntz, "
                                      "date_joined timestamp_ntz")
    databases = spark.createDataFrame([(7, at(30), 40.0)],
                                      "datasource_id long, created_at timestamp_ntz, memory_percent double")
    out = activity.resource_usage(metrics, databases, users, as_of=at(60)).collect()[0]
    assert out.avg_cpu == 25.0 and out.samples == 3  # two of the cluster, one of the database


def test_daily_executions_zero_fill(spark):
    runs = spark.createDataFrame([(1, dt.datetime(2024, 1, 30, 9), dt.datetime(2024, 1, 30, 9))],
                                 "id long, start_time timestamp_ntz, created_at timestamp_ntz")
    out = activity.daily_executions(runs, as_of="2024-01-30 12:00:00").collect()
    assert [r.label for r in out] == [f"01-{d}" for d in range(23, 30)] and all(r.run_count == 0 for r in out)


def test_minmax_scores(spark):
    df = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30)], "department string, x long")
    assert sorted(r.x_score for r in reports.minmax_normalize(df, ["x"], "department").collect()) == [0.0, 50.0, 100.0]
    flat = spark.createDataFrame([("a", 7), ("b", 7)], "department string, x long")
    assert [r.x_score for r in reports.minmax_normalize(flat, ["x"], "department").collect()] == [100.0, 100.0]


def test_sliding_window_counts(spark):
    rows = [(i + 1, "1.2.3.4", at(s)) for i, s in enumerate([0, 30, 59, 60])]
    events = spark.createDataFrame(rows, "id long, ip_address string, created_at timestamp_ntz")
    out = sorted(activity.rate_violations(events, max_requests=2).collect(), key=lambda r: r.id)
    assert [r.request_count for r in out] == [1, 2, 3, 3]
    assert [r.flagged for r in out] == [False, False, True, True]


def test_lockout_replay(spark):
    rows = [(i + 1, "alice", at(s), "LOGIN_FAILED") for i, s in enumerate([0, 10, 20, 30, 40, 100, 1000])]
    audit = spark.createDataFrame(rows, "id long, username string, created_at timestamp_ntz, action string")
    out = sorted(lockout.lockout_audit(audit).collect(), key=lambda r: r.id)
    assert [r.attempts for r in out[:5]] == [1, 2, 3, 4, 5]
    assert out[4].locked and out[4].lock_remaining_s == 900
    assert out[5].locked and out[5].lock_remaining_s == 840
    assert out[6].attempts == 1 and not out[6].locked and out[6].delay_s == 2


def test_age_labels_and_masks(spark):
    df = spark.createDataFrame([(at(3600 * 49 - 20),), (at(3600 * 49 - 90 * 60),), (at(0),)], "t timestamp_ntz")
    labels = [r[0] for r in df.select(relative_age("t", as_of_lit(at(3600 * 49)))).collect()]
    assert labels == ["1分钟前", "1小时前", "2天前"]
    s = spark.createDataFrame([("abcdef",), ("abc",), (None,)], "v string")
    assert [r[0] for r in s.select(mask("v")).collect()] == ["abc***", "***", ""]


def test_visible_menus_stop_at_inactive_parent(spark):
    menus = spark.createDataFrame([(1, None, True, None), (2, 1, False, None), (3, 2, True, None)],
                                  "id long, parent_id long, is_active boolean, permission_code string")
    roles = spark.createDataFrame([(10, "r", True, ["p"], [3])],
                                  "id long, code string, is_active boolean, permission_codes array<string>, "
                                  "menu_ids array<bigint>")
    users = spark.createDataFrame([(7, False)], "id long, is_superuser boolean")
    links = spark.createDataFrame([(7, 10)], "user_id long, role_id long")
    assert [(r.user_id, r.menu_id) for r in hierarchy_visible(users, links, roles, menus).collect()] == [(7, 3)]


def test_price_bands_at_edges(spark):
    from caremart.operators.marts import price_band
    df = spark.createDataFrame([(49.99,), (50.0,), (500.0,), (0.0,)], "p double")
    assert [r[0] for r in df.select(price_band(F.col("p"))).collect()] == ["0-50元", "50-100元", "500元以上", "0-50元"]


def test_time_arithmetic_ignores_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Two made-up requests on either side of a daylight-saving change, two hours apart.
        rows = [(1, "9.9.9.9", dt.datetime(2024, 3, 10, 1, 30)), (2, "9.9.9.9", dt.datetime(2024, 3, 10, 3, 29))]
        events = spark.createDataFrame(rows, "id long, ip_address string, created_at timestamp_ntz")
        counts = {r.id: r.request_count for r in activity.rate_violations(events, window_s=3600).collect()}
        assert counts == {1: 1, 2: 1}
        age = events.select(relative_age("created_at", as_of_lit(dt.datetime(2024, 3, 10, 3, 30)))).collect()
        assert [r[0] for r in age] == ["2小时前", "1分钟前"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _replay_whole_history(events):
    """The lockout rules applied to each username's whole history in order, one event at a time."""
    out = {}
    by_user = {}
    for e in sorted(events, key=lambda e: (e[1], e[2], e[0])):
        by_user.setdefault(e[1], []).append(e)
    for rows in by_user.values():
        n, w, lock_end = 0, None, None
        for ident, _, t, failure in rows:
            if lock_end is not None and t < lock_end:
                out[ident] = (n, True, int(lock_end - t), 0)
                continue
            if failure:
                if n == 0 or t >= w + 300:
                    n, w = 1, t
                else:
                    n += 1
                delay = min(2 ** n, 60)
                if n >= 5:
                    lock_end = t + 900
                    out[ident] = (n, True, 900, delay)
                    n = 0
                else:
                    out[ident] = (n, False, 0, delay)
            else:
                n = 0
                out[ident] = (0, False, 0, 0)
    return out


def test_lockout_replay_matches_whole_history_replay(spark):
    import random
    rng = random.Random(7)
    events, ident = [], 0
    # Made-up login streams: bursts of failures, scattered successes, long and short gaps.
    for user in ["hot", "a", "b", "c"]:
        t = 0
        for _ in range(600 if user == "hot" else 120):
            t += rng.choice([0, 1, 5, 20, 60, 200, 400, 899, 900, 901, 1500, 4000])
            ident += 1
            events.append((ident, user, t, rng.random() < 0.7))
    df = spark.createDataFrame([(i, u, at(t), "LOGIN_FAILED" if f else "Login") for i, u, t, f in events],
                               "id long, username string, created_at timestamp_ntz, action string")
    got = {r.id: (r.attempts, r.locked, r.lock_remaining_s, r.delay_s) for r in lockout.lockout_audit(df).collect()}
    assert got == _replay_whole_history(events)
