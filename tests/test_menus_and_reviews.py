"""Menu chains and loops, default role links, snapshot rankings and charts on small hand-made rows."""

from pyspark.sql import Row

from caremart.operators import access, reports
from caremart.sources.ledger import Ledger

MENUS = "id bigint, parent_id bigint, is_active boolean"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_moves_below_a_menu_are_refused_in_chains_and_loops(spark):
    # 1 <- 2 <- 3 is a chain, 4 has a missing parent, 5 and 6 are each other's parents, 7 is its own.
    menus = spark.createDataFrame([(1, None, True), (2, 1, True), (3, 2, True), (4, 99, False), (5, 6, True), (6, 5, True),
                                   (7, 7, True)], MENUS)
    assert _rows(access.refused_moves(menus)) == [
        (1, 1, 0), (1, 2, 1), (1, 3, 2), (2, 2, 0), (2, 3, 1), (3, 3, 0), (4, 4, 0), (5, 5, 0), (5, 6, 1), (6, 5, 1),
        (6, 6, 0), (7, 7, 0)]


def test_deep_menus_have_no_depth_limit(spark):
    menus = spark.range(1, 301).selectExpr("id", "IF(id = 1, NULL, id - 1) AS parent_id", "true AS is_active")
    found = access.hierarchy_descendants(menus)
    assert found.count() == 300
    assert found.where("menu_id = 300").collect() == [Row(root_id=1, menu_id=300, depth=299)]


def test_default_roles_are_appended_once(spark, scratch):
    users = spark.createDataFrame([(1, True, True), (2, False, True), (3, False, False), (4, False, False)],
                                  "id bigint, is_superuser boolean, is_staff boolean")
    roles = spark.createDataFrame([(10, "superadmin"), (11, "admin"), (12, "user")], "id bigint, code string")
    links, given = spark.createDataFrame([(4, 11)], "user_id bigint, role_id bigint"), Ledger(spark, f"{scratch}/given")
    want = [(1, 10), (2, 11), (3, 12), (4, 11)]
    assert _rows(access.append_default_roles(users, links, roles, given)) == want
    assert _rows(access.append_default_roles(users, links, roles, given)) == want
    assert [record["links"] for record in given.records()] == [3]


def test_trend_bounds_cut_days_before_weeks(spark):
    mart = spark.sql("""SELECT explode(sequence(DATE'2024-01-01', DATE'2024-01-21')) AS consultation_date,
                               1 AS consultation_count, 2.0 AS avg_interactions, 50.0 AS male_ratio, 50.0 AS female_ratio""")
    weeks = lambda start, end: [(r.period, r.consultation_count) for r in
                                reports.consultation_trend(mart, start, end, "week", None).collect()]
    assert weeks("2024-01-03", "2024-01-09 23:00") == [("2024-01-01", 5), ("2024-01-08", 2)]
    assert weeks(None, None) == [("2024-01-01", 7), ("2024-01-08", 7), ("2024-01-15", 7)]
    assert weeks(None, "9 January") == []


def test_rankings_and_charts_keep_nulls_and_order_ties(spark):
    city = spark.createDataFrame([("b", 5, "1"), ("a", 5, "1"), (None, 5, "1"), ("c", None, "1"), ("d", 9, "2")],
                                 "city string, doctor_count bigint, dt string")
    other = {table: spark.createDataFrame([], ", ".join([f"{c} string" for c in {name, *keys}] + [
        "consultation_count bigint, recommendation_star double, doctor_count bigint, hospital_count bigint, dt string"]))
             for table, name, _, keys in reports.RANKING_PAGES.values()}
    marts = other | {"ads_city_medical_comparison": city}
    ranked = reports.snapshot_rankings(marts, "1").orderBy("position").collect()
    assert [(r.position, r.name, r.value) for r in ranked] == [(1, None, 5.0), (2, "a", 5.0), (3, "b", 5.0), (4, "c", None)]
    chart = reports.dashboard_chart(marts, "region").orderBy("position").collect()
    assert [(r.name, r.dt) for r in chart] == [("d", "2"), (None, "1"), ("a", "1"), ("b", "1"), ("c", "1")]
    assert reports.dashboard_chart(marts, "unknown").collect() == []


def test_menus_open_by_role_then_by_code_with_active_ancestors(spark):
    # 1 <- 2 <- 3 with 2 inactive, 4 <- 5; users 1 and 2 share their roles, 4 is a superuser, 9 is unknown.
    menus = spark.createDataFrame([(1, None, True, None), (2, 1, False, None), (3, 2, True, "c"), (4, None, True, None),
                                   (5, 4, True, "d")], MENUS + ", permission_code string")
    roles = spark.createDataFrame([(1, True, [3, 2], ["d"]), (2, True, [], ["d", "x"]), (3, False, [3], ["c"]), (4, True, [5], None)],
                                  "id bigint, is_active boolean, menu_ids array<bigint>, permission_codes array<string>")
    users = spark.createDataFrame([(1, False), (2, False), (3, False), (4, True), (5, False), (6, False)],
                                  "id bigint, is_superuser boolean")
    links = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 1), (2, 1), (3, 2), (3, 3), (4, 1), (5, 4), (9, 1)],
                                  "user_id bigint, role_id bigint")
    assert _rows(access.hierarchy_visible(users, links, roles, menus)) == [
        (1, 3), (2, 3), (3, 3), (3, 4), (3, 5), (4, 1), (4, 3), (4, 4), (4, 5), (5, 4), (5, 5)]


def test_ranking_pages_of_one_snapshot(spark):
    mart = spark.createDataFrame([("a", 5, 1, "1"), ("b", 9, None, "2"), ("c", 7, 2, "2")],
                                 "hospital_id string, consultation_count bigint, ranking bigint, dt string").selectExpr(
        "*", "hospital_id AS hospital_name", "'' AS hospital_level", "'' AS city", "1L AS doctor_count",
        "1.0 AS avg_consultation_price", "1.0 AS avg_recommendation_star")
    found = lambda dt: [(r.hospital_id, r.rank, r.total) for r in reports.hospital_ranking_page(mart, dt=dt).collect()]
    assert found("2") == [("b", 1, 2), ("c", 2, 2)]
    assert found(None) == [("b", 1, 3), ("c", 2, 3), ("a", 1, 3)]
    assert found("3") == []
