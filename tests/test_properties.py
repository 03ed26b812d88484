"""Properties of the warehouse run and of the distributed ranking."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from caremart.functions.exprs import _range_of, rank_within
from caremart.operators import marts
from caremart.plans import etl
from caremart.sources.warehouse import load_base


def _files(folder):
    out = {}
    for dirpath, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(dirpath, n)
                out[p] = (os.path.getsize(p), os.path.getmtime(p))
    return out


def _table(spark, warehouse, table):
    return sorted((tuple(r) for r in etl.read_mart(spark, warehouse, table).collect()), key=repr)


def test_full_run_twice_changes_nothing(spark, sf0001, scratch):
    base = load_base(spark, sf0001)
    first = sorted(tuple(r) for r in etl.run_etl(spark, base, scratch, as_of="2024-06-30 12:00:00").collect())
    tables = {t: _table(spark, scratch, t) for t in marts.MART_SCHEMAS}
    second = sorted(tuple(r) for r in etl.run_etl(spark, base, scratch, as_of="2024-06-30 12:00:00").collect())
    assert first == second
    assert all(_table(spark, scratch, t) == rows for t, rows in tables.items())


def test_incremental_run_leaves_other_partitions_alone(spark, sf0001, scratch):
    base = load_base(spark, sf0001)
    dts = marts.snapshot_dates(base.doctors)
    etl.run_etl(spark, base, scratch, as_of="2024-06-30 12:00:00")
    before = {t: _files(f"{scratch}/{t}/dt={dts[0]}") for t in marts.MART_SCHEMAS}
    out = etl.run_etl(spark, base, scratch, dt=dts[-1], mode="incremental", as_of="2024-06-30 12:00:00")
    assert {r.table_name for r in out.collect()} == set(marts.MART_SCHEMAS)
    assert all(_files(f"{scratch}/{t}/dt={dts[0]}") == files for t, files in before.items())


def test_incremental_run_for_an_absent_snapshot(spark, sf0001, scratch):
    base = load_base(spark, sf0001)
    counts = {r.table_name: r.row_count for r in
              etl.run_etl(spark, base, scratch, dt="20230101", mode="incremental").collect()}
    assert counts["ads_overview"] == 6 and counts["ads_doctor_ranking"] == 0
    overview = {r.indicator_name: r.indicator_value for r in etl.read_mart(spark, scratch, "ads_overview", "20230101")
                .collect()}
    assert overview["问诊总量"] is None and overview["医生总数"] == 0


def test_distributed_rank_equals_window_rank(spark):
    # Made-up groups with many ties in the measure; the key breaks them.
    df = spark.range(5000).select(
        (F.col("id") % 3).cast("string").alias("g"), (F.col("id") % 17).alias("m"), F.col("id").alias("k"))
    order = [F.col("m").desc(), F.col("k").asc()]
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got = rank_within(df, ["g"], "m", ["k"], "r")
            assert sorted(got.collect()) == sorted(want.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_ranks_of_a_large_table_with_more_columns_survive_a_write(spark, scratch):
    # Made-up measures: two groups, heavy ties, and a column that plays no part in the order.
    df = spark.range(200_000).select(
        (F.col("id") % 2).cast("string").alias("g"), (F.xxhash64("id") % 500).alias("m"), F.col("id").alias("k"),
        F.concat(F.lit("name "), "id").alias("label"))
    rank_within(df, ["g"], "m", ["k"], "r").write.parquet(f"{scratch}/ranked")
    got = spark.read.parquet(f"{scratch}/ranked")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(F.col("m").desc(), "k")).cast("long"))
    assert got.count() == 200_000 and want.exceptAll(got.select(want.columns)).isEmpty()


def test_snapshot_calendar_tags_each_day_with_the_next_snapshot(spark):
    cal = {r.cal_dt: r.cal_tag for r in marts.snapshot_calendar(spark, ["20240105", "20240101", "20240103"]).collect()}
    assert cal == {"20240102": "20240103", "20240103": "20240103", "20240104": "20240105", "20240105": "20240105"}
    assert marts.snapshot_calendar(spark, ["a", "b"]) is None


def test_fact_tags_cover_odd_load_days(spark):
    # Made-up loads: before, between and on snapshots, plus a dt that is not a calendar day.
    rows = [(1, "d1", "2024-01-01", "20231231"), (2, "d1", "2024-01-02", "20240102"),
            (3, "d1", "2024-01-03", "20240103"), (4, "d1", "2024-01-04", "20240102a"),
            (5, "d1", "2024-01-05", "20240106")]
    facts = spark.createDataFrame(rows, "consultation_id long, doctor_id string, day string, dt string")
    tags = {r.day: r.tag for r in marts.tagged_facts(facts, ["20240101", "20240103", "20240105"]).collect()}
    assert tags == {"2024-01-01": "20240101", "2024-01-02": "20240103", "2024-01-03": "20240103",
                    "2024-01-04": "20240103"}


def test_catalog_inputs_build_the_same_marts(spark, sf0001):
    from caremart.sources.warehouse import BASE_TABLES, load_catalog_base, table_scan
    for name in BASE_TABLES:
        table_scan(spark, sf0001, name).createOrReplaceTempView(name)
    by_path = marts.build_mart(load_base(spark, sf0001), "ads_disease_analysis")
    by_catalog = marts.build_mart(load_catalog_base(spark), "ads_disease_analysis")
    assert sorted(by_path.collect(), key=repr) == sorted(by_catalog.collect(), key=repr)


def test_rows_with_one_value_are_numbered_in_many_tasks(spark):
    # Made-up rows that all have the same measure, or none; some keys are NULL in their first part.
    df = spark.range(100_000).select(F.lit("g").alias("g"), F.when(F.col("id") % 3 > 0, 7).alias("m"),
                                     F.when(F.col("id") % 50_000 > 0, F.col("id").cast("string")).alias("a"), F.col("id").alias("b"))
    ranked = rank_within(df, ["g"], "m", ["a", "b"], "r")
    want = df.withColumn("r", F.row_number().over(Window.orderBy(F.col("m").desc_nulls_last(), "a", "b")).cast("long"))
    assert want.exceptAll(ranked).isEmpty() and ranked.count() == 100_000
    bounds = F.array(*[F.struct(F.lit(k).alias("b")) for k in range(0, 1000, 10)])
    sizes = spark.range(1000).groupBy(_range_of(F.struct(F.col("id").cast("int").alias("b")), bounds).alias("range")).count()
    assert sorted(tuple(r) for r in sizes.collect()) == [(k, 10) for k in range(1, 101)]


def test_ranking_an_empty_table(spark):
    empty = spark.createDataFrame([], "g string, m int, k int")
    assert rank_within(empty, ["g"], "m", ["k"]).collect() == []
