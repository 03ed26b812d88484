"""Sink behaviour on small tables built here (all values are made up for the tests)."""

import os

import pytest
from pyspark.sql import functions as F

from caremart.plans import etl
from caremart.sources import files
from caremart.sources.warehouse import write_partition


def test_partition_overwrite_leaves_other_partitions(spark, scratch):
    table = f"{scratch}/mart"
    one = spark.createDataFrame([(1, "20240629"), (2, "20240630")], "v int, dt string")
    etl.write_partitions(one, table, ["20240629", "20240630"])
    write_partition(spark.createDataFrame([(9, "20240630")], "v int, dt string"), table, "20240630")
    got = sorted((r.v, r.dt) for r in spark.read.parquet(table).withColumn("dt", F.col("dt").cast("string")).collect())
    assert got == [(1, "20240629"), (9, "20240630")]


def test_empty_snapshot_replaces_stale_partition(spark, scratch):
    table = f"{scratch}/mart"
    etl.write_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "v int, dt string"), table, ["a", "b"])
    etl.write_partitions(spark.createDataFrame([(3, "a")], "v int, dt string"), table, ["a", "b"])
    got = sorted(r.v for r in spark.read.parquet(table).collect())
    assert got == [3]


def test_csv_round_trip_keeps_nulls_and_empty_strings(spark, scratch):
    import datetime as dt
    df = spark.createDataFrame([(1, "", dt.datetime(2024, 1, 1, 1, 2, 3, 4)), (2, None, None),
                                (3, 'a, "quoted"\nline', dt.datetime(2024, 1, 2))],
                               "id long, s string, t timestamp_ntz")
    files.write_files(df, f"{scratch}/csv", "csv")
    back = files.ingest_files(spark, f"{scratch}/csv", "csv", df.schema, f"{scratch}/out")
    assert sorted(back.collect()) == sorted(df.collect())
    assert os.path.isdir(f"{scratch}/out")
