"""Inputs that change or arrive in unusual shape; all rows are made up for the tests."""

import datetime as dt


from caremart.functions.exprs import mask
from caremart.plans import etl
from caremart.sources.files import read_files
from caremart.sources.warehouse import load_base


def test_marts_are_stale_once_a_file_is_replaced_under_its_name(spark, sf0001, scratch):
    for table in ("hospitals", "doctors", "consultations"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").coalesce(1).write.parquet(f"{scratch}/in/{table}.parquet")
    base = load_base(spark, f"{scratch}/in")
    etl.record_current(spark, f"{scratch}/marts", base, ["20240629", "20240630"], [])
    assert etl.stored_snapshots(spark, f"{scratch}/marts", base) == ["20240629", "20240630"]
    path = base.consultations.inputFiles()[0].removeprefix("file://")
    with open(path, "rb") as file:
        content = file.read()
    with open(path, "wb") as file:
        file.write(content + b"changed")
    assert etl.stored_snapshots(spark, f"{scratch}/marts", base) is None


def test_partition_folders_fill_their_column(spark, scratch):
    rows = spark.createDataFrame([(1, "20240101"), (2, "20240102")], "id bigint, dt string")
    rows.write.partitionBy("dt").parquet(f"{scratch}/in")
    assert sorted(map(tuple, read_files(spark, f"{scratch}/in", "parquet", rows.schema).collect())) == [
        (1, "20240101"), (2, "20240102")]


def test_short_values_are_masked_by_their_own_length(spark):
    rows = spark.createDataFrame([("",), ("ab",), ("abc",), ("abcd",)], "v string")
    assert [r[0] for r in rows.select(mask("v")).collect()] == ["", "**", "***", "abc*"]
