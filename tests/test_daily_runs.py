"""Warehouse runs day by day, as new files arrive; the files are cut from the tables for the test."""

import os

import pytest
from pyspark.sql import functions as F

from caremart.operators import marts
from caremart.plans import etl
from caremart.sources.facts import FactStore
from caremart.sources.warehouse import load_base

AS_OF = "2024-06-30 12:00:00"


@pytest.fixture()
def arrivals(spark, sf0001, scratch):
    """Puts rows of the tables up to a day into ``scratch``, one file for each call."""

    def arrive(after: str, until: str):
        for table in ("hospitals", "doctors", "consultations"):
            (spark.read.parquet(f"{sf0001}/{table}.parquet").where((F.col("dt") > after) & (F.col("dt") <= until))
             .coalesce(1).write.mode("append").parquet(f"{scratch}/in/{table}.parquet"))
        return load_base(spark, f"{scratch}/in")

    return arrive


def tables(spark, warehouse):
    return {t: sorted((tuple(r) for r in etl.read_mart(spark, warehouse, t).collect()), key=repr) for t in marts.MART_SCHEMAS}


def test_a_daily_run_reads_only_new_days_and_keeps_the_marts_current(spark, arrivals, scratch):
    base = arrivals("", "20240629")
    etl.run_etl(spark, base, f"{scratch}/daily", as_of=AS_OF)
    base = arrivals("20240629", "20240630")
    assert etl.stored_snapshots(spark, f"{scratch}/daily", base) is None
    etl.run_etl(spark, base, f"{scratch}/daily", dt="20240630", mode="incremental", as_of=AS_OF)
    runs = FactStore(base, f"{scratch}/daily/dwd_consultations").ledger.records()
    assert [r["days"][-1] for r in runs] == ["20240629", "20240630"] and runs[1]["days"] == ["20240630"]
    assert len(runs[1]["files"]) == 1
    assert etl.stored_snapshots(spark, f"{scratch}/daily", base) == ["20240629", "20240630"]
    etl.run_etl(spark, base, f"{scratch}/whole", as_of=AS_OF)
    assert tables(spark, f"{scratch}/daily") == tables(spark, f"{scratch}/whole")


def test_a_late_file_makes_earlier_snapshots_stale_until_they_are_rebuilt(spark, arrivals, scratch):
    base = arrivals("", "20240630")
    etl.run_etl(spark, base, f"{scratch}/marts", as_of=AS_OF)
    late = spark.read.parquet(f"{scratch}/in/consultations.parquet").where("dt = '20240301'").withColumn(
        "consultation_id", F.concat(F.lit("late"), "consultation_id") if dict(base.consultations.dtypes)[
            "consultation_id"] == "string" else -F.col("consultation_id"))
    late.coalesce(1).write.mode("append").parquet(f"{scratch}/in/consultations.parquet")
    base = load_base(spark, f"{scratch}/in")
    etl.run_etl(spark, base, f"{scratch}/marts", dt="20240630", mode="incremental", as_of=AS_OF)
    assert etl.stored_snapshots(spark, f"{scratch}/marts", base) is None
    etl.run_etl(spark, base, f"{scratch}/marts", as_of=AS_OF)
    etl.run_etl(spark, base, f"{scratch}/whole", as_of=AS_OF)
    assert tables(spark, f"{scratch}/marts") == tables(spark, f"{scratch}/whole")


def test_replaced_and_removed_files_change_only_their_days(spark, scratch):
    schema = ("consultation_id bigint, doctor_id string, consultation_date string, consultation_method string, "
              "disease_name string, disease_category string, patient_gender string, interactions int, dt string")
    row = lambda k, dt: (k, f"d{k}", "2024-01-01", "m", "x", "y", "M", 1, dt)
    folder = f"{scratch}/consultations.parquet"

    def write(*rows):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        return next(f"{folder}/{f}" for f in set(os.listdir(folder)) - before if f.endswith(".parquet"))

    def facts():
        from caremart.sources.warehouse import BaseTables
        store = FactStore(BaseTables(None, None, spark.read.parquet(folder), folder), f"{scratch}/store")
        records = store.refresh()
        return sorted((r.dt, r.doctor_id) for r in store.read(records).collect()), records[-1]["days"], len(records)

    write(row(1, "a"), row(2, "b"), row(2, "b"))
    second = write(row(2, "b"), row(3, "c"), row(4, "d"))
    assert facts() == ([("a", "d1"), ("b", "d2"), ("c", "d3"), ("d", "d4")], ["a", "b", "c", "d"], 1)
    assert facts()[2] == 1
    os.remove(second)
    assert facts() == ([("a", "d1"), ("b", "d2")], ["b", "c", "d"], 2)
    write(row(5, "b"))
    assert facts() == ([("a", "d1"), ("b", "d2"), ("b", "d5")], ["b"], 3)
