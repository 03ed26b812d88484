"""Collection runs and their ledger; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caremart.plans import sync_jobs
from caremart.sources.ledger import Ledger

SCHEMA = "id bigint, consultation_date string, interactions string, created_at timestamp_ntz"
TYPES = {"consultation_date": "date", "interactions": "bigint"}


@pytest.fixture()
def loads(spark):
    at = lambda day, hour=12: dt.datetime(2024, 1, day, hour)
    return spark.createDataFrame([
        (1, "2024-01-01 08:00:00", "3", at(2)), (1, "2024-01-01 08:00:00", "3", at(2)), (2, "2024-02-30", "3", at(3)),
        (3, None, None, at(7)), (4, "2024-01-08", "many", at(8, 0)), (5, "2024-01-08", "-1", at(30))], SCHEMA)


def test_a_taken_number_is_an_error(spark, scratch):
    task = Ledger(spark, f"{scratch}/task")
    task.commit(1, note="é")
    with pytest.raises(FileExistsError):
        task.commit(1)
    assert [record["note"] for record in task.records()] == ["é"]


def test_jobs_go_on_from_their_marks(spark, sf0001):
    audit = spark.read.parquet(f"{sf0001}/audit_logs.parquet")
    for _ in range(2):  # the second call takes nothing and shows the same run
        rows = sync_jobs.incremental_ingest(spark, sf0001)
        assert rows.count() == audit.count()
        assert rows.select("new_mark").distinct().collect() == audit.agg(F.max("created_at")).collect()
    runs = [sync_jobs.scheduled_collection(spark, sf0001).collect() for _ in range(2)]
    assert runs[0] == runs[1] and sum(r.total_records for r in runs[0]) == spark.read.parquet(
        f"{sf0001}/consultations.parquet").count()
    assert all(r.run_time.weekday() == 0 and r.new_mark < r.run_time for r in runs[0])
