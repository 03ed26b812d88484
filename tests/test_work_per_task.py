"""Large tables: what a task remembers doesn't grow with the table, and what several reports read is built once.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from caremart.operators import history, marts
from caremart.plans import mart_jobs
from caremart.sources.facts import FactStore
from caremart.sources.warehouse import load_base

ROWS = 200


@pytest.fixture()
def root(spark, scratch):
    """A folder with two hospitals, four doctors and ROWS consultations, each consultation delivered twice."""
    day = "20240102"
    tables = {
        "hospitals": ("hospital_id string, hospital_name string, hospital_level string, city string, province string, dt string",
                      [(f"H{i}", f"Hospital {i}", None, "City", None, day) for i in range(2)]),
        "doctors": ("doctor_id string, doctor_name string, doctor_title string, department string, hospital_id string, "
                    "consultation_price decimal(10,2), recommendation_star decimal(2,1), doctor_response_rate decimal(5,2), "
                    "is_online boolean, dt string",
                    [(f"D{i}", f"Doctor {i}", None, "Ward", f"H{i % 2}", None, None, None, True, day) for i in range(4)]),
        "consultations": ("consultation_id bigint, doctor_id string, consultation_date string, consultation_method string, "
                          "disease_name string, disease_category string, patient_gender string, interactions int, "
                          "created_at timestamp_ntz, dt string",
                          2 * [(i, f"D{i % 3}", "2024-01-01", "call", "cold", None, "F", i, dt.datetime(2024, 1, 2), day)
                               for i in range(ROWS)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    return f"{scratch}/in"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_consultations_are_dealt_before_copies_are_sought(spark, root, scratch, monkeypatch):
    monkeypatch.setattr(marts, "FACTS_PER_TASK", 40)
    store = FactStore(load_base(spark, root), f"{scratch}/store")
    facts = store.read(store.refresh())
    assert facts.count() == ROWS
    assert len(facts.inputFiles()) == 2 * ROWS // 40
    text = plan(marts.loaded_facts(load_base(spark, root).consultations, 4))
    assert text.rindex("HashAggregate") < text.index("Exchange")


def test_consultations_without_a_store_are_dealt_too(spark, root, scratch, monkeypatch):
    monkeypatch.setattr(marts, "FACTS_PER_TASK", 40)
    marts.prepare(load_base(spark, root), ["20240102"], folder=f"{scratch}/run")
    facts = spark.read.parquet(f"{scratch}/run/facts")
    assert facts.count() == ROWS
    assert len(facts.inputFiles()) == 2 * ROWS // 40


def test_several_marts_are_built_once_for_all_that_read_them(spark, root):
    built = mart_jobs.mart_frames(spark, root, ["ads_hospital_ranking", "ads_doctor_ranking"])
    assert [(r.hospital_id, r.consultation_count, r.ranking) for r in built["ads_hospital_ranking"].orderBy("ranking").collect()] == [
        ("H0", 133, 1), ("H1", 67, 2)]
    for mart in built.values():
        assert "Exchange" not in plan(mart) and "Join" not in plan(mart)


def test_ranking_changes_rank_the_doctors_once(spark):
    def mart(table, rows):
        schema = marts.mart_schema(table)
        return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)

    doctors = [("20240101", "D1", 5), ("20240101", "D2", 7), ("20240102", "D1", 9), ("20240102", "D3", 9)]
    tables = {"ads_doctor_ranking": mart("ads_doctor_ranking", [
        {"dt": day, "doctor_id": doctor, "doctor_name": doctor, "consultation_count": n} for day, doctor, n in doctors]),
        **{table: mart(table, []) for table in ("ads_hospital_ranking", "ads_disease_analysis")}}
    moves = history.ranking_changes(tables, ["20240101", "20240102"])
    assert sorted(tuple(r) for r in moves.select("dt", "id", "position", "previous_position").collect()) == [
        ("20240102", "D1", 1, 2), ("20240102", "D2", None, 1), ("20240102", "D3", 2, None)]
    assert moves._jdf.queryExecution().optimizedPlan().toString().count("row_number()") == 1
