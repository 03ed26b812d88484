"""Runnable sync, publish and ingest jobs over the loaded tables.

Outputs go under the session's shared folder: stable folders for
warehouse targets (a rerun replaces its own output) and a fresh run folder
where a job keeps state between calls. The relational serving database is
named by ``spark.caremart.serving.url``; on a local master without that
setting an embedded Derby database in the job folder stands in for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremart.operators import marts, prepare
from caremart.plans import collection, etl, sync
from caremart.plans.mart_jobs import mart_etl_run, mart_frames, warehouse_dir
from caremart.session import job_dir, run_dir
from caremart.sources import warehouse
from caremart.sources.jdbc import JdbcTarget
from caremart.sources.ledger import Ledger
from caremart.sources.warehouse import table_path, table_scan

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"

# Target types of loaded consultation rows.
CONSULTATION_TYPES = T.StructType([
    T.StructField("consultation_id", T.LongType()), T.StructField("doctor_id", T.StringType()),
    T.StructField("consultation_date", T.DateType()), T.StructField("consultation_method", T.StringType()),
    T.StructField("disease_name", T.StringType()), T.StructField("disease_category", T.StringType()),
    T.StructField("patient_gender", T.StringType()), T.StructField("interactions", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("dt", T.StringType()),
])

# The documented publish example: per snapshot, rows and the rank range of the hospital ranking.
RANKING_SUMMARY_SQL = """
SELECT dt, COUNT(*) AS record_count, MIN(ranking) AS min_rank, MAX(ranking) AS max_rank
FROM ads_hospital_ranking
GROUP BY dt
"""

# An example of caller SQL: consultations per department of the newest doctor snapshot.
DEPARTMENT_VOLUME_SQL = """
SELECT d.department, COUNT(DISTINCT c.consultation_id) AS consultations
FROM consultations c
JOIN doctors d ON c.doctor_id = d.doctor_id AND d.dt = (SELECT MAX(dt) FROM doctors)
GROUP BY d.department
ORDER BY consultations DESC, d.department
"""


def serving_db(spark: SparkSession, root: str) -> JdbcTarget:
    url = spark.sparkContext.getConf().get("spark.caremart.serving.url", None)
    if url:
        props = {k[len("spark.caremart.serving."):]: v for k, v in spark.sparkContext.getConf().getAll()
                 if k.startswith("spark.caremart.serving.") and k != "spark.caremart.serving.url"}
        return JdbcTarget(url, props)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.caremart.serving.url to the serving database")
    folder = job_dir(spark, root, "serving")
    return JdbcTarget(f"jdbc:derby:{folder};create=true", {"driver": DERBY_DRIVER})


def table_sync_full(spark: SparkSession, root: str) -> DataFrame:
    src = table_path(root, "consultations")
    target = sync.Target(path=job_dir(spark, root, "sync", "consultations"))
    return sync.sync_full(spark.read.parquet(src), target, mapping=None, source_path=src,
                          task=_task(spark, root, "sync_consultations"))


def table_sync_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Append the consultations loaded on the newest snapshot day."""
    src = table_path(root, "consultations")
    newest = marts.snapshot_dates(table_scan(spark, root, "doctors"))[-1]
    target = sync.Target(path=job_dir(spark, root, "sync", "consultations_incremental"))
    return sync.sync_incremental(spark.read.parquet(src), target, f"dt = '{newest}'", source_path=src)


def sync_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return sync.sync_to_warehouse(table_scan(spark, root, "users"), job_dir(spark, root, "sync", "users"),
                                  mode="full")


def publish_query_result(spark: SparkSession, root: str) -> DataFrame:
    mart_frames(spark, root, ["ads_hospital_ranking"])["ads_hospital_ranking"].createOrReplaceTempView(
        "ads_hospital_ranking")
    return sync.publish_query(spark, RANKING_SUMMARY_SQL, serving_db(spark, root), "hospital ranking summary",
                              if_exists="replace")


def mart_publish(spark: SparkSession, root: str) -> DataFrame:
    tables = {n: table_scan(spark, root, n) for n in ("hospitals", "doctors")}
    return sync.publish_database(tables, serving_db(spark, root), prefix="ads_")


def _task(spark: SparkSession, root: str, name: str) -> Ledger:
    """The lasting ledger of a collection or sync task."""
    return Ledger(spark, job_dir(spark, root, "tasks", name))


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Takes the audit rows above the task's stored mark and returns the rows of the newest run that took any."""
    audit, task = table_scan(spark, root, "audit_logs"), _task(spark, root, "audit_logs")
    collection.collect(task, audit, "created_at")
    newest = task.records()[-1:]
    mark = F.lit(newest[0]["mark"] if newest else None).cast(audit.schema["created_at"].dataType)
    return collection.collected(task, audit.schema, records=newest).withColumn("new_mark", mark)


def ingest_with_rejects(spark: SparkSession, root: str) -> DataFrame:
    record = collection.collect_all(_task(spark, root, "typed_consultations"), table_scan(spark, root, "consultations"),
                                    *collection.consultation_rules())
    counts = ("total_records", "success_records", "failed_records")
    return spark.createDataFrame([tuple(record[c] for c in counts)], ", ".join(f"{c} bigint" for c in counts))


def scheduled_collection(spark: SparkSession, root: str) -> DataFrame:
    """The weekly collection of consultations up to date: one row for each run that took any."""
    runs = collection.collect_weekly(_task(spark, root, "weekly_consultations"), table_scan(spark, root, "consultations"),
                                     "created_at", *collection.consultation_rules())
    return runs.drop("run").withColumnRenamed("mark", "new_mark")


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds every mart of every snapshot, then replaces and compares the copies that the dashboard is served from."""
    mart_etl_run(spark, root)
    tables = {name: etl.read_mart(spark, warehouse_dir(spark, root), name) for name in marts.MART_SCHEMAS}
    return sync.refresh_served(tables, serving_db(spark, root))


def conform_to_schema(spark: SparkSession, root: str) -> DataFrame:
    return prepare.conform_to_schema(table_scan(spark, root, "consultations"), CONSULTATION_TYPES)


def period_bucket(spark: SparkSession, root: str) -> DataFrame:
    return prepare.period_buckets(table_scan(spark, root, "consultations"))


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    names = (*warehouse.BASE_TABLES, *warehouse.LOG_TABLES)
    return warehouse.row_count_audit({n: table_scan(spark, root, n) for n in names}, "%")


def _registered(spark: SparkSession, root: str) -> str:
    """A new catalog database that holds every table under ``root``."""
    names = (*warehouse.BASE_TABLES, *warehouse.LOG_TABLES, *warehouse.REGISTRY_TABLES)
    database = f"warehouse_{uuid.uuid4().hex[:12]}"
    warehouse.register_tables(spark, {n: table_path(root, n) for n in names}, database, run_dir(spark))
    return database


def catalog_inventory(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.catalog_inventory(spark, _registered(spark, root))


def catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.catalog_profile(spark, _registered(spark, root))


def sql_query(spark: SparkSession, root: str) -> DataFrame:
    views = {n: table_scan(spark, root, n) for n in warehouse.BASE_TABLES}
    return warehouse.sql_query(spark, DEPARTMENT_VOLUME_SQL, views, limit=100)


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.table_preview(table_scan(spark, root, "consultations"), 50)


