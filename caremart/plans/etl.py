"""Warehouse ETL: build the summaries once, then write every mart as ``dt`` partitions.

``run_etl`` is the full run (every snapshot ``dt`` of ``doctors``) or the
incremental run (one ``dt``). The consultations are first taken over into the warehouse by load day, of
which a daily run reads only the new ones. Summaries are written next
and read back, so the twelve marts start from stored aggregates, and a lost
executor only re-runs the stage it was in. Each mart write replaces exactly
the partitions of this run, so a rerun with the same inputs changes nothing and
other partitions keep their files.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caremart.operators import marts
from caremart.session import path_exists, remove_run, run_dir
from caremart.sources.facts import FactStore, file_versions
from caremart.sources.warehouse import BaseTables, read_partitioned, write_partition

MARKER = "_etl_complete"

# Independent table writes submitted at once; Spark runs their jobs side by side.
WRITE_THREADS = 4

SUMMARY_TABLES = ("dws_doctor_service", "dws_hospital_service", "dws_consultation_service",
                  "dws_disease_service", "dws_region_service", "dws_department_service")


def write_partitions(df: DataFrame, table: str, dts: list[str]) -> None:
    """Replace partitions ``dts`` of ``table`` with the rows of ``df`` (which holds only those dts).

    One write covers all partitions (dynamic overwrite). The set of ``dt``
    values written is observed during the write; a snapshot with no rows
    then gets an empty partition written over it, so stale rows never
    survive.
    """
    if len(dts) == 1:
        write_partition(df, table, dts[0])
        return
    obs = Observation(f"dts-{table.rsplit('/', 1)[-1]}")
    observed = df.observe(obs, F.collect_set("dt").alias("dts"))
    (observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(table))
    written = set(obs.get["dts"] or [])
    for d in dts:
        if d not in written:
            write_partition(df.limit(0), table, d)


def _in_parallel(tasks: list, threads: int = WRITE_THREADS) -> list:
    """Run independent write actions from a few threads and return their results in order."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def stored_facts(base: BaseTables, warehouse: str) -> tuple[DataFrame | None, list[dict]]:
    """The consultations as kept in the warehouse, brought up to date, with the records of how they got there.

    Inputs that aren't whole stored tables can't tell what has changed: they have no such store.
    """
    if not base.stored:
        return None, []
    store = FactStore(base, f"{warehouse.rstrip('/')}/dwd_consultations")
    records = store.refresh()
    return store.read(records), records


def persist_summaries(spark: SparkSession, base: BaseTables, warehouse: str, dts: list[str],
                      facts: DataFrame | None = None) -> dict:
    """Write the six summaries for ``dts`` and return them read back from storage."""
    folder = run_dir(spark)
    built = marts.build_summaries(base, dts, facts, folder)
    stored = {"_snapshots": built["_snapshots"]}
    paths = {name: f"{warehouse}/{name}" for name in SUMMARY_TABLES}
    _in_parallel([lambda n=name: write_partitions(built[n], paths[n], dts) for name in SUMMARY_TABLES])
    for name in SUMMARY_TABLES:
        stored[name] = read_partitioned(spark, paths[name], built[name].schema).where(F.col("dt").isin(dts))
    remove_run(spark, folder)
    return stored


def run_etl(spark: SparkSession, base: BaseTables, warehouse: str, dt: str | None = None,
            mode: str = "full", as_of=None) -> DataFrame:
    """Build and write all twelve marts; one row per (table, dt) with the rows written.

    ``full`` rebuilds every ``dt`` of ``doctors``; ``incremental`` rebuilds
    only ``dt``, which is required and may be absent from ``doctors`` (its
    marts are then empty and the overview holds zero counts).
    """
    if mode not in ("full", "incremental"):
        raise ValueError("mode is full or incremental")
    if mode == "incremental":
        if not dt:
            raise ValueError("an incremental run needs dt")
        dts = [dt]
    else:
        dts = marts.snapshot_dates(base.doctors)
    warehouse = warehouse.rstrip("/")
    facts, loads = stored_facts(base, warehouse)
    summaries = persist_summaries(spark, base, warehouse, dts, facts)
    frames = {t: marts.build_mart(base, t, dts, as_of=as_of, summaries=summaries) for t in marts.MART_SCHEMAS}
    _in_parallel([lambda t=table: write_partitions(frames[t], f"{warehouse}/{t}", dts) for table in frames])
    record_current(spark, warehouse, base, dts, loads)
    return written_counts(spark, warehouse, dts)


def input_signature(base: BaseTables) -> str:
    """A checksum of the names, sizes and change times of the base tables' files.

    A file that is replaced under its old name changes it, so marts built from the old one are not served.
    """
    files = [sorted(file_versions(table).items()) for table in (base.hospitals, base.doctors, base.consultations)]
    return hashlib.sha1(repr(files).encode()).hexdigest()


def snapshot_versions(base: BaseTables, loads: list[dict]) -> dict[str, str]:
    """By snapshot: a checksum of all that its marts are made of. It stays as it is while other snapshots are loaded."""
    parts = []
    for table in (base.doctors, base.hospitals):
        row = F.xxhash64(*[F.col(f"`{c}`") for c in table.columns]).cast("decimal(20,0)")
        parts.append({r.dt: f"{r.rows} {r.total}" for r in table.groupBy("dt").agg(
            F.count(F.lit(1)).alias("rows"), F.sum(row).alias("total")).collect()})
    return {dt: f"{parts[0][dt]} {parts[1].get(dt)} {FactStore.version(loads, dt)}" for dt in parts[0] if dt is not None}


def record_current(spark: SparkSession, warehouse: str, base: BaseTables, dts: list[str], loads: list[dict]) -> None:
    """Note from which input the marts of ``dts`` have just been built, and that the others' input hasn't changed.

    The record replaces the former one; without any, reports build the marts themselves.
    """
    if not base.stored:
        return
    before = _record(spark, warehouse).get("snapshots", {})
    now = snapshot_versions(base, loads)
    current = {dt: version for dt, version in now.items() if dt in dts or before.get(dt) == version}
    record = json.dumps({"snapshots": current, "missing": sorted(now.keys() - current.keys()), "inputs": input_signature(base)})
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("overwrite").text(f"{warehouse}/{MARKER}")


def _record(spark: SparkSession, warehouse: str) -> dict:
    marker = f"{warehouse.rstrip('/')}/{MARKER}"
    rows = spark.read.text(marker).collect() if path_exists(spark, marker) else []
    return json.loads(rows[0].value) if rows else {}


def stored_snapshots(spark: SparkSession, warehouse: str, base: BaseTables) -> list[str] | None:
    """All snapshots, if the warehouse has every mart of each as these inputs give it, or None."""
    record = _record(spark, warehouse) if base.stored else {}
    if not record or record["missing"] or record["inputs"] != input_signature(base):
        return None
    return sorted(record["snapshots"])


def written_counts(spark: SparkSession, warehouse: str, dts: list[str]) -> DataFrame:
    """Rows per (mart, dt) as stored, in one job; Parquet answers the counts from file footers."""
    spark_dts = spark.createDataFrame([(t, d) for t in marts.MART_SCHEMAS for d in dts],
                                      "table_name string, dt string")
    counts = None
    for table in marts.MART_SCHEMAS:
        part = (read_partitioned(spark, f"{warehouse}/{table}", marts.mart_schema(table))
                .where(F.col("dt").isin(dts)).groupBy("dt").agg(F.count(F.lit(1)).alias("row_count"))
                .withColumn("table_name", F.lit(table)))
        counts = part if counts is None else counts.unionByName(part)
    return (spark_dts.join(counts, ["table_name", "dt"], "left")
            .select("table_name", "dt", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def read_mart(spark: SparkSession, warehouse: str, table: str, dt: str | None = None) -> DataFrame:
    return read_partitioned(spark, f"{warehouse.rstrip('/')}/{table}", marts.mart_schema(table), dt)


def stored_summaries(spark: SparkSession, warehouse: str, base: BaseTables, dt: str) -> dict | None:
    """The stored summary layer for snapshot ``dt`` when a complete run over these inputs wrote it."""
    covered = stored_snapshots(spark, warehouse, base)
    if covered is None or dt not in covered:
        return None
    out = {"_snapshots": marts.Snapshots((dt,), base.doctors.where(F.col("dt") == dt),
                                         base.hospitals.where(F.col("dt") == dt))}
    for name in SUMMARY_TABLES:
        # One partition folder, read directly: its files hold every column but dt.
        out[name] = spark.read.parquet(f"{warehouse.rstrip('/')}/{name}/dt={dt}").withColumn("dt", F.lit(dt))
    return out


def new_marts(base: BaseTables, warehouse: str, dts: list[str], tables: list[str], as_of=None) -> dict[str, DataFrame]:
    """The marts ``tables`` for ``dts``, built without touching the stored ones.

    Several marts are written once to a folder of this run: reports that combine or rank them read each more than once.
    """
    summaries = new_summaries(base, warehouse, dts, tables)
    built = {t: marts.build_mart(base, t, dts, as_of=as_of, summaries=summaries) for t in tables}
    if len(built) < 2:
        return built
    spark = base.doctors.sparkSession
    folder = run_dir(spark)
    _in_parallel([lambda t=table: built[t].write.parquet(f"{folder}/{t}") for table in built])
    return {t: spark.read.schema(built[t].schema).parquet(f"{folder}/{t}") for t in built}


def new_summaries(base: BaseTables, warehouse: str, dts: list[str], tables: list[str]) -> dict:
    """The summaries that marts ``tables`` need for ``dts``; only marts that count consultations read any."""
    counted = not marts.UNCOUNTED.issuperset(tables)
    facts = stored_facts(base, warehouse)[0] if counted else None
    return marts.build_summaries(base, dts, facts, counted=counted, shared=len(set(tables)) > 1)


def write_mart_partition(spark: SparkSession, base: BaseTables, warehouse: str, table: str,
                         dt: str | None = None, as_of=None) -> DataFrame:
    """Build one mart for snapshot ``dt`` (default the newest), replace its partition, read it back.

    The mart starts from the stored summaries when a complete run over the
    same inputs wrote them, else from the base tables.
    """
    d = marts.snapshot_dates(base.doctors, dt)[-1] if dt is None else dt
    summaries = stored_summaries(spark, warehouse, base, d)
    if summaries is None:
        summaries = new_summaries(base, warehouse, [d], [table])
    df = marts.build_mart(base, table, [d], as_of=as_of, summaries=summaries)
    path = f"{warehouse.rstrip('/')}/{table}"
    write_partition(df, path, d)
    return read_mart(spark, warehouse, table, d)


__all__ = ["run_etl", "persist_summaries", "write_partitions", "write_mart_partition", "read_mart",
           "written_counts", "record_current", "stored_snapshots"]
