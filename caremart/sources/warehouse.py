"""Warehouse tables as DataFrames: scans, partition writes and catalog listings.

A warehouse here is a folder of Parquet tables, ``<root>/<name>.parquet`` for
the loaded base and log tables and ``<root>/<name>/dt=<yyyyMMdd>/`` for the
date-partitioned marts this package writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_TABLES = ("hospitals", "doctors", "consultations")
LOG_TABLES = (
    "users", "user_role", "roles", "menus", "audit_logs", "device_sessions",
    "datasource_usage", "cluster_metrics", "collection_executions",
)


#: The registry and history of data sources and collection tasks.
REGISTRY_TABLES = ("datasources", "database_metrics", "collection_sources", "collection_tasks")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, root: str, name: str, dt: str | None = None) -> DataFrame:
    """Read a warehouse table, whole or one ``dt`` partition.

    The ``dt`` filter is a literal, so it reaches the Parquet reader as a
    pushed filter (row groups whose statistics exclude it are skipped).
    """
    df = spark.read.parquet(table_path(root, name))
    if dt is not None:
        df = df.where(F.col("dt") == F.lit(dt))
    return df


@dataclass(frozen=True)
class BaseTables:
    """The three warehouse inputs of the marts.

    ``stored`` is the folder or file of the consultations, if all three are whole tables whose files tell if they change.
    """

    hospitals: DataFrame
    doctors: DataFrame
    consultations: DataFrame
    stored: str | None = None


def load_base(spark: SparkSession, root: str) -> BaseTables:
    return BaseTables(*(table_scan(spark, root, name) for name in BASE_TABLES),
                      stored=table_path(root, "consultations"))


def load_catalog_base(spark: SparkSession, database: str | None = None) -> BaseTables:
    """The three inputs from catalog tables, e.g. consultations bucketed by ``consultation_id``."""
    prefix = f"{database}." if database else ""
    return BaseTables(*(spark.table(prefix + name) for name in BASE_TABLES))


def partition_path(table: str, dt: str) -> str:
    return f"{table.rstrip('/')}/dt={dt}"


def write_partition(df: DataFrame, table: str, dt: str) -> None:
    """Replace partition ``dt`` of the table at ``table`` with the rows of ``df``.

    Only the partition folder is overwritten; other partitions are not
    touched. An empty ``df`` still replaces the partition, leaving it empty.
    ``df`` may carry a ``dt`` column; it is dropped from the files since the
    folder name holds it.
    """
    body = df.drop("dt") if "dt" in df.columns else df
    body.write.mode("overwrite").parquet(partition_path(table, dt))


def read_partitioned(spark: SparkSession, table: str, schema: T.StructType,
                     dt: str | None = None) -> DataFrame:
    """Read a ``dt``-partitioned table with ``dt`` as STRING.

    Without a schema, partition discovery would read ``20240630`` as an
    integer; the schema keeps it text.
    """
    if dt is not None:
        body = T.StructType([f for f in schema.fields if f.name != "dt"])
        return (spark.read.schema(body).parquet(partition_path(table, dt))
                .withColumn("dt", F.lit(dt)))
    return spark.read.schema(schema).option("basePath", table).parquet(table)


def row_count_audit(tables: dict[str, DataFrame], pattern: str = "%") -> DataFrame:
    """Rows per table whose name matches the SQL LIKE ``pattern``, then their total.

    Each count is its own aggregate (a metadata-only scan for Parquet); the
    names are matched on the driver, since they are a catalog listing.
    """
    spark = next(iter(tables.values())).sparkSession if tables else SparkSession.getActiveSession()
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    keep = sorted(r.table_name for r in names.where(F.col("table_name").like(pattern)).collect())
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in keep]
    schema = "table_name string, row_count bigint"
    counts = spark.createDataFrame([], schema)
    for part in parts:
        counts = counts.unionByName(part)
    total = counts.agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("row_count")) \
        .select(F.lit(None).cast("string").alias("table_name"), "row_count")
    return counts.unionByName(total)


def table_preview(df: DataFrame, limit: int = 50) -> DataFrame:
    """Up to ``limit`` actual rows of a table with its columns and types as stored."""
    return df.limit(limit)


def sql_query(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None,
              limit: int = 100, args: dict | None = None) -> DataFrame:
    """Run caller SQL over the warehouse tables, capped at ``limit`` rows (none if ``limit <= 0``).

    ``views`` are registered as temporary views first; ``args`` are bound as
    named parameters, so values never need to be spliced into the text.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    out = spark.sql(sql, args=args) if args else spark.sql(sql)
    return out.limit(limit) if limit and limit > 0 else out


def register_tables(spark: SparkSession, paths: dict[str, str], database: str, folder: str) -> None:
    """Registers Parquet tables, by name and path, in a new catalog ``database`` that lives in ``folder``."""
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{folder}'")
    for name, path in paths.items():
        spark.catalog.createTable(f"`{database}`.`{name}`", path=path, source="parquet")


def catalog_inventory(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Databases, tables and columns with type and nullability, as the session's catalog states them.

    Columns are numbered from 1. This is a catalog listing, so it is gathered on the driver.
    """
    rows = []
    for db in [database] if database else [d.name for d in spark.catalog.listDatabases()]:
        for table in spark.catalog.listTables(db):
            if table.isTemporary:
                continue
            for position, c in enumerate(spark.catalog.listColumns(f"`{db}`.`{table.name}`"), 1):
                rows.append((db, table.name, position, c.name, c.dataType, c.nullable, c.isPartition))
    return spark.createDataFrame(rows, "database_name string, table_name string, position int, column_name string, "
                                       "data_type string, nullable boolean, is_partition boolean")


def catalog_profile(spark: SparkSession, database: str) -> DataFrame:
    """Every column of a catalog database with the rows of its table and how many of them lack it.

    Each table is read once, in one aggregate over all of its columns.
    """
    counts = None
    for table in spark.catalog.listTables(database):
        if table.isTemporary:
            continue
        df = spark.table(f"`{database}`.`{table.name}`")
        column = lambda c: F.col(f"`{c}`")
        filled = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(column(c)).alias("filled")) for c in df.columns])
        part = df.agg(F.count(F.lit(1)).alias("row_count"), filled.alias("columns")).select(
            F.lit(table.name).alias("table_name"), "row_count", F.inline("columns"))
        counts = part if counts is None else counts.unionByName(part)
    listed = catalog_inventory(spark, database).drop("is_partition")
    if counts is None:
        return listed.select("*", F.lit(0).cast("long").alias("row_count"), F.lit(0).cast("long").alias("null_count"))
    return listed.join(counts, ["table_name", "column_name"]).select(
        *listed.columns, "row_count", (F.col("row_count") - F.col("filled")).alias("null_count"))
