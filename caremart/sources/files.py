"""Files in CSV, JSON or Parquet with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremart.session import list_folder

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# CSV marks NULL with \N so that an empty string stays an empty string.
CSV_NULL = "\\N"


def read_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Every record of every file under ``path``, read with the declared schema (nothing inferred).

    Folders named ``column=value`` fill that column; other folders are searched at any depth.
    """
    reader = spark.read.schema(schema)
    if not any("=" in name for name, _, _ in list_folder(spark, path)):
        reader = reader.option("recursiveFileLookup", "true")
    if fmt == "csv":
        reader = (reader.option("header", "true").option("multiLine", "true").option("escape", '"')
                  .option("nullValue", CSV_NULL).option("emptyValue", "")
                  .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT))
    elif fmt == "json":
        reader = reader.option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
    elif fmt != "parquet":
        raise ValueError("format is csv, json or parquet")
    return reader.format(fmt).load(path)


def write_files(df: DataFrame, path: str, fmt: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV, JSON or Parquet in the layout ``read_files`` reads back exactly."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer = (writer.option("header", "true").option("escape", '"').option("nullValue", CSV_NULL)
                  .option("emptyValue", '""')
                  .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT))
    elif fmt == "json":
        writer = writer.option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
    writer.format(fmt).save(path)


def ingest_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType, target: str,
                 condition: str | None = None) -> DataFrame:
    """Load files through an optional filter into a Parquet folder; returns the rows written."""
    rows = read_files(spark, path, fmt, schema)
    if condition:
        rows = rows.where(F.expr(condition))
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)
