"""Tables that a job writes into the cluster's shared folder and reads again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run alone under the folder that ``spark.checkpoint.dir`` names."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows from a Parquet table, so that later steps and lost executors need not compute them again."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int) -> DataFrame:
    """A stored table, marked for broadcast if it has at most ``rows`` rows; otherwise Spark joins it by shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def even_sample(rows: DataFrame, group: str, key: str, most: int, sizes: DataFrame | None = None) -> DataFrame:
    """About ``most`` rows of each group, or all if it has fewer, chosen by a checksum of ``key``.

    Every group is represented by at least one row, however many rows there are. Rows with the same key are taken
    together; those with a null ``group`` are left out. ``sizes`` may give the ``count`` and the smallest ``place`` of each group.
    """
    place = F.shiftrightunsigned(F.xxhash64(key), 11) / 2 ** 53
    if sizes is None:
        sizes = stored(rows.groupBy(group).agg(F.count("*").alias("count"), F.min(place).alias("place")), "group-sizes")
    shares = sizes.select(group, F.greatest(F.lit(most) / F.col("count"), "place").alias("share"))
    return rows.join(sized(shares, 100_000), group).where(place <= F.col("share")).select(*rows.columns)
