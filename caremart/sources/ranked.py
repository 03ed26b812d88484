"""Tables kept in the order of a ranking, so that a page anywhere in it is read from the one or two parts that hold it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from caremart.session import path_exists, run_dir, write_text


def store_ranked(df: DataFrame, order: list[Column], folder: str, parts: int) -> None:
    """Writes ``df`` to the new ``folder`` in ``parts`` ranges of ``order``, with the number of rows before each.

    ``order`` should tell all rows apart; equal rows share a part.
    """
    dealt = df.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id())
    dealt.sortWithinPartitions("part", *order).write.partitionBy("part").parquet(f"{folder}/rows")
    counts = _rows(df.sparkSession, folder, df.schema).groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    # One row for each part.
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    counts.withColumn("before", before).coalesce(1).write.parquet(f"{folder}/places")


def _rows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields]).add("part", IntegerType())).parquet(f"{folder}/rows")


def ranked_rows(spark: SparkSession, folder: str) -> int:
    """How many rows the ranking in ``folder`` has."""
    places = spark.read.schema("part int, rows bigint, before bigint").parquet(f"{folder}/places")
    return places.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]


def ranked_page(spark: SparkSession, folder: str, schema: StructType, order: list[Column], page_no: int = 1,
                page_size: int = 10, position: str = "rank") -> DataFrame:
    """One page of a stored ranking with each row's ``position`` and the ``total``; no rows beyond the last page.

    ``schema`` and ``order`` are those that the ranking was stored with.
    """
    first, total = (page_no - 1) * page_size, ranked_rows(spark, folder)
    places = spark.read.schema("part int, rows bigint, before bigint").parquet(f"{folder}/places")
    # Parts are never empty, so a page lies in at most as many as it has rows.
    held = places.where((F.col("before") < first + page_size) & (F.col("before") + F.col("rows") > first)) \
        .orderBy("part").collect()
    rows = _rows(spark, folder, schema).where(F.col("part").isin([p.part for p in held])).drop("part")
    skipped = first - held[0].before if held else 0
    number = F.row_number().over(Window.orderBy(*order)) + F.lit(first)
    return (rows.orderBy(*order).offset(skipped).limit(page_size)
            .withColumn(position, number.cast("long")).withColumn("total", F.lit(total).cast("long")))


def kept_ranking(df: DataFrame, order: list[Column], name: str, parts: int) -> str:
    """The folder of the ranking that the file ``name`` points to; stores ``df`` as that ranking first if there is none.

    The file appears when the ranking is complete. Of two runs at the same time, the first to finish is kept.
    """
    spark = df.sparkSession
    if not path_exists(spark, name):
        folder = run_dir(spark, "ranking")
        store_ranked(df, order, folder, parts)
        try:
            write_text(spark, name, folder)
        except FileExistsError:
            pass
    return spark.read.text(name).first()[0]
