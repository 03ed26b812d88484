"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.store import stored


def _lowest(links: DataFrame) -> DataFrame:
    """Each ``node`` with the smallest of itself and its neighbours.

    The table is written first: the joins on it then shuffle both sides plainly, which lets Spark split the partition
    of a node with very many links.
    """
    return stored(links.groupBy("node").agg(F.min("other").alias("low"))
                  .select("node", F.least("node", "low").alias("low")), "lowest")


def components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (columns ``a`` and ``b``) with the smallest node that it can reach.

    Each round ties every node's larger neighbours, then its smaller ones, to the smallest it knows. Long chains thus
    shrink by a factor each time, until every component is a star around its smallest node. Loops, repeated and
    reversed links do no harm; links with a null end are ignored. No links give no rows.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = both.join(_lowest(both), "node").where("other > node").select(F.col("other").alias("node"),
                                                                                F.col("low").alias("other")).distinct()
        larger = stored(larger, "links")
        joined = larger.join(_lowest(larger), "node")
        links = joined.select(F.explode(F.array(F.struct("node", F.col("low").alias("other")),
                                                F.struct(F.col("other").alias("node"), F.col("low").alias("other"))))
                              .alias("link")).select("link.*").where("node <> other").distinct()
        links = stored(links, "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            break
        before = now
    return links.select("node", F.col("other").alias("component")).unionByName(
        links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
