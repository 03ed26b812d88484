"""Exact search for the best inner products, with data dealt out by Voronoi cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.llm.store import stored

#: Vectors whose nearest neighbours' cells divide the space: a fixed sample, small enough for one matrix.
PIVOTS = 128
#: Queries in a group, and vectors that are searched for a group in one task.
GROUP_QUERIES, SLICE_VECTORS = 4096, 32768

MATCHES = "query_id bigint, vec_id bigint, score bigint"


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows; a shorter list counts as filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _on_sphere(vectors: np.ndarray, radius: float, query: bool) -> np.ndarray:
    """Points on one sphere whose distances order as inner products do: the nearest point has the highest score.

    A data vector gets the coordinate that its length lacks; a query, whose length doesn't matter, is stretched.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    if query:
        points = np.pad(vectors, ((0, 0), (0, 1)))
        return points * (radius / np.sqrt(np.maximum(squares, 1e-9)))[:, None]
    return np.hstack([vectors, np.sqrt(np.maximum(radius ** 2 - squares, 0))[:, None]])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(axis=1)[:, None] - 2 * points @ pivots.T + (pivots ** 2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def _assign(rows: DataFrame, pivots: np.ndarray, radius: float, query: bool) -> DataFrame:
    """Adds the nearest pivot's number and distance."""
    width = pivots.shape[1] - 1

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_on_sphere(_matrix(batch.column(1), width), radius, query), pivots)
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far[np.arange(len(cell)), cell])],
                names=["vec_id", "vector", "cell", "distance"])

    return rows.mapInArrow(nearest, "vec_id bigint, vector array<bigint>, cell int, distance double")


def _query_groups(cells: np.ndarray, counts: np.ndarray, pivots: np.ndarray) -> dict[int, int]:
    """Query cells put together with near ones, up to GROUP_QUERIES queries where one cell has no more."""
    groups, left, filled, group = {}, list(range(len(cells))), 0, 0
    at = 0
    while left:
        at = min(left, key=lambda k: float(((pivots[cells[k]] - pivots[cells[at]]) ** 2).sum()))
        left.remove(at)
        if filled and filled + counts[at] > GROUP_QUERIES:
            group, filled = group + 1, 0
        groups[int(cells[at])] = group
        filled += counts[at]
    return groups


def _needed_from(data: np.ndarray, queries: dict[int, float], pivots: np.ndarray, groups: dict[int, int],
                 k: int) -> np.ndarray:
    """By group and data cell: how far from its pivot a vector must be for a query of the group to need it.

    ``data`` has, by cell, the distances of its ``k`` vectors nearest to the pivot. The way over both pivots bounds a
    query's distance to each of these, hence to its k-th best match; vectors that can't be as near are not needed.
    """
    between = _distances(pivots, pivots)
    needed = np.full((max(groups.values()) + 1, len(pivots)), np.inf)
    for cell, reach in queries.items():
        bound = np.sort((reach + between[cell][:, None] + data).ravel())[k - 1]
        needed[groups[cell]] = np.minimum(needed[groups[cell]], between[cell] - reach - bound)
    return needed


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query its ``k`` vectors of highest inner product: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. A vector is no match for a query of its own
    id, and equal scores rank by ``vec_id``. Vectors and queries are grouped by their nearest pivots. The
    distances within each cell tell which vectors a group of queries can need; only these are sent to it, in slices
    of bounded size, and solved there by matrix products. Random high-dimensional data leave little out, and then
    every group is compared with all vectors. Rows with a null id or vector or a null component take no part; shorter
    vectors count as filled up with zeros; a repeated row can match again, a repeated query is answered once; scores
    are exact below 2 ** 53. Without vectors or queries there are no rows.
    """
    spark = vectors.sparkSession
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors, queries = (df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")).where(whole)
                        for df in (vectors, queries))
    queries = queries.dropDuplicates()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    radius, width = vectors.agg(F.sqrt(F.max(square)), F.max(F.size("vector"))).first()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    query_width = queries.agg(F.max(F.size("vector"))).first()[0]
    if not sample or query_width is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width, radius = max(width, query_width), max(radius, 1.0)
    pivots = _on_sphere(_matrix(pa.array([row.vector for row in sample], pa.list_(pa.int64())), width), radius, False)

    data, asked = _assign(vectors, pivots, radius, False), _assign(queries, pivots, radius, True)
    data, asked = stored(data, "vectors"), stored(asked, "queries")
    # Summaries by cell, at most PIVOTS rows each. A query's own row may be among the nearest, hence one more.
    place = Window.partitionBy("cell", "part").orderBy("distance")
    nearest = np.full((len(pivots), k + 1), np.inf)
    close = (data.select("cell", "distance", F.spark_partition_id().alias("part"))
             .withColumn("place", F.row_number().over(place)).where(F.col("place") <= k + 1)
             .groupBy("cell").agg(F.slice(F.array_sort(F.collect_list("distance")), 1, k + 1).alias("distances")))
    for row in close.collect():
        nearest[row.cell, :len(row.distances)] = row.distances
    reach = asked.groupBy("cell").agg(F.max("distance").alias("reach"), F.count("*").alias("count")).collect()
    groups = _query_groups(np.array([r.cell for r in reach]), np.array([r["count"] for r in reach]), pivots)
    needed = _needed_from(nearest, {r.cell: r.reach for r in reach}, pivots, groups, k + 1) - 1e-6 * radius

    size = np.zeros(len(needed))
    for r in reach:
        size[groups[r.cell]] += r["count"]
    blocks = np.ceil(size / GROUP_QUERIES).astype(int).tolist()  # a cell with more queries than a group is divided
    table = spark.createDataFrame([(g, c, float(needed[g, c])) for g in range(len(needed)) for c in range(len(pivots))],
                                  "group int, cell int, least double")  # at most PIVOTS * PIVOTS rows
    sent = data.join(F.broadcast(table), "cell").where("distance >= least").select("group", "vec_id", "vector")
    slices = sent.groupBy("group").agg(F.ceil(F.count("*") / SLICE_VECTORS).alias("slices"))
    slices = slices.join(spark.createDataFrame(list(enumerate(blocks)), "group int, blocks int"), "group")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))
    sent = sent.join(F.broadcast(slices), "group").select(
        "group", F.pmod(F.xxhash64("vec_id"), "slices").cast("int").alias("slice"), every("blocks").alias("block"),
        "vec_id", "vector")
    member = spark.createDataFrame(list(groups.items()), "cell int, group int")
    asked = asked.join(F.broadcast(member), "cell").join(F.broadcast(slices), "group").select(
        "group", every("slices").alias("slice"), F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"),
        "vec_id", "vector")

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = right.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, space = ids[order], _matrix(right.column("vector"), width)[order].T
        asked_ids, asked_vectors = left.column("vec_id").to_numpy(), _matrix(left.column("vector"), width)
        found = []
        for at in range(0, len(asked_ids) if len(ids) else 0, 64):
            for query, scores in zip(asked_ids[at:at + 64], asked_vectors[at:at + 64] @ space):
                own = slice(*np.searchsorted(ids, [query, query + 1]))
                scores[own] = -np.inf
                best = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
                best = best[np.argsort(-scores[best], kind="stable")[:k]]
                best = best[np.isfinite(scores[best])]
                found.append((np.full(len(best), query), ids[best], scores[best].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    task = ("group", "slice", "block")
    solved = asked.groupBy(*task).cogroup(sent.groupBy(*task)).applyInArrow(solve, MATCHES)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return solved.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches among all embeddings, in steps of 1/64, for every row whose id is divisible by 20."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = table.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"))
