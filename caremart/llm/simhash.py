"""Near copies by SimHash: an exact comparison of all fingerprints, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.components import components
from caremart.llm.store import sized, stored

SEED = 42
#: Documents whose ids are sent to every executor; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
#: Fingerprints in a tile at most, but for the chance of the hash that deals them out.
TILE = 2048
#: Fingerprints compared at once: a few megabytes.
ROWS = 256
#: A fingerprint's four 16-bit quarters; a base above their bit counts and the radii in use keeps tile keys apart.
QUARTERS, BASE = 4, 32


def fingerprint(text: bytes | None, words: int) -> int:
    """64 bits, each set if it is set in more than half of the hashes of the text's shingles.

    Words are what white space separates, with A to Z in lower case. A shorter text is one shingle, and a text
    without words has fingerprint zero.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*[parts[k:] for k in range(min(words, len(parts)))]))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[k:k + (1 << 14)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed number) of every document; null texts have no words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(read, "doc_id bigint, fingerprint bigint")


def _tile(bits: Column) -> Column:
    """The bit counts of the quarters as one number."""
    counts = [F.bit_count(F.shiftrightunsigned(bits, 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(QUARTERS)]
    return sum((F.lit(BASE ** k) * (count + 8) for k, count in enumerate(counts)), F.lit(0)).cast("int")


def _steps(radius: int) -> list[int]:
    """From a tile to those whose bit counts differ by ``radius`` in all at most, each pair of tiles once."""
    near = [d for d in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, d)) <= radius]
    return sorted(s for d in near if (s := sum(BASE ** k * x for k, x in enumerate(d))) >= 0)


def _spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of enough hits in ``near`` to keep together what all of them connect."""
    group, rows, columns = np.arange(near.shape[1]), [], []
    for row in np.flatnonzero(near.any(axis=1)):
        hits = np.flatnonzero(near[row])
        groups, first = np.unique(group[hits], return_index=True)
        rows.append(np.full(len(first), row))
        columns.append(hits[first])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *columns])


def near_links(points: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes whose ``bits`` differ in ``radius`` places at most.

    ``points`` has distinct ``bits`` with a ``node`` each. Fingerprints with the same bit counts in their four quarters
    share a tile. Bit counts that differ by more than the radius rule a pair of tiles out; all others are compared
    exactly. Large tiles are divided evenly, and a pair of tiles yields no more links than it has fingerprints, so a
    dense group costs no quadratic output.
    """
    tiled = points.withColumn("tile", _tile(F.col("bits")))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / TILE).alias("blocks"))  # 17 ** 4 rows at most
    tiles = stored(tiled.join(F.broadcast(sizes), "tile")
                   .withColumn("block", F.pmod(F.xxhash64("bits"), "blocks"))
                   .groupBy("tile", "block").agg(F.collect_list("bits").alias("bits"), F.collect_list("node").alias("nodes")),
                   "tiles")
    left = tiles.select(F.col("tile").alias("from"), F.col("block").alias("from_block"), F.col("bits").alias("from_bits"),
                        F.col("nodes").alias("from_nodes"),
                        F.explode(F.transform(F.array(*map(F.lit, _steps(radius))), lambda s: s + F.col("tile"))).alias("tile"))
    pairs = left.join(tiles, "tile").where("tile <> from or block >= from_block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            arrays = [(c.values.to_numpy(), c.offsets.to_numpy()) for c in batch.columns]
            for k in range(batch.num_rows):
                a, a_nodes, b, b_nodes = [v[o[k]:o[k + 1]] for v, o in arrays]
                for at in range(0, len(a), ROWS):
                    differing = a[at:at + ROWS, None] ^ b[None, :]
                    near = np.bitwise_count(differing.view(np.uint64)) <= radius  # of signed numbers it counts |x|
                    if near.any():
                        rows, columns = _spanning_links(near)
                        found.append(np.stack([a_nodes[at + rows], b_nodes[columns]]))
            links = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.int64)
            links = links[:, links[0] != links[1]]
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])

    return pairs.select("from_bits", "from_nodes", "bits", "nodes").mapInArrow(compare, "a bigint, b bigint")


def near_copies(docs: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """Every document with its ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in ``radius`` bits at most are linked; ``component_id`` is the smallest
    ``doc_id`` that links reach, the document's own included. Equal fingerprints are compared once. Null, empty and
    blank texts share fingerprint zero and are linked like any other. Rows with a null ``doc_id`` are returned with
    their group's component but lend it no id; repeated rows are returned each; other columns are ignored.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    points = marked.groupBy(F.col("fingerprint").alias("bits")).agg(F.min("doc_id").alias("node")).where("node is not null")
    points = stored(points, "points")
    groups = components(near_links(points, radius))
    named = points.join(groups, "node", "left").select(F.col("bits").alias("fingerprint"),
                                                       F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or one without an id if none has any.

    Of repeated rows one stays. Null, empty and blank texts are copies of each other. Other columns are kept.
    """
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    spare = rows.where("doc_id is null")
    if not spare.isEmpty():  # they get ids behind all others
        last = F.lit(docs.agg(F.max("doc_id")).first()[0] or 0)
        spare = stored(spare.withColumn("doc_id", last + 1 + F.monotonically_increasing_id()), "documents-without-id")
        rows = rows.where("doc_id is not null").unionByName(spare)
    groups = stored(near_copies(rows.select("doc_id", "row.text")), "copy-groups")
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    rows = rows.join(sized(copies, BROADCAST_IDS), "doc_id", "left_anti")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        repeated = sized(repeated, BROADCAST_IDS)
        once = rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        rows = rows.join(repeated, "doc_id", "left_anti").unionByName(once)
    return rows.select("row.*")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with each document's group of near copies: three-word shingles, at most two differing bits."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
