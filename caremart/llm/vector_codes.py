"""Vectors as short codes: each part of a vector is named by the nearest entry of a small codebook."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.store import sized, stored

#: Components become whole numbers of this fraction. Distances of components beyond LARGEST would overflow 64 bits.
SCALE, LARGEST = 4096, 1 << 16
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Labels whose totals are sent to every executor; more are joined by shuffle.
BROADCAST_LABELS = 500_000


def nearest(rows: np.ndarray, entries: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each row, the lower of equal ones, and its squared distance.

    Rows with the same ``guess`` form a ball around that entry, whose radius is its farthest row. An entry more than twice
    that far from the centre is no neighbour of the ball, and rows less than half as far out as the next neighbour are
    its core: both are left alone. Each neighbour is compared only with the rings of the ball that are far enough out.
    """
    gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    own = ((rows - entries[guess]) ** 2).sum(axis=1)
    code, best = guess.copy(), own.copy()
    for centre in np.unique(guess):
        ring = np.flatnonzero(guess == centre)
        for other in np.argsort(gaps[centre], kind="stable"):
            if other == centre:
                continue
            ring = ring[own[ring] >= -(-gaps[centre, other] // 4)]
            if not len(ring):
                break
            distance = ((rows[ring] - entries[other]) ** 2).sum(axis=1)
            closer = (distance < best[ring]) | ((distance == best[ring]) & (other < code[ring]))
            best[ring[closer]], code[ring[closer]] = distance[closer], other
    return code, best


@dataclass
class Codebooks:
    """``entries`` by part, entry and position."""

    entries: np.ndarray

    def encode(self, rows: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes (by row and part) and squared distances (by row) of whole vectors."""
        codes, errors = np.empty_like(guess), np.zeros(len(rows), dtype=np.int64)
        for part, (cut, entries) in enumerate(zip(np.split(rows, len(self.entries), axis=1), self.entries)):
            codes[:, part], distance = nearest(cut, entries, guess[:, part])
            errors += distance
        return codes, errors

    def digest(self) -> str:
        """SHA-256 of all numbers in order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """The equally long lists of an Arrow column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the ``whole`` numbers of each usable vector, rounded down.

    Vectors that are null or empty or hold null, non-finite or overflowing components take no part.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    return embeddings.where(usable & (F.size("embedding") > 0)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("whole"))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """Fits a codebook for each part of ``whole`` vectors, over all of them.

    The codebooks start as the vectors with the smallest ids. In each round every part goes to its nearest entry, and each entry
    becomes the mean of its parts, rounded down; an entry without parts stays. Tasks add up their own parts, so the driver
    receives one sum per entry and position. The first assignment is stored with the vectors and forms the balls of
    all later rounds: a lost executor costs a rereading of files, and no round writes vectors again.

    Returns the stored vectors and the codebooks, or None if there are no vectors. Vectors of another length than the
    first take no part; a length that ``parts`` doesn't divide is filled up with zeros.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).collect()
    if not first:
        return vectors.withColumn("guess", F.array().cast("array<smallint>")), None
    size = len(first[0]["whole"])
    missing = -size % parts
    vectors = vectors.where(F.size("whole") == size)
    if missing:
        vectors = vectors.withColumn("whole", F.concat("whole", F.array_repeat(F.lit(0), missing)))
    seeds = np.array([row["whole"] + [0] * missing for row in first if len(row["whole"]) == size], dtype=np.int64)
    books = Codebooks(np.stack(np.split(seeds, parts, axis=1)))

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("whole"))
            codes, _ = books.encode(rows, np.zeros((len(rows), parts), dtype=np.int16))
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(codes)], names=[*batch.schema.names, "guess"])

    vectors = stored(vectors.mapInArrow(guess, _with(vectors, guess="array<smallint>")), "guessed-vectors")
    for _ in range(rounds):
        books = Codebooks(_means(vectors, books))
    return vectors, books


def _with(df: DataFrame, **columns: str) -> str:
    """The schema of ``df`` and further columns."""
    return ", ".join([df.schema.toDDL(), *[f"{name} {kind}" for name, kind in columns.items()]])


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def _means(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one more round: for each, the mean of the parts that are nearest to it."""
    parts, entries, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), dtype=np.int64)  # the last place counts
        for batch in batches:
            rows = _matrix(batch.column(0))
            codes, _ = books.encode(rows, _matrix(batch.column(1), np.int16))
            for part, cut in enumerate(np.split(rows, parts, axis=1)):
                for entry in np.unique(codes[:, part]):
                    own = cut[codes[:, part] == entry]
                    totals[part, entry] += [*own.sum(axis=0), len(own)]
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.ravel()[slots])], names=["slot", "total"])

    totals = np.zeros((parts, entries, width + 1), dtype=np.int64)
    for slot, total in (vectors.select("whole", "guess").mapInArrow(add, "slot bigint, total bigint")
                        .groupBy("slot").agg(F.sum("total")).collect()):
        totals.flat[slot] = total
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books.entries)


def encode_vectors(vectors: DataFrame, books: Codebooks | None) -> DataFrame:
    """``vec_id`` and ``label`` of stored vectors with their ``code``, two hexadecimal digits a part, and its ``error``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("whole"))
            codes, errors = books.encode(rows, _matrix(batch.column("guess"), np.int16))
            text = codes.astype(np.uint8).tobytes().hex()
            width = 2 * codes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([text[at:at + width] for at in range(0, len(text), width)], pa.string()), pa.array(errors)],
                names=["vec_id", "label", "code", "error"])

    schema = _with(vectors.select("vec_id", "label"), code="string", error="bigint")
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.mapInArrow(encode, schema)


def compress_vectors(embeddings: DataFrame) -> DataFrame:
    """Every usable vector's ``code`` and ``error``, with the ``label_error`` of all vectors of its label and a checksum
    of the codebooks.

    Null labels count as one label. Unusable vectors are left out, repeated rows are coded each, other columns are
    ignored, and no vectors give no rows.
    """
    vectors, books = fit_codebooks(whole_vectors(embeddings))
    coded = stored(encode_vectors(vectors, books), "vector-codes")
    labels = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sized(labels, BROADCAST_LABELS), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The codes of all embeddings: eight parts, each by one of sixteen entries."""
    return compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
