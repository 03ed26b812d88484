"""Packing of documents into token sequences of one length, cut where a reader would pause."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.tokens import SPACED_PIECES, shared_encoder

#: What a cut costs, in padding tokens: between documents, behind a sentence, inside a sentence.
DOCUMENT_CUT, SENTENCE_CUT, INNER_CUT = 0, 2, 24
#: Inside a long sentence a cut is possible every so many tokens.
STRIDE = 16
#: Tokens that are planned together; what is left over joins the next plan.
HORIZON = 1 << 19
#: Distinct words that a worker remembers: up to 80 megabytes, as it may serve a session that has much else in memory.
REMEMBERED_WORDS = 400_000

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


def choose_cuts(places: list[int], costs: list[int], size: int) -> list[int]:
    """The cheapest cuts of a token stream into windows of at most ``size`` tokens.

    ``places`` are the possible cuts in ascending order, the first of them the start, and no two neighbours more than
    ``size`` apart. A window costs its padding and a cut its entry in ``costs``. The cheapest way to reach a place
    extends the cheapest one among the places at most ``size`` before it; a queue whose costs rise from front to back
    has that one in front, so each place enters and leaves it once. The plan may end anywhere in the last ``size``
    tokens, where it is cheapest; the caller packs the rest with what follows.
    """
    reached, before = [places[0]], [0]  # cost plus place: how two ways compare, wherever the next window ends
    queue = deque([0])
    for j in range(1, len(places)):
        while places[queue[0]] < places[j] - size:
            queue.popleft()
        before.append(queue[0])
        now = reached[queue[0]] + size + costs[j]
        reached.append(now)
        while queue and reached[queue[-1]] >= now:
            queue.pop()
        queue.append(j)
    last = len(places) - 1
    first = last
    while first and places[first - 1] > places[last] - size:
        first -= 1
    j = min(range(first, last + 1), key=lambda k: (reached[k] - places[k], -k))
    cuts = []
    while j:
        cuts.append(places[j])
        j = before[j]
    return cuts[::-1]


class _Packer:
    """Packs a stream of encoded documents; holds at most one horizon and one document."""

    def __init__(self, size: int, ends: np.ndarray, opens: np.ndarray, first_sequence: int):
        self._size, self._ends, self._opens, self._sequence = size, ends, opens, first_sequence
        self._documents: list[tuple[int | None, np.ndarray, int]] = []  # id, all its tokens, how many are packed
        self._held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._documents.append((doc_id, ids, 0))
        self._held += len(ids)
        if self._held >= HORIZON:
            yield self._pack(last=False)

    def close(self) -> Iterator[pa.RecordBatch]:
        if self._held:
            yield self._pack(last=True)

    def _places(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[list[int], list[int]]:
        """Possible cuts with their costs; bounds: where documents begin and end."""
        sentence = np.flatnonzero(self._ends[ids[:-1]] & self._opens[ids[1:]]) + 1
        known = np.union1d(sentence, bounds)
        more = (np.diff(known) - 1) // STRIDE  # cuts inside each sentence
        inner = np.repeat(known[:-1], more) + STRIDE * (1 + np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more))
        places = np.sort(np.concatenate([known, inner]))
        costs = np.full(len(places), INNER_CUT)
        costs[np.searchsorted(places, sentence)] = SENTENCE_CUT
        costs[np.searchsorted(places, bounds)] = DOCUMENT_CUT
        return places.tolist(), costs.tolist()

    def _pack(self, last: bool) -> pa.RecordBatch:
        ids = np.concatenate([tokens[done:] for _, tokens, done in self._documents])
        ends = np.cumsum([len(tokens) - done for _, tokens, done in self._documents])
        bounds = np.concatenate([[0], ends])
        cuts = choose_cuts(*self._places(ids, bounds), self._size)
        if last:  # the rest goes to sequences of a power of two, which need no padding
            at = cuts[-1] if cuts else 0
            while at < len(ids):
                at += min(self._size, 1 << (len(ids) - at).bit_length() - 1)
                cuts.append(at)
        packed = cuts[-1] if cuts else 0
        cuts = np.array([0, *cuts])
        edges = np.union1d(cuts, bounds[bounds <= packed])
        begins, stops = edges[:-1], edges[1:]
        owner = np.searchsorted(bounds, begins, side="right") - 1
        window = np.searchsorted(cuts, begins, side="right") - 1
        done = np.array([done for _, _, done in self._documents])
        total = np.array([len(tokens) for _, tokens, _ in self._documents])
        piece_bytes = ids[:packed].astype("<u4").tobytes()
        out = pa.RecordBatch.from_arrays([
            pa.array([self._documents[k][0] for k in owner], pa.int64()),
            pa.array(begins - bounds[owner] + done[owner], pa.int64()),
            pa.array(stops - begins, pa.int64()),
            pa.array([piece_bytes[4 * a:4 * b] for a, b in zip(begins.tolist(), stops.tolist())], pa.binary()),
            pa.array(total[owner], pa.int64()),
            pa.array(self._sequence + window, pa.int64()),
            pa.array(begins - cuts[window], pa.int64()),
        ], names=[field.split()[0] for field in SCHEMA.split(", ")])
        self._sequence += len(cuts) - 1
        left = [(doc_id, tokens, int(max(0, packed - begin) + gone))
                for (doc_id, tokens, gone), begin, end in zip(self._documents, bounds, ends) if end > packed]
        self._documents, self._held = left, len(ids) - packed
        return out


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of at most ``size`` tokens that hold every token of every document once, in the given order.

    Each document is its text's ids followed by ``end_id``. Cuts fall between documents or sentences where that wastes
    little: ``choose_cuts`` weighs padding against the cost of each cut. Sequences are padded to ``size``; each
    input partition ends in a few of power-of-two length, which take no padding. Partitions are packed alone, so
    nothing is shuffled and a lost task packs the same rows again.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the document, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, and its ``sequence_id`` and ``offset`` there. A null text counts as empty: it is packed
    as its end id. A null ``doc_id`` is kept, repeated rows are packed each, other columns are ignored, and an empty
    table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer, SPACED_PIECES, REMEMBERED_WORDS)
        ends, opens = sentence_tokens(encoder.vocabulary)
        packer = _Packer(size, ends, opens, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                yield from packer.add(doc_id.as_py(), np.frombuffer(encoder.encode(text.as_py()) + end, "<u4"))
        yield from packer.close()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)


def sentence_tokens(vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """By id: whether a token can end a sentence, and whether it can follow one (it starts with white space)."""
    ends, opens = np.zeros((2, max(vocabulary.values()) + 1), dtype=bool)
    for token, i in vocabulary.items():
        ends[i] = token[-1:] in (".", "!", "?", "Ċ")  # the last is a line feed as byte-level vocabularies spell it
        opens[i] = token[:1] in ("Ġ", "Ċ")  # a space, a line feed
    return ends, opens


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
