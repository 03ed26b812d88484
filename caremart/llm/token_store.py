"""Token ids in compressed files: a grammar of frequent id pairs for each shard."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.llm.store import new_folder
from caremart.llm.tokens import LOWERED_PIECES, shared_encoder

#: Tokens after which a shard is closed; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 21
#: Rules made in a round of replacement, and how often a pair must occur to become a rule.
RULES_A_ROUND, LEAST_COUNT = 4000, 16

SHARDS = ("first_doc bigint, part int, tokens_before bigint, tokens bigint, doc_ids array<bigint>, "
          "doc_symbols array<int>, first_rule int, rules binary, lengths binary, symbols binary, width int")
DOCUMENTS = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids binary"


@dataclass
class Grammar:
    """Rules in the order they were made: symbol ``first_rule + k`` stands for ``rules[k]``; lengths: its tokens."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray


def _slot(pairs: np.ndarray) -> np.ndarray:
    """A slot out of 2 ** 20 for each pair; different pairs may share one."""
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


def compress(ids: np.ndarray, last: np.ndarray, vocabulary: int) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Replaces frequent neighbours by new symbols, round by round; later rules may build on earlier ones.

    A round takes the most frequent pairs together, until no pair is frequent. Where two matches overlap, the left one
    holds. A pair that isn't frequent in one round can't become so later, unless a new symbol is part of it: after the
    first round, only pairs beside new symbols and frequent ones that are left over are counted.
    ``last`` marks the last id of each document: no rule reaches beyond it, so documents can be read one by one.
    ``vocabulary`` is above every id. Returns the grammar, the symbols, and their ``last``.
    """
    symbols, rules, lengths = ids.astype(np.uint32), np.empty((0, 2), np.uint32), np.empty(0, np.uint32)
    open_ = np.ones(len(symbols), dtype=bool)  # where a pair begins that may be frequent
    while True:
        places = np.flatnonzero(open_[:-1] & ~last[:-1])
        pairs = symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]
        ordered = np.sort(pairs)
        begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
        counts = np.diff(np.append(begins, len(ordered)))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        # A small table tells each pair's rule by its slot: 0 stands for a rare pair, 1 for a frequent one without a rule.
        table = np.zeros(1 << 20, dtype=np.int32)
        table[_slot(ordered[begins[often]])] = 1
        chosen = ordered[begins[often[np.argsort(-counts[often], kind="stable")[:RULES_A_ROUND]]]]
        chosen = chosen[np.sort(np.unique(_slot(chosen), return_index=True)[1])]  # one a slot; others wait for a later round
        table[_slot(chosen)] = 2 + np.arange(len(chosen))
        new = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        rule = table[_slot(pairs)]
        found = np.flatnonzero(rule)
        places, pairs, rule = places[found], pairs[found], rule[found] - 2
        open_[:] = False
        open_[places] = True
        found = np.flatnonzero((rule >= 0) & (chosen[rule] == pairs))
        at, rule = places[found], rule[found]
        order = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
        apart = (order - run_start) % 2 == 0
        at, rule = at[apart], rule[apart]
        known = np.concatenate([np.ones(vocabulary, np.uint32), lengths])
        symbols[at] = vocabulary + len(rules) + rule
        open_[at] = open_[at - (at > 0)] = True
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        last = last.copy()
        last[at] = last[at + 1]
        symbols, last, open_ = symbols[keep], last[keep], open_[keep]
        rules, lengths = np.concatenate([rules, new]), np.concatenate([lengths, known[new].sum(axis=1, dtype=np.uint32)])
    return Grammar(vocabulary, rules, lengths), symbols, last


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= grammar.first_rule)):
        size = np.ones(len(symbols), dtype=np.int64)
        size[at] = 2
        place = (np.cumsum(size) - size)[at]
        pair = grammar.rules[symbols[at] - grammar.first_rule]
        symbols = np.repeat(symbols, size)
        symbols[place], symbols[place + 1] = pair[:, 0], pair[:, 1]
    return symbols


def expand_shard(grammar: Grammar, symbols: np.ndarray) -> pa.Buffer:
    """All ids that a shard's ``symbols`` stand for, little-endian: each rule is expanded once, then copied."""
    rules = grammar.first_rule + np.arange(len(grammar.rules), dtype=np.uint32)
    ids = np.concatenate([np.arange(grammar.first_rule, dtype=np.uint32), expand(grammar, rules)]).astype("<u4")
    ends = np.cumsum(np.concatenate([[0], np.ones(grammar.first_rule, np.int64), grammar.lengths]), dtype=np.int64)
    spelled = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)])
    return spelled.take(pa.array(symbols)).buffers()[2]


def read_span(grammar: Grammar, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` alone: expansion lengths show which symbols hold them, and only these are expanded."""
    lengths = np.ones(len(symbols), dtype=np.int64)
    at = symbols >= grammar.first_rule
    lengths[at] = grammar.lengths[symbols[at] - grammar.first_rule]
    ends = np.cumsum(lengths)
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left")
    ids = expand(grammar, symbols[first:last + 1])
    skipped = start - (ends[first - 1] if first else 0)
    return ids[skipped:skipped + stop - start]


def _shard(part: int, before: int, doc_ids: list, tokens: list[bytes], vocabulary: int) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(tokens), "<u4")
    last = np.zeros(len(ids), dtype=bool)
    last[np.cumsum([len(t) // 4 for t in tokens]) - 1] = True
    grammar, symbols, last = compress(ids, last, vocabulary)
    width = 2 if vocabulary + len(grammar.rules) <= 1 << 16 else 4
    row = {"first_doc": next((d for d in doc_ids if d is not None), None), "part": part, "tokens_before": before,
           "tokens": len(ids), "doc_ids": doc_ids, "doc_symbols": np.diff(np.flatnonzero(last), prepend=-1),
           "first_rule": vocabulary, "rules": grammar.rules.astype("<u4").tobytes(),
           "lengths": grammar.lengths.astype("<u4").tobytes(), "symbols": symbols.astype(f"<u{width}").tobytes(),
           "width": width}
    return pa.RecordBatch.from_pylist([row], schema=_SHARD_SCHEMA)


_SHARD_SCHEMA = pa.schema([
    ("first_doc", pa.int64()), ("part", pa.int32()), ("tokens_before", pa.int64()), ("tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_symbols", pa.list_(pa.int32())), ("first_rule", pa.int32()),
    ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary()), ("width", pa.int32())])


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Writes every document's ids and ``end_id`` to a new folder ``path``, in ascending order of ``doc_id``.

    The store is a Parquet table with one row per shard: the grammar's rules, the number of ids each expands to, the
    shard's symbols, and how many of them each document has. Documents are dealt out by ranges of ``doc_id``, so a hot
    source spreads over all files and each file holds a range. Null texts count as empty and keep their end id; null
    ids come first; repeated rows are written each; other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = shared_encoder(tokenizer, LOWERED_PIECES)
        vocabulary = max(encoder.vocabulary.values()) + 1
        end = end_id.to_bytes(4, "little")
        before, held, doc_ids, tokens = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                tokens.append(encoder.encode(text.as_py()) + end)
                held += len(tokens[-1]) // 4
                if held >= SHARD_TOKENS:
                    yield _shard(part, before, doc_ids, tokens, vocabulary)
                    before, held, doc_ids, tokens = before + held, 0, [], []
        if tokens:
            yield _shard(part, before, doc_ids, tokens, vocabulary)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, SHARDS).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit) of every document in a store."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                grammar = Grammar(row["first_rule"], rules, np.frombuffer(row["lengths"], "<u4"))
                symbols = np.frombuffer(row["symbols"], f"<u{row['width']}").astype(np.uint32)
                sizes = np.ones(len(symbols), dtype=np.int64)
                ruled = symbols >= grammar.first_rule
                sizes[ruled] = grammar.lengths[symbols[ruled] - grammar.first_rule]
                stops = np.cumsum(sizes)[np.cumsum(row["doc_symbols"]) - 1]
                starts = np.concatenate([[0], stops[:-1]])
                ids = expand_shard(grammar, symbols)
                offsets = pa.py_buffer((4 * np.append(starts, stops[-1])).astype(np.int64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(stops), pa.int32()),
                    pa.array(row["tokens_before"] + starts, pa.int64()), pa.array(stops - starts, pa.int64()),
                    pa.Array.from_buffers(pa.large_binary(), len(stops), [None, offsets, ids]).cast(pa.binary()),
                ], names=[field.split()[0] for field in DOCUMENTS.split(", ")])

    shards = spark.read.schema(SHARDS).parquet(path)
    # One row per file, of which a store has far fewer than documents: the ids before each file.
    parts = shards.groupBy("part").agg(F.min("first_doc").alias("first_doc"), F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy(F.asc_nulls_first("first_doc"), "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return shards.mapInArrow(read, DOCUMENTS).join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as compressed token ids, reads the files back, and gives each document's place and checksum."""
    path = new_folder(spark, "token-store")
    write_token_store(spark.read.parquet(f"{root}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
