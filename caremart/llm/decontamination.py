"""Benchmark items inside training documents: exact windows of words, found by their rarest word."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.store import sized, stored

#: Consecutive words that count as taken from an item; shorter items count whole.
WINDOW = 10
#: Benchmark windows that are sent to every executor at a time; more are matched block by block.
BLOCK_WINDOWS = 200_000
#: Contaminated documents whose ids are sent to every executor; more are joined by shuffle.
BROADCAST_IDS = 1_000_000


def words(text: Column) -> Column:
    """Runs of digits, letters and everything beyond ASCII, with A to Z in lower case. Null has no words."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), ""),
                      F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every distinct ``window`` of the items with its ``items``, its word that is rarest in ``docs`` and its ``place``.

    A document that holds a window holds all of its words, so the rarest one is the only one that need be joined.
    """
    spoken = items.where("item_id is not null").select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    windows = stored(spoken.select("item_id", F.explode(F.transform(starts, lambda k: F.slice("words", k, size))).alias("window"))
                     .groupBy("window").agg(F.array_sort(F.collect_set("item_id")).alias("items")), "windows")
    vocabulary = stored(windows.select(F.explode("window").alias("word")).distinct(), "benchmark-words")
    seen = docs.select(F.explode(words(F.col("text"))).alias("word")).join(sized(vocabulary, 10 * BLOCK_WINDOWS), "word")
    # One row for each benchmark word: sent to every executor, it spares a word of most windows from meeting in one task.
    counts = sized(stored(seen.groupBy("word").count(), "word-counts"), 10 * BLOCK_WINDOWS)
    rarest = (windows.select("window", "items", F.posexplode("window").alias("place", "word")).join(counts, "word", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "word")).alias("rarest"),
                                     F.first("items").alias("items")))
    return rarest.select("window", "items", "rarest.word", "rarest.place", "rarest.count")


def _covered(spans: Column) -> Column:
    """How many words the spans cover together, given in the order of their starts."""

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct(F.greatest(seen["end"], end).alias("end"),
                        (seen["count"] + F.greatest(F.lit(0), end - F.greatest(span["start"], seen["end"]))).alias("count"))

    begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("count"))
    return F.aggregate(spans, begin, add, lambda seen: seen["count"])


def _found(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """What ``find_contamination`` returns, with the ``text_key`` of each text."""
    docs = docs.select("doc_id", "text")
    windows = stored(benchmark_windows(items, docs, size).where("count > 0"), "rarest-words")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    # The empty word ends every document and meets one row of the table, so that each document is returned.
    texts = texts.withColumn("n_words", F.size("words"))
    places = texts.select("*", F.posexplode(F.array_append("words", F.lit(""))).alias("at", "word"))
    close = windows.limit(0).unionByName(docs.sparkSession.range(1).select(
        F.lit(None).cast("array<string>").alias("window"), F.lit(None).cast(windows.schema["items"].dataType).alias("items"),
        F.lit("").alias("word"), F.lit(0).alias("place"), F.lit(0).cast("bigint").alias("count")))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    same = F.when(fits, F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    found = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).unionByName(close)
        found.append(places.join(F.broadcast(part), "word").where(F.col("window").isNull() | same).select(
            "doc_id", "text_key", "n_words", "items",
            F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), F.size("window").alias("length"))).alias("span")))
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_key", "n_words").agg(
        _covered(F.array_sort(F.collect_set("span"))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    ).select("doc_id", "text_key", F.col("n_words").cast("bigint"), F.col("n_hit").cast("bigint"), "items")


def find_contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Which words of each document lie in a passage of ``size`` words that an item of ``items`` also has.

    Returns ``doc_id``, ``n_words``, ``n_hit`` and the ``items`` found, sorted. Each document word that is the rarest of
    some window is compared around its place, if the window fits there. Null, empty and wordless texts have no
    hits, nor has any document without items to look for; items with a null id or no words are ignored. Rows equal in
    ``doc_id`` and text count once; other columns are ignored.
    """
    return _found(docs, items, size).drop("text_key")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of an item.

    Rows are told apart by id and text, so each row that holds a passage goes, repeated or without an id. All others stay
    as they are, with null and empty texts and all columns.
    """
    hit = _found(docs, items, WINDOW).where("n_hit > 0").select(F.col("doc_id").alias("hit"), "text_key")
    hit = sized(stored(hit, "contaminated"), BROADCAST_IDS)
    same = docs["doc_id"].eqNullSafe(hit["hit"]) & (F.xxhash64(docs["text"]) == hit["text_key"])
    return docs.join(hit, same, "left_anti")


def corpus_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document of the corpus is found in the benchmark, and in which items."""
    found = find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
