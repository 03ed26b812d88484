"""From raw documents to training sequences: language, near copies, benchmark passages, secrets, packing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caremart.llm import languages, simhash
from caremart.llm.decontamination import remove_contaminated
from caremart.llm.packing import pack_documents
from caremart.llm.secrets import redact_secrets
from caremart.llm.store import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in which no language can be told: null texts and texts without a letter."""
    return languages.keep_known_languages(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies, and one of repeated rows."""
    return simhash.keep_one_copy(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that share a passage with a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps every document, with credentials replaced by their kind."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs what is left into sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


#: Each stage takes the session, the documents that the one before kept, and the folder of the tables.
STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret redaction", hide_secrets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the corpus under ``root``; each reads what the one before has written.

    Null ids, null and empty texts and repeated rows are treated as each stage's operator says; further columns of
    ``documents`` stay until the last stage, and an empty table gives no sequences.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
