"""Texts with very many matches take time in proportion; all addresses and credentials are made up."""

import re
import time

from pyspark.sql import functions as F

from caremart.llm.privacy import find_personal_data, sanitise
from caremart.llm.secrets import redact_secrets
from caremart.llm.spans import blanked, pattern_spans, replaced, running, span_list

DOCS = "doc_id bigint, text string"


def test_a_hundred_thousand_addresses_take_seconds(spark):
    log = " ".join(f"10.{k % 251}.{k // 251 % 251}.{k % 7} é" for k in range(100_000))
    docs = spark.createDataFrame([(1, log)], DOCS)
    find_personal_data(docs.limit(0)).count()
    start = time.monotonic()
    found = find_personal_data(docs).select(span_list(F.col("spans")).alias("spans")).first().spans
    clean = sanitise(docs).first().text
    assert time.monotonic() - start < 60
    assert found == ",".join(f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9.]+", log))
    assert clean == re.sub(r"[0-9.]+", "[ip]", log)


def test_running_totals(spark):
    for size in (0, 1, 255, 256, 257, 1000):
        numbers = [k * 7 % 11 for k in range(size)]
        rows = spark.createDataFrame([(numbers,)], "n array<bigint>")
        sums, tops = rows.select(running(F.col("n"), lambda a, b: a + b), running(F.col("n"), F.greatest)).first()
        assert sums == [sum(numbers[:k]) for k in range(size)] and tops == [max([0, *numbers[:k]]) for k in range(size)]


def test_overlapping_spans_merge(spark):
    texts = [None, "", "aab", "xaabaab" * 400, "😀aab" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    both = F.array_sort(F.concat(pattern_spans(F.col("text"), "aa", "one", 0), pattern_spans(F.col("text"), "ab", "two", 1)))
    for row in docs.select("text", replaced(F.col("text"), both).alias("new"), blanked(F.col("text"), both).alias("blank")).collect():
        assert row.new == (row.text and row.text.replace("aab", "[one]")) and row.blank == (row.text and row.text.replace("aab", "   "))


def test_rows_without_an_id_and_repeated_ones_are_cleaned_once(spark):
    rows = [(None, "write to ann@x.org"), (3, "call ann@x.org"), (3, "call ann@x.org")]
    texts = sorted(r.text for r in sanitise(spark.createDataFrame(rows, DOCS)).collect())
    assert texts == ["call [email]", "call [email]", "write to [email]"]
    named = spark.createDataFrame([(None, "password=abcdefg", "own", "k")], DOCS + ", secrets string, _kinds string")
    assert [tuple(r) for r in redact_secrets(named).collect()] == [(None, "[assign]", "own", "k")]
