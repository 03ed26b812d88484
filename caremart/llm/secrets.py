"""Credentials in documents: a trigram index picks the texts that each rule has to read."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.spans import no_spans, pattern_spans, replaced, span_list
from caremart.llm.store import sized, stored

#: Strings that a pattern's fixed part may stand for before it is left as it is.
EXPANSIONS = 32
#: Candidate documents whose ids are sent to every executor: a few dozen megabytes. More are joined by shuffle.
BROADCAST_CANDIDATES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern``, and how long ``group`` of a match must be."""

    kind: str
    pattern: str
    least: int
    group: int = 0


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # Starting at the first digit of a run, and only in runs that are long enough, spares a search from every digit.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 24),
]


def trigram_query(pattern: str) -> list[set[str]]:
    """What a text must contain for ``pattern`` to match: all trigrams of at least one of the sets, in lower case.

    Literals, alternatives and optional parts of the pattern are spelled out; anything else separates them. Of the
    parts so found the one with the most trigrams in its poorest alternative decides. No set means that the
    pattern requires no trigram.
    """
    parts, current = [], {""}

    def close() -> None:
        nonlocal current
        parts.append(current)
        current = {""}

    def spell(items) -> set[str] | None:
        """The strings that a part of the pattern stands for, if they are few."""
        found = {""}
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                more = {chr(value).lower()}
            elif name == "SUBPATTERN":
                more = spell(value[3])
            elif name == "BRANCH":
                each = [spell(branch) for branch in value[1]]
                more = None if None in each else set().union(*each)
            elif name == "MAX_REPEAT" and value[1] == 1:
                more = spell(value[2])
                more = more and more | {""} if value[0] == 0 else more
            else:
                more = None
            if more is None or len(found) * len(more) > EXPANSIONS:
                return None
            found = {a + b for a, b in product(found, more)}
        return found

    for item in re._parser.parse(pattern):
        more = spell([item])
        if more is None or len(current) * len(more) > EXPANSIONS:
            close()
        if more is not None:
            current = {a + b for a, b in product(current, more)}
    close()
    queries = [[{text[k:k + 3] for k in range(len(text) - 2)} for text in sorted(part)] for part in parts]
    best = max(queries, key=lambda query: min(map(len, query)))
    return best if all(best) else []


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of a few ``trigrams``: a row for each one and each document whose lower-case text has it."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame | None:
    """``doc_id`` and the ``kinds`` of secret that it may hold, for rules that require trigrams.

    Each alternative of a rule is an intersection of postings: the documents found under all of its trigrams.
    """
    queries = [(rule.kind, k, t, len(needed)) for rule in rules
               for k, needed in enumerate(trigram_query(rule.pattern)) for t in sorted(needed)]
    if not queries:
        return None
    names = ("kind", "branch", "trigram", "needed")
    terms = docs.sparkSession.createDataFrame(pa.table(dict(zip(names, zip(*queries)))))  # a list would start Python workers
    postings = trigram_postings(docs, sorted({t for _, _, t, _ in queries}))
    return (postings.join(F.broadcast(terms), "trigram").groupBy("doc_id", "kind", "branch", "needed")
            .agg(F.count_distinct("trigram").alias("met")).where("met = needed")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches that are long enough."""
    part = lambda value: F.regexp_extract(value, rule.pattern, rule.group) if rule.group else value
    return F.filter(pattern_spans(text, rule.pattern, rule.kind, rank),
                    lambda span: F.length(part(span["value"])) >= rule.least)


def _found(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Each ``row`` of ``docs`` with the ``spans`` of its secrets."""
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    found = candidates(docs.select("doc_id", "text").where("doc_id is not null"), rules)
    if found is None:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    else:
        rows = rows.join(sized(stored(found, "secret-candidates"), BROADCAST_CANDIDATES), "doc_id", "left")
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    parts = []
    for rank, rule in enumerate(rules):
        spans = _matches(F.col("row.text"), rule, rank)
        if rule in indexed:
            spans = F.when(F.array_contains("kinds", rule.kind) | F.col("doc_id").isNull(), spans)
        parts.append(F.coalesce(spans, no_spans()))
    return rows.select("row", F.array_sort(F.concat(*parts)).alias("spans"))


def find_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: spans of everything that looks like a credential, by start and then by rule.

    Rules whose pattern requires trigrams read only the documents that an index names; other rules read all. Matches
    are leftmost and don't overlap within a rule; one that is too short is dropped. Null and empty texts have no
    spans. Rows with a null ``doc_id`` can't be indexed and are read by every rule. Repeated rows and other
    columns are kept as they are; a column named ``secrets`` is replaced.
    """
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name != "secrets"]
    return _found(docs, RULES if rules is None else rules).select(*kept, F.col("spans").alias("secrets"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets, and ``n_chars`` counted anew.

    Every row is returned once, with all of its columns; null and empty texts stay as they are.
    """
    clean = _found(docs, RULES).select("row", "spans", replaced(F.col("row.text"), F.col("spans")).alias("clean"))
    new = {"text": F.col("clean")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.size("spans") > 0, F.length("clean")).otherwise(F.col("row.n_chars"))
    return clean.select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def corpus_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each kind every document of the corpus holds, and where."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    places = found.select("doc_id", *[count(rule.kind) for rule in RULES], span_list(F.col("secrets")).alias("spans"))
    return places.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")
