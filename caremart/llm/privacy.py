"""Personal data in documents, and the words that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.spans import blanked, no_spans, pattern_spans, replaced, span_list
from caremart.llm.store import sized, stored

KINDS = ("email", "ip", "card", "phone")
#: What each kind looks like. Repeats that nothing follows are possessive and runs are entered at their start, which
#: changes no match but keeps long runs from being searched again and again.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

#: Documents that a word must share with the same data, and the share of the data's information that it may carry.
LEAST_DOCUMENTS, DISCLOSURE = 3, 0.9
#: Rows of small tables that are sent to every executor; larger ones are joined by shuffle.
BROADCAST_ROWS = 500_000


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds: every second digit from the right is doubled."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 1, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
        return total + doubled

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def personal_data(text: Column) -> Column:
    """Spans of e-mail and network addresses, card and phone numbers, kind by kind. Null and empty texts have none."""
    found = []
    for rank, kind in enumerate(KINDS):
        sign = {"email": "@", "phone": "+"}.get(kind)
        spans = pattern_spans(text, PATTERNS[kind], kind, rank)
        spans = F.when(F.contains(text, F.lit(sign)), spans) if sign else spans
        found.append(F.coalesce(F.filter(spans, lambda s: _valid(kind, s["value"])), no_spans()))
    return F.concat(*found)


def _terms(words: Column) -> Column:
    """The distinct words, in lower case."""
    return F.array_distinct(F.transform(words, F.lower))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _telling(words: Column) -> Column:
    """Without words of up to three small letters, such as "at": short names have a capital or a script without any."""
    return F.filter(words, lambda word: (F.length(word) > 3) | F.regexp_like(word, F.lit(r"[^\p{Ll}]")))


def _entities(found: DataFrame) -> DataFrame:
    """``doc_id`` and ``entity``: the distinct values of each document's personal data."""
    return found.select("doc_id", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("entity"))


def disclosing_terms(read: DataFrame) -> DataFrame:
    """``entity`` and the ``terms`` that disclose it.

    ``read`` has ``doc_id``, ``spans`` and ``text`` of all documents; the values of the spans are the entities, and the
    text is without them. How much a word tells of an entity is their pointwise mutual information over whole
    documents, as a share of the information in the entity itself: 1 if the word never occurs without it.
    """
    found = read.where("size(spans) > 0 and doc_id is not null")
    seen = _entities(found)
    entities = stored(seen.groupBy("entity").agg(F.count_distinct("doc_id").alias("entity_docs"))
                      .where(F.col("entity_docs") >= LEAST_DOCUMENTS), "entities")
    total, most = read.count(), entities.agg(F.max("entity_docs")).first()[0] or 1
    whole = lambda entity_docs: F.ln(F.lit(total + 1) / entity_docs)
    # A word in so many documents that it can't reach the share, even if it stood in all of the entity's, is left out.
    reachable = lambda entity_docs: F.ln(F.lit(total) / F.col("term_docs")) >= DISCLOSURE * whole(entity_docs)
    spoken = (read.select(F.explode(_terms(_words(F.col("text")))).alias("term"))
              .groupBy("term").agg(F.count("*").alias("term_docs"))
              .where((F.col("term_docs") >= LEAST_DOCUMENTS) & reachable(F.lit(most))))
    spoken = sized(stored(spoken, "terms"), BROADCAST_ROWS)
    recurring = stored(seen.join(sized(entities, BROADCAST_ROWS), "entity"), "recurring-entities")
    said = (found.join(recurring.select("doc_id").distinct(), "doc_id", "left_semi")
            .select("doc_id", F.explode(_terms(_telling(_words(F.col("text"))))).alias("term")).join(spoken, "term"))
    together = (said.join(recurring, "doc_id").where(reachable(F.col("entity_docs")))
                .groupBy("entity", "entity_docs", "term", "term_docs").agg(F.count_distinct("doc_id").alias("both")))
    shared = F.ln(F.col("both") * total / (F.col("entity_docs") * F.col("term_docs")))
    return (together.where((F.col("both") >= LEAST_DOCUMENTS) & (shared >= DISCLOSURE * whole(F.col("entity_docs"))))
            .groupBy("entity").agg(F.collect_set("term").alias("terms")))


def _found(docs: DataFrame, row: Column) -> DataFrame:
    """``row`` of each document with the ``spans`` of its personal data and the terms that disclose it."""
    read = docs.select("doc_id", "text", row.alias("row")).withColumn("spans", personal_data(F.col("text")))
    read = stored(read.withColumn("text", blanked(F.col("text"), F.array_sort("spans"))), "personal-data")
    told = sized(stored(disclosing_terms(read), "disclosing-terms"), BROADCAST_ROWS)
    entities = _entities(read.where("size(spans) > 0 and doc_id is not null"))
    read = read.withColumn("text", F.when(F.size("spans") > 0, F.col("text")))
    terms = entities.join(told, "entity").groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"))
    terms = sized(stored(terms, "document-terms"), BROADCAST_ROWS)
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    more = pattern_spans(F.col("text"), pattern, "term", len(KINDS))
    return read.join(terms, "doc_id", "left").select(
        "row", F.concat("spans", F.coalesce(F.when(F.col("terms").isNotNull(), more), no_spans())).alias("spans"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document's ``doc_id`` and ``spans``: personal data kind by kind, then the ``term``s that disclose it.

    Terms are looked for in documents that hold the entity they disclose, so other documents are left alone. Null and
    empty texts have no spans. Repeated rows are returned each; rows with a null ``doc_id`` keep their personal
    data but get no terms; other columns are ignored.
    """
    return _found(docs, F.struct("doc_id")).select("row.doc_id", "spans")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing terms in ``text`` generalised to their kind in brackets.

    Every row is returned once, repeated rows and those with a null ``doc_id`` too; the latter lose their personal data
    but no terms, as nothing tells which documents they are. Other columns are kept.
    """
    text = replaced(F.col("row.text"), F.array_sort("spans"))
    return _found(docs, F.struct("*")).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def corpus_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data of each kind every document of the corpus holds, and where."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(of, KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
