"""Places of pattern matches in texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Numbers that are added up at a time, and characters in a piece of text that is cut from.
BLOCK, CHUNK = 256, 1000
SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` reads it."""
    return F.get(F.transform(F.array(value), body), 0)


def running(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of some whole numbers what ``add`` makes of zero and all numbers before it.

    Blocks are added up first, so that no step copies more than a block's results: a million numbers take seconds.
    """

    def before(part: Column, start: Column) -> Column:
        begin = F.struct(start.alias("at"), F.array().cast("array<bigint>").alias("found"))
        step = lambda seen, number: F.struct(add(seen["at"], number).alias("at"),
                                             F.concat(seen["found"], F.array(seen["at"])).alias("found"))
        return F.aggregate(part, begin, step, lambda seen: seen["found"])

    zero = F.lit(0).cast("bigint")
    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))
    blocks = F.transform(starts, lambda at: F.slice(numbers, at, BLOCK))
    sums = lambda parts: F.transform(parts, lambda part: F.aggregate(part, zero, lambda a, b: add(a, b)))
    found = _bound(blocks, lambda parts: F.flatten(F.zip_with(parts, before(sums(parts), zero), before)))
    return F.when(F.size(numbers) > 0, found).otherwise(F.array().cast("array<bigint>"))


def spans_between(gaps: Column, values: Column, kind: str, rank: int) -> Column:
    """Spans of the ``values`` that stand between the ``gaps`` of a text, in code points; there is one gap more."""
    parts = F.filter(F.zip_with(gaps, values, lambda gap, value: F.struct(
        F.length(gap).cast("bigint").alias("gap"), value.alias("value"))), lambda part: part["value"].isNotNull())

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: part["gap"] + F.length(part["value"]))
        return F.zip_with(parts, _bound(lengths, lambda n: running(n, lambda a, b: a + b)), lambda part, before: F.struct(
            (before + part["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            (before + part["gap"] + F.length(part["value"])).alias("end"), part["value"].alias("value")))

    return _bound(parts, placed).cast(SPANS)


def pattern_spans(text: Column, pattern: str | Column, kind: str, rank: int) -> Column:
    """Spans of all matches of a pattern, leftmost first and without overlap. No match may be empty.

    ``text`` should be a column that is cheap to read, as it is searched twice: for the matches and for what lies
    between them.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    return F.when(F.regexp_like(text, pattern), spans_between(F.split(text, pattern, -1), values, kind, rank)
                  ).otherwise(no_spans())


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def rewritten(text: Column, spans: Column, new: Callable[[Column, Column], Column]) -> Column:
    """The text with each span, in the order of their starts, replaced by ``new`` of the span and the end of all before it.

    The text is taken apart into chunks of equal length first: cutting a piece out of one costs the same anywhere.
    """

    def cut(chunks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / CHUNK)
        near = F.array_join(F.slice(chunks, (first + 1).cast("int"), (F.floor(end / CHUNK) - first + 1).cast("int")), "")
        return F.substring(near, (start - first * CHUNK + 1).cast("int"), (end - start).cast("int"))

    def joined(chunks: Column, reach: Column) -> Column:
        parts = F.zip_with(spans, reach, lambda span, at: F.concat(cut(chunks, at, F.greatest(at, span["start"])), new(span, at)))
        last = F.greatest(F.element_at(reach, -1), F.element_at(spans, -1)["end"])
        return F.concat(F.array_join(parts, ""), cut(chunks, last, F.char_length(text).cast("bigint")))

    ends = F.transform(spans, lambda span: span["end"])
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    whole = _bound(chunks, lambda parts: _bound(_bound(ends, lambda e: running(e, F.greatest)), lambda reach: joined(parts, reach)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def replaced(text: Column, spans: Column) -> Column:
    """The text with each span, in the order of their starts, replaced by its kind in brackets; overlaps merge."""
    return rewritten(text, spans, lambda span, at: F.when(
        span["start"] >= at, F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise(""))


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all other characters keep their places."""
    return rewritten(text, spans, lambda span, at: F.repeat(
        F.lit(" "), F.greatest(F.lit(0), span["end"] - F.greatest(at, span["start"])).cast("int")))
