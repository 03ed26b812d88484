"""Column expressions shared by the marts, reports and log analytics.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2024-06-30 12:00:00"

# Labels of the dashboard; they are part of the results.
ALL_METHODS = "全部"           # "all methods" label of the trend report
SYSTEM_USER = "系统"           # shown for rows written without a user
UNKNOWN_IP = "未知"            # shown for rows without an address
UNCATEGORISED = "未分类"       # disease category default
UNKNOWN_DISEASE = "未知疾病"   # disease name default


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_lit(as_of: str | _dt.datetime | None = None) -> Column:
    """The reference time of a report as a TIMESTAMP_NTZ literal."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 of a zone-less timestamp.

    Measured on the wall-clock values themselves, so a session time zone
    with daylight saving never adds or removes an hour.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col(c))


def interval(amount: int, unit: str) -> Column:
    return F.expr(f"INTERVAL {int(amount)} {unit}")


def valid_date(c: str | Column) -> Column:
    """The date in the first 10 characters when they read ``yyyy-MM-dd``, else NULL.

    Loaded dates also come as ``yyyy/MM/dd``, empty, or a leaked header row;
    those give NULL. A time after the date is ignored.
    """
    head = F.substring(col(c), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))


def half_up_ratio(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """``100 * num / den`` rounded half up to ``places`` decimals, for integer inputs.

    Done in integers, so half-way values round the same everywhere. NULL when
    ``den`` is 0 or NULL.
    """
    n = col(num).cast("long")
    d = col(den).cast("long")
    scale = 10 ** places
    q = F.floor((F.lit(2 * 100 * scale) * n + d) / (F.lit(2) * d))
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def half_up_change(new: str | Column, old: str | Column, places: int = 2) -> Column:
    """Percent change from ``old`` to ``new`` rounded half up by magnitude."""
    diff = (col(new) - col(old)).cast("long")
    d = col(old).cast("long")
    scale = 10 ** places
    mag = F.floor((F.lit(2 * 100 * scale) * F.abs(diff) + d) / (F.lit(2) * d))
    return F.when(d > 0, F.signum(diff) * mag / F.lit(float(scale)))


def wavg(x: str | Column, w: str | Column) -> Column:
    """Weighted mean as an aggregate; a NULL value counts as 0 and keeps its weight.

    0 when the weights sum to 0.
    """
    xv = F.coalesce(col(x).cast("double"), F.lit(0.0))
    wv = F.coalesce(col(w), F.lit(0)).cast("double")
    sw = F.sum(wv)
    return F.coalesce(F.try_divide(F.sum(xv * wv), sw), F.lit(0.0))


def mean_of(total: str | Column, count: str | Column) -> Column:
    """``total / count`` as DOUBLE, NULL when the count is 0."""
    return F.when(col(count) > 0, col(total).cast("double") / col(count).cast("double"))


def period_label(d: str | Column, period: str) -> Column:
    """Bucket label of a date: day, Monday week, month or quarter."""
    d = col(d)
    if period == "day":
        return F.date_format(d, "yyyy-MM-dd")
    if period == "week":
        return F.date_format(F.date_trunc("week", d).cast("date"), "yyyy-MM-dd")
    if period == "month":
        return F.date_format(d, "yyyy-MM")
    if period == "quarter":
        return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))
    raise ValueError(f"unknown period {period!r}; use day, week, month or quarter")


def is_login(action: str | Column = "action") -> Column:
    """Audit rows counted as logins: the lower-cased action contains ``login``."""
    return F.lower(col(action)).contains("login")


def blank_to(c: str | Column, default: str) -> Column:
    """``default`` for NULL or empty values, the value otherwise (no trimming)."""
    c = col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def not_blank(c: str | Column) -> Column:
    """True when the value is not NULL and not empty after trimming."""
    c = col(c)
    return c.isNotNull() & (F.trim(c) != "")


def relative_age(ts: str | Column, as_of: Column, legacy: bool = False) -> Column:
    """Age label: whole days ``N天前``, else hours ``N小时前``, else minutes ``N分钟前``.

    Minutes are at least 1. NULL times read ``最近``; the legacy style says
    ``刚刚`` under an hour.
    """
    secs = epoch_micros(as_of) - epoch_micros(ts)
    secs = F.floor(secs / F.lit(1_000_000))
    days = F.floor(secs / 86400)
    hours = F.floor(secs / 3600)
    minutes = F.greatest(F.lit(1), F.floor(secs / 60))
    under_hour = F.lit("刚刚") if legacy else F.concat(minutes.cast("string"), F.lit("分钟前"))
    return (
        F.when(col(ts).isNull(), F.lit("最近"))
        .when(days > 0, F.concat(days.cast("string"), F.lit("天前")))
        .when(hours > 0, F.concat(hours.cast("string"), F.lit("小时前")))
        .otherwise(under_hour)
    )


def mask(c: str | Column, visible: int = 3) -> Column:
    """Keep the first ``visible`` characters and star the rest; NULL becomes empty."""
    c = col(c)
    n = F.char_length(c)
    return (
        F.when(c.isNull(), F.lit(""))
        .when(n <= visible, F.repeat(F.lit("*"), n))
        .otherwise(F.concat(F.substring(c, 1, visible), F.repeat(F.lit("*"), n - visible)))
    )


def first_match(c: Column, pairs: list[tuple[str, str]], default: str) -> Column:
    """The label of the first substring found in ``c`` (case-sensitive)."""
    out = None
    for needle, label in pairs:
        cond = c.contains(needle)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def page(df: DataFrame, order: list[Column], page_no: int = 1, page_size: int = 10,
         position: str | None = None, total: str | None = "total") -> DataFrame:
    """One page of ``df`` in ``order`` with the row count of the whole input.

    The page is a top-k (offset and limit over the order), so only the page's
    rows reach one task; ``position`` numbers them from the offset. The total
    is a one-row aggregate joined to every row.
    """
    offset = (page_no - 1) * page_size
    rows = df.orderBy(*order)
    if offset:
        rows = rows.offset(offset)
    rows = rows.limit(page_size)
    if position:
        # The page holds at most page_size rows, so a single-partition window is fine.
        w = Window.orderBy(*order)
        rows = rows.withColumn(position, (F.row_number().over(w) + F.lit(offset)).cast("long"))
    if total:
        rows = rows.crossJoin(F.broadcast(df.agg(F.count(F.lit(1)).alias(total))))
    return rows


#: Ranges of keys, a power of two, into which rows with equal measures are dealt.
TIE_RANGES = 256


def _range_of(key: Column, bounds: Column) -> Column:
    """How many of the sorted ``bounds``, fewer than ``TIE_RANGES``, are at most ``key``; found by halving."""
    widths = F.array(*[F.lit(2 ** k) for k in reversed(range(TIE_RANGES.bit_length() - 1))])
    return F.aggregate(widths, F.lit(0), lambda low, width: F.when(F.get(bounds, low + width - 1) <= key, low + width)
                       .otherwise(low))


def rank_within(df: DataFrame, partition_cols: list[str], measure: str, ties: list[str],
                name: str = "ranking") -> DataFrame:
    """``row_number`` per ``partition_cols`` by falling ``measure``, then rising ``ties``, without one task per group.

    A row's rank is the number of rows of its group with a greater measure, those with the same measure in earlier ranges
    of ``ties``, and its place in its own range. The counts are exact; only the bounds of the ranges come from a sample, the
    keys with the smallest checksums. ``ties`` must tell rows with equal measures apart. NULL measures come last, NULL ties
    first.
    """
    value, key = [*partition_cols, measure], F.struct(*ties)
    bounds = (df.select(key.alias("_key"), F.xxhash64(*value, *ties).alias("_hash")).orderBy("_hash", "_key")
              .limit(TIE_RANGES - 1).agg(F.sort_array(F.collect_list("_key")).alias("_bounds")))
    dealt = df.crossJoin(F.broadcast(bounds)).withColumn("_range", _range_of(key, F.col("_bounds"))).drop("_bounds")
    counts = dealt.groupBy(*value, "_range").agg(F.count(F.lit(1)).alias("_rows"))

    def rows_before(window: Window) -> Column:
        return F.coalesce(F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    better = counts.groupBy(*value).agg(F.sum("_rows").alias("_rows")).select(
        *[F.col(c).alias(f"_b_{c}") for c in value],
        rows_before(Window.partitionBy(*partition_cols).orderBy(F.col(measure).desc_nulls_last())).alias("_better"))
    equal = counts.withColumn("_equal", rows_before(Window.partitionBy(*value).orderBy("_range")))
    before = equal.join(better, [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in value]).select(
        *[F.col(c).alias(f"_v_{c}") for c in [*value, "_range"]], (F.col("_better") + F.col("_equal")).alias("_before"))
    placed = dealt.withColumn("_place", F.row_number().over(Window.partitionBy(*value, "_range").orderBy(*ties)))
    out = placed.join(before, [F.col(c).eqNullSafe(F.col(f"_v_{c}")) for c in [*value, "_range"]])
    return out.select(*df.columns, (F.col("_before") + F.col("_place")).cast("long").alias(name))
