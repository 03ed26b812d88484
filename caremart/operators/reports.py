"""Dashboard reports over the marts: weighted roll-ups, trends, rankings and pages.

Every report takes mart DataFrames (all snapshots, as the builders in
``operators.marts`` return them) and returns a lazy DataFrame. Top-k cuts
are ``orderBy().limit()``, which Spark plans as a per-partition top-k
followed by a merge of k rows, so no task sorts a whole mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.exprs import (
    ALL_METHODS, UNCATEGORISED, UNKNOWN_DISEASE, blank_to, not_blank, page, period_label, rank_within, wavg,
)
from caremart.operators.prepare import clean_dates

# Long overview names map to wide columns by the first substring they contain:
# hospital, doctor, consultation, disease, city, department.
OVERVIEW_COLUMNS = [("医院", "hospitals"), ("医生", "doctors"), ("问诊", "consultations"),
                    ("疾病", "diseases"), ("城市", "cities"), ("科室", "departments")]


def latest_dt(df: DataFrame):
    """The greatest ``dt`` of ``df`` as a scalar subquery column."""
    return df.select(F.max("dt")).scalar()


def at_dt(df: DataFrame, dt: str | None = None) -> DataFrame:
    """Rows of partition ``dt``, or of the greatest ``dt`` when not given.

    The greatest ``dt`` is a scalar subquery, so a partitioned table is
    pruned to one partition at run time. A table without ``dt`` has a single state and is taken whole.
    """
    if "dt" not in df.columns:
        return df
    return df.where(F.col("dt") == (F.lit(dt) if dt is not None else latest_dt(df)))


def swap_measures(df: DataFrame, swap: bool = False) -> DataFrame:
    """Exchange ``doctor_count`` and ``consultation_count`` (repairs a mis-loaded mart)."""
    if not swap:
        return df
    return df.withColumns({"doctor_count": F.col("consultation_count"), "consultation_count": F.col("doctor_count")})


def clean_dimension(df: DataFrame, column: str, default: str | None = None) -> DataFrame:
    """Drop rows whose key is NULL or all spaces; with ``default``, relabel NULL and empty instead."""
    if default is None:
        return df.where(not_blank(column))
    return df.withColumn(column, blank_to(column, default))


# ------------------------------------------------------------ overview

def overview_indicators(overview: DataFrame) -> DataFrame:
    """The long overview of the newest snapshot as one wide row of counts."""
    rows = at_dt(overview)
    key = None
    for needle, name in OVERVIEW_COLUMNS:
        cond = F.col("indicator_name").contains(needle)
        key = F.when(cond, F.lit(name)) if key is None else key.when(cond, F.lit(name))
    rows = rows.withColumn("_k", key).where(F.col("_k").isNotNull())
    aggs = [F.coalesce(F.max_by(F.when(F.col("_k") == name, F.col("indicator_value")),
                                F.when(F.col("_k") == name, F.col("etl_time"))), F.lit(0)).cast("long").alias(name)
            for _, name in OVERVIEW_COLUMNS]
    wide = rows.agg(*aggs)
    dts = overview.agg(F.max("dt").alias("dt"))
    return wide.crossJoin(dts)


# ------------------------------------------------------------ department roll-ups

def department_service(mart: DataFrame, dt: str | None = None, department: str | None = None,
                       limit: int = 20, swap: bool = False) -> DataFrame:
    rows = clean_dimension(swap_measures(at_dt(mart, dt), swap), "department")
    if department is not None:
        rows = rows.where(F.col("department") == F.lit(department.strip()))
    w = "consultation_count"
    out = rows.groupBy("department").agg(
        F.coalesce(F.sum("doctor_count"), F.lit(0)).cast("long").alias("doctor_count"),
        F.coalesce(F.sum("hospital_count"), F.lit(0)).cast("long").alias("hospital_count"),
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias(w),
        wavg("avg_consultation_price", w).alias("avg_consultation_price"),
        wavg("avg_recommendation_star", w).alias("avg_recommendation_star"),
        wavg("online_ratio", w).alias("online_ratio"),
        F.max("top_hospital").alias("top_hospital"),
    )
    return out.orderBy(F.col(w).desc(), F.col("department").asc()).limit(limit)


def department_satisfaction(mart: DataFrame, dt: str | None = None, limit: int = 20,
                            swap: bool = False) -> DataFrame:
    rows = clean_dimension(swap_measures(at_dt(mart, dt), swap), "department")
    w = F.coalesce(F.col("consultation_count"), F.lit(0))
    out = rows.groupBy("department").agg(
        wavg("avg_recommendation_star", "consultation_count").alias("avg_recommendation_star"),
        F.sum(w).cast("long").alias("consultation_count"),
        F.max("top_hospital").alias("top_hospital"),
    )
    # A department whose weights sum to 0 has no weighted star: it sorts last and shows 0.
    # Stars equal to 9 places are ties, so summation order cannot reorder equal means.
    sort_star = F.when(F.col("consultation_count") > 0, F.round("avg_recommendation_star", 9))
    return (out.orderBy(sort_star.desc_nulls_last(), F.col("consultation_count").desc(),
                        F.col("department").asc())
            .limit(limit)
            .select("department", "avg_recommendation_star", "consultation_count", "top_hospital"))


def department_distribution(mart: DataFrame, limit: int = 10, swap: bool = False) -> DataFrame:
    rows = clean_dimension(swap_measures(at_dt(mart), swap), "department")
    out = rows.groupBy(F.col("department").alias("name")).agg(
        F.coalesce(F.sum(F.coalesce("consultation_count", F.lit(0))), F.lit(0)).cast("long").alias("value"))
    return out.orderBy(F.col("value").desc(), F.col("name").asc()).limit(limit)


def region_resources(mart: DataFrame, dt: str | None = None, city: str | None = None,
                     limit: int = 50) -> DataFrame:
    rows = clean_dimension(at_dt(mart, dt), "city")
    if city is not None:
        rows = rows.where(F.col("city") == F.lit(city))
    out = rows.groupBy("city").agg(
        F.coalesce(F.sum("hospital_count"), F.lit(0)).cast("long").alias("hospital_count"),
        F.coalesce(F.sum("doctor_count"), F.lit(0)).cast("long").alias("doctor_count"))
    return out.orderBy(F.col("hospital_count").desc(), F.col("city").asc()).limit(limit)


def minmax_normalize(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Scale each column to 0-100 by its min and max over ``df``; a constant column scores 100."""
    bounds = df.agg(*[F.min(c).alias(f"_min_{c}") for c in columns],
                    *[F.max(c).alias(f"_max_{c}") for c in columns])
    # One row of bounds, joined to every row.
    out = df.crossJoin(F.broadcast(bounds))
    scores = []
    for c in columns:
        lo, hi, x = F.col(f"_min_{c}"), F.col(f"_max_{c}"), F.col(c).cast("double")
        scores.append(
            F.when(x.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(100.0))
            .otherwise((x - lo) / (hi - lo) * F.lit(100.0)).alias(f"{c}_score"))
    return out.select(key, *scores)


def department_scores(mart: DataFrame) -> DataFrame:
    return minmax_normalize(at_dt(mart), ["consultation_count", "avg_recommendation_star"], "department")


# ------------------------------------------------------------ trends

def _trend_measures(w: str = "consultation_count") -> list:
    return [
        F.lit(ALL_METHODS).alias("consultation_method"),
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias(w),
        wavg("avg_interactions", w).alias("avg_interactions"),
        wavg("male_ratio", w).alias("male_ratio"),
        wavg("female_ratio", w).alias("female_ratio"),
    ]


def consultation_trend(mart: DataFrame, start: str | None = None, end: str | None = None,
                       period: str = "day", limit: int | None = 180) -> DataFrame:
    """Volume and weighted means per day, Monday week, month or quarter over all partitions.

    ``start`` and ``end`` are inclusive and cut days before periods are formed; text after their date is ignored, and
    a bound that doesn't begin with a ``yyyy-MM-dd`` date gives no rows. ``limit`` keeps the latest periods.
    """
    label = period_label("consultation_date", period)
    rows = clean_dates(mart.where(F.col("consultation_count") > 0), "consultation_date", start, end)
    out = rows.groupBy(label.alias("period")).agg(*_trend_measures())
    if limit is not None:
        out = out.orderBy(F.col("period").desc()).limit(limit)
    return out.orderBy("period")


def daily_trend_chart(mart: DataFrame, limit: int = 20) -> DataFrame:
    out = consultation_trend(mart, period="day", limit=limit)
    return out.withColumnRenamed("period", "consultation_date")


def recent_volume(mart: DataFrame, limit: int = 30, ascending: bool = False) -> DataFrame:
    """Summed count for each of the latest ``limit`` dates; zero days are kept."""
    out = mart.groupBy("consultation_date").agg(
        F.coalesce(F.sum(F.coalesce("consultation_count", F.lit(0))), F.lit(0)).cast("long").alias("value"))
    latest = out.orderBy(F.col("consultation_date").desc_nulls_last()).limit(limit)
    return latest.orderBy(F.col("consultation_date").asc() if ascending else F.col("consultation_date").desc())


def realtime_volume(mart: DataFrame) -> DataFrame:
    return recent_volume(mart, limit=24, ascending=True)


def disease_breakdown(mart: DataFrame, dt: str | None = None, limit: int = 20) -> DataFrame:
    rows = at_dt(mart, dt)
    out = rows.groupBy(blank_to("disease_category", UNCATEGORISED).alias("category"),
                       blank_to("disease_name", UNKNOWN_DISEASE).alias("name")).agg(
        F.coalesce(F.sum(F.coalesce("consultation_count", F.lit(0))), F.lit(0)).cast("long")
        .alias("consultation_count"),
        F.max("dt").alias("dt"))
    return out.orderBy(F.col("consultation_count").desc(), F.col("category").asc(), F.col("name").asc()).limit(limit)


# ------------------------------------------------------------ ranking pages

def of_snapshot(mart: DataFrame, dt: str | None) -> DataFrame:
    """The rows of one snapshot, or of all snapshots when no ``dt`` is given."""
    return mart if dt is None else at_dt(mart, dt)


def hospital_ranking_page(mart: DataFrame, page_no: int = 1, page_size: int = 10, dt: str | None = None) -> DataFrame:
    """Hospitals by consultations, of all snapshots or of ``dt``; a missing stored rank is replaced by the position."""
    order = [F.col("consultation_count").desc_nulls_last(), F.col("dt").desc(), F.col("hospital_id").asc()]
    rows = page(of_snapshot(mart, dt), order, page_no, page_size, position="_pos")
    rank = F.when(F.col("ranking").isNull() | (F.col("ranking") == 0), F.col("_pos")).otherwise(F.col("ranking"))
    return rows.select(
        "hospital_id", "hospital_name", "hospital_level", "city", "doctor_count", "consultation_count",
        "avg_consultation_price", "avg_recommendation_star", rank.cast("long").alias("rank"), "dt", "total")


def doctor_order(rank_type: str = "consultation") -> list[Column]:
    """The order of the doctor ranking, by consultations or by satisfaction."""
    measure = "recommendation_star" if rank_type == "satisfaction" else "consultation_count"
    return [F.col(measure).desc_nulls_last(), F.col("dt").desc(), F.col("doctor_id").asc()]


def doctor_ranking_page(mart: DataFrame, rank_type: str = "consultation", page_no: int = 1,
                        page_size: int = 10, dt: str | None = None) -> DataFrame:
    """Doctors by consultations or by satisfaction, of all snapshots or of ``dt``."""
    return ranked_doctors(page(of_snapshot(mart, dt), doctor_order(rank_type), page_no, page_size, position="rank"), rank_type)


def ranked_doctors(rows: DataFrame, rank_type: str = "consultation") -> DataFrame:
    """The columns that the doctor ranking shows."""
    return rows.select(
        "doctor_id", "doctor_name", "doctor_title", "department", "hospital_name", "city", "consultation_count",
        "consultation_price", "recommendation_star", "doctor_response_rate", "avg_interactions", "rank",
        F.lit(rank_type).alias("rank_type"), "dt", "total")


def doctors_by_title(mart: DataFrame, title: str, page_no: int = 1, page_size: int = 10) -> DataFrame:
    rows = mart.where(F.col("doctor_title") == F.lit(title))
    order = [F.col("consultation_count").desc_nulls_last(), F.col("dt").desc(), F.col("doctor_id").asc()]
    out = page(rows, order, page_no, page_size)
    return out.select("doctor_id", "doctor_name", "doctor_title", "department", "hospital_name",
                      "consultation_count", "recommendation_star", "dt", "total")


def disease_ranking(mart: DataFrame, category: str | None = None, limit: int = 50, dt: str | None = None) -> DataFrame:
    """The first diseases by stored rank, of all snapshots or of ``dt``, within one category if given."""
    mart = of_snapshot(mart, dt)
    rows = mart if category is None else mart.where(F.col("disease_category") == F.lit(category))
    order = [F.col("ranking").asc_nulls_first(), F.col("dt").desc(), F.col("disease_name").asc_nulls_first(),
             F.col("disease_category").asc_nulls_first()]
    return rows.orderBy(*order).limit(limit)


def analysis_page(mart: DataFrame, measure: str, key: str, page_no: int = 1, page_size: int = 10,
                  position: str | None = None) -> DataFrame:
    """Rows by ``measure`` descending (NULL last), newest ``dt`` first, then ``key``; paged with the total."""
    order = [F.col(measure).desc_nulls_last(), F.col("dt").desc(), F.col(key).asc_nulls_first()]
    cols = list(mart.columns)
    out = page(mart, order, page_no, page_size, position=position)
    extra = [position] if position else []
    before_dt = [c for c in cols if c != "dt"]
    return out.select(*before_dt, *extra, "dt", "total")


def hospital_level_page(mart: DataFrame) -> DataFrame:
    return analysis_page(mart, "hospital_count", "hospital_level")


def price_range_page(mart: DataFrame) -> DataFrame:
    return analysis_page(mart, "doctor_count", "price_range")


def satisfaction_page(mart: DataFrame) -> DataFrame:
    return analysis_page(mart, "doctor_count", "satisfaction_level")


def doctor_title_page(mart: DataFrame) -> DataFrame:
    return analysis_page(mart, "doctor_count", "doctor_title")


def city_comparison_page(mart: DataFrame, page_no: int = 1, page_size: int = 50) -> DataFrame:
    return analysis_page(mart, "doctor_count", "city", page_no, page_size, position="rank")


def city_detail(mart: DataFrame, city) -> DataFrame:
    """The newest row of one city (a value or a scalar column), or no row."""
    value = F.lit(city) if isinstance(city, str) else city
    return mart.where(F.col("city") == value).orderBy(F.col("dt").desc()).limit(1)


# page -> (mart, name column, value column, columns that identify a row of the mart)
RANKING_PAGES = {
    "hospital": ("ads_hospital_ranking", "hospital_name", "consultation_count", ["hospital_id"]),
    "doctor": ("ads_doctor_ranking", "doctor_name", "consultation_count", ["doctor_id"]),
    "doctor_star": ("ads_doctor_ranking", "doctor_name", "recommendation_star", ["doctor_id"]),
    "disease": ("ads_disease_analysis", "disease_name", "consultation_count", ["disease_name", "disease_category"]),
    "level": ("ads_hospital_level_analysis", "hospital_level", "hospital_count", ["hospital_level"]),
    "title": ("ads_doctor_title_analysis", "doctor_title", "doctor_count", ["doctor_title"]),
    "price": ("ads_price_range_analysis", "price_range", "doctor_count", ["price_range"]),
    "satisfaction": ("ads_satisfaction_analysis", "satisfaction_level", "doctor_count", ["satisfaction_level"]),
    "city": ("ads_city_medical_comparison", "city", "doctor_count", ["city"]),
}


def snapshot_rankings(marts: dict[str, DataFrame], dt: str) -> DataFrame:
    """Every ranking and analysis page in full for the snapshot ``dt``, numbered by falling value."""
    rows = None
    for page_name, (table, name, value, keys) in RANKING_PAGES.items():
        part = marts[table].where(F.col("dt") == dt).select(
            F.lit(page_name).alias("page"), F.col(name).alias("name"), F.col(value).cast("double").alias("value"), "dt",
            F.col(keys[0]).alias("_first"), F.col(keys[-1]).alias("_second"))
        rows = part if rows is None else rows.unionByName(part)
    return rank_within(rows, ["page"], "value", ["_first", "_second"], "position").select("page", "position", "name", "value", "dt")


# ------------------------------------------------------------ charts

# chart -> (mart, name column, value column, top n or None for all rows)
CHART_SPECS = {
    "department": ("ads_department_service_analysis", "department", "doctor_count", 15),
    "hospital": ("ads_hospital_ranking", "hospital_name", "doctor_count", 15),
    "region": ("ads_city_medical_comparison", "city", "doctor_count", 15),
    "disease": ("ads_disease_analysis", "disease_name", "consultation_count", 15),
    "level": ("ads_hospital_level_analysis", "hospital_level", "hospital_count", None),
    "doctor_title": ("ads_doctor_title_analysis", "doctor_title", "doctor_count", None),
    "home_department": ("ads_department_service_analysis", "department", "consultation_count", 10),
    "home_disease": ("ads_disease_analysis", "disease_name", "consultation_count", 10),
}


def chart_series(marts: dict[str, DataFrame], chart: str, dt: str | None = None) -> DataFrame:
    """Name/value pairs of one dashboard chart from the newest partition, largest first.

    ``trend`` is the daily volume; an unknown chart gives no rows.
    """
    spark = next(iter(marts.values())).sparkSession
    schema = "chart string, name string, value bigint, position int"
    if chart == "trend":
        v = recent_volume(marts["ads_consultation_trend"])
        return v.select(F.lit(chart).alias("chart"), F.date_format("consultation_date", "yyyy-MM-dd").alias("name"),
                        "value", F.row_number().over(Window.orderBy(F.col("consultation_date").desc()))
                        .cast("int").alias("position"))
    if chart not in CHART_SPECS:
        return spark.createDataFrame([], schema)
    table, name, value, top = CHART_SPECS[chart]
    rows = at_dt(marts[table], dt).select(F.col(name).alias("name"),
                                         F.coalesce(F.col(value), F.lit(0)).cast("long").alias("value"))
    rows = rows.orderBy(F.col("value").desc(), F.col("name").asc_nulls_last())
    if top is not None:
        rows = rows.limit(top)
    w = Window.orderBy(F.col("value").desc(), F.col("name").asc_nulls_last())
    # Charts hold at most a few hundred rows (levels, titles, or a top-n).
    return rows.select(F.lit(chart).alias("chart"), "name", "value",
                       F.row_number().over(w).cast("int").alias("position"))


def all_chart_series(marts: dict[str, DataFrame], dt: str | None = None) -> DataFrame:
    out = None
    for chart in [*CHART_SPECS, "trend"]:
        part = chart_series(marts, chart, dt)
        out = part if out is None else out.unionByName(part)
    return out


DASHBOARD_CHARTS = ("department", "hospital", "region", "disease", "level", "doctor_title", "trend")


def dashboard_chart(marts: dict[str, DataFrame], chart: str) -> DataFrame:
    """One chart over all snapshots, each row of its mart an entry with its own ``dt``; no rows for an unknown name."""
    if chart == "trend":
        order = [F.col("_day").desc_nulls_last()]
        rows = recent_volume(marts["ads_consultation_trend"]).select(
            F.date_format("consultation_date", "yyyy-MM-dd").alias("name"), "value",
            F.lit(None).cast("string").alias("dt"), F.col("consultation_date").alias("_day"))
    elif chart in DASHBOARD_CHARTS:
        table, name, value, top = CHART_SPECS[chart]
        order = [F.col("value").desc_nulls_last(), F.col("name").asc_nulls_first(), F.col("dt").desc()]
        rows = marts[table].select(F.col(name).alias("name"), F.col(value).cast("long").alias("value"), "dt")
        rows = rows.orderBy(*order).limit(top) if top is not None else rows
    else:
        spark = next(iter(marts.values())).sparkSession
        return spark.createDataFrame([], "chart string, position int, name string, value bigint, dt string")
    # Either cut above, or one row per level or title and snapshot.
    return rows.select(F.lit(chart).alias("chart"), F.row_number().over(Window.orderBy(*order)).alias("position"),
                       "name", "value", "dt")


# chart -> (mart, order column or None for unordered)
TABLE_SPECS = {
    "doctor_ranking": ("ads_doctor_ranking", "recommendation_star"),
    "hospital_ranking": ("ads_hospital_ranking", "avg_recommendation_star"),
    "disease": ("ads_disease_analysis", None),
    "hospital_level": ("ads_hospital_level_analysis", None),
    "region_distribution": ("ads_region_medical_resource", None),
}


def chart_table(marts: dict[str, DataFrame], chart: str, limit: int = 20) -> DataFrame:
    """Whole mart rows behind a chart, in the chart's order, at most ``limit``.

    ``trend`` is the daily trend chart and ``satisfaction`` the disease
    breakdown, as on the dashboard.
    """
    if chart == "trend":
        return daily_trend_chart(marts["ads_consultation_trend"], limit)
    if chart == "satisfaction":
        return disease_breakdown(marts["ads_disease_analysis"], limit=limit)
    if chart not in TABLE_SPECS:
        raise ValueError(f"there is no chart {chart}")
    table, order = TABLE_SPECS[chart]
    rows = marts[table]
    if order is not None:
        keys = [c for c in rows.columns if c.endswith("_id")][:1] or [rows.columns[0]]
        rows = rows.orderBy(F.col(order).desc_nulls_last(), F.col("dt").desc(), *[F.col(k).asc() for k in keys])
    return rows.limit(limit)
