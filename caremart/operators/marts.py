"""Summary tables and the twelve dashboard marts, per snapshot ``dt``.

A snapshot D is one ``dt`` of ``doctors``. Its facts are the consultations
loaded on or before D (one per ``consultation_id``) of doctors present in
snapshot D. All snapshots are built together:

1. The consultations are taken once each (copies share ``consultation_id``, load
   day and every other value). ``sources.facts`` keeps them by load day, so that
   a run removes duplicates only from days that are new.
2. Each row is tagged with the first snapshot that includes it, and the rows are
   aggregated straight to the levels that the marts need: by doctor and disease,
   and by day and method. For the second, doctors who are in the same snapshots
   count as one, so its size doesn't depend on the number of doctors.
3. Only these aggregates are repeated for each snapshot that counts them.

The six summaries (doctor, hospital, date and method, disease, city,
department) feed every mart, and ``plans.etl`` writes them once per run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caremart.functions.exprs import (
    as_of_lit, half_up_ratio, mean_of, rank_within, valid_date,
)
from caremart.session import run_dir
from caremart.sources.warehouse import BaseTables

# Hospital tiers by level name: tier 3, tier 2, tier 1.
LEVEL_TIERS = {
    "三级甲等": 3, "三级乙等": 3, "三级丙等": 3,
    "二级甲等": 2, "二级乙等": 2, "二级丙等": 2,
    "一级医院": 1,
}
# Consultation price bands, left-closed: (lower edge, label), ascending.
PRICE_BANDS = [(None, "0-50元"), (50, "50-100元"), (100, "100-200元"), (200, "200-300元"),
               (300, "300-500元"), (500, "500元以上")]
# Recommendation star bands, best first: (lower edge, label).
STAR_BANDS = [(4.5, "非常满意"), (4.0, "满意"), (3.0, "一般"), (2.0, "不满意"), (None, "非常不满意")]
# Overview indicator names: hospitals, doctors, disease kinds, cities, departments, consultations.
OVERVIEW_NAMES = ["医院总数", "医生总数", "疾病种类", "城市数量", "科室数量", "问诊总量"]
MALE = ["男", "M"]
FEMALE = ["女", "F"]

MART_TABLES = {
    "ads_overview": "overview_kpis",
    "ads_hospital_ranking": "hospital_ranking",
    "ads_doctor_ranking": "doctor_ranking",
    "ads_disease_analysis": "disease_analysis",
    "ads_region_medical_resource": "region_resource",
    "ads_department_service_analysis": "department_service",
    "ads_consultation_trend": "consultation_trend",
    "ads_doctor_title_analysis": "doctor_title",
    "ads_hospital_level_analysis": "hospital_level",
    "ads_price_range_analysis": "price_range",
    "ads_satisfaction_analysis": "satisfaction",
    "ads_city_medical_comparison": "city_comparison",
}

MART_SCHEMAS = {
    "ads_overview": "indicator_name string, indicator_value bigint, etl_time timestamp_ntz, dt string",
    "ads_hospital_ranking": (
        "hospital_id string, hospital_name string, hospital_level string, city string, doctor_count bigint, "
        "consultation_count bigint, avg_consultation_price double, avg_recommendation_star double, "
        "ranking bigint, dt string"),
    "ads_doctor_ranking": (
        "doctor_id string, doctor_name string, doctor_title string, department string, hospital_name string, "
        "city string, consultation_count bigint, consultation_price double, recommendation_star double, "
        "doctor_response_rate double, avg_interactions double, dt string"),
    "ads_disease_analysis": (
        "disease_name string, disease_category string, department string, consultation_count bigint, "
        "consultation_ratio double, doctor_count bigint, hospital_count bigint, ranking bigint, dt string"),
    "ads_region_medical_resource": "province string, city string, hospital_count bigint, doctor_count bigint, dt string",
    "ads_department_service_analysis": (
        "department string, doctor_count bigint, hospital_count bigint, consultation_count bigint, "
        "avg_consultation_price double, avg_recommendation_star double, online_ratio double, "
        "top_hospital string, dt string"),
    "ads_consultation_trend": (
        "consultation_date date, consultation_method string, consultation_count bigint, "
        "avg_interactions double, male_ratio double, female_ratio double, dt string"),
    "ads_doctor_title_analysis": (
        "doctor_title string, doctor_count bigint, doctor_ratio double, consultation_count bigint, "
        "avg_consultation_price double, avg_recommendation_star double, avg_response_rate double, dt string"),
    "ads_hospital_level_analysis": (
        "hospital_level string, hospital_count bigint, hospital_ratio double, doctor_count bigint, "
        "consultation_count bigint, avg_doctor_per_hospital double, avg_consultation_price double, "
        "avg_recommendation_star double, dt string"),
    "ads_price_range_analysis": (
        "price_range string, doctor_count bigint, doctor_ratio double, consultation_count bigint, "
        "avg_recommendation_star double, avg_response_rate double, dt string"),
    "ads_satisfaction_analysis": (
        "satisfaction_level string, doctor_count bigint, doctor_ratio double, consultation_count bigint, "
        "avg_consultation_price double, dt string"),
    "ads_city_medical_comparison": (
        "city string, hospital_count bigint, doctor_count bigint, consultation_count bigint, "
        "avg_hospital_level double, avg_consultation_price double, avg_recommendation_star double, "
        "top_hospital string, dt string"),
}


#: Consultations that one task holds in memory while it looks for copies.
FACTS_PER_TASK = 500_000

#: Marts that need no consultations.
UNCOUNTED = {"ads_region_medical_resource"}


def mart_schema(table: str) -> T.StructType:
    return T._parse_datatype_string(MART_SCHEMAS[table])


def snapshot_dates(doctors: DataFrame, dt: str | None = None) -> list[str]:
    """The snapshots to build: ``dt`` if given, else every ``dt`` of ``doctors``.

    The distinct partition values are a catalog-sized listing, gathered on
    the driver.
    """
    if dt is not None:
        return [dt]
    return sorted(r.dt for r in doctors.select("dt").where(F.col("dt").isNotNull()).distinct().collect())


def _dts_frame(spark: SparkSession, dts: list[str]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dts], "dt string")


@dataclass(frozen=True)
class Snapshots:
    """Inputs of the marts for a set of snapshots, all keyed by ``dt`` = D.

    ``by_disease`` has the facts by doctor and disease, ``by_day`` by day and method.
    """

    dts: tuple[str, ...]
    doctors: DataFrame
    hospitals: DataFrame
    by_disease: DataFrame | None = None
    by_day: DataFrame | None = None


def snapshot_calendar(spark: SparkSession, dts: list[str]) -> DataFrame | None:
    """(dt, tag) for every day after the first snapshot up to the last: the first snapshot on or after it.

    One row per calendar day between the snapshots, so its size is bounded
    by the calendar, not by the data. None when the snapshots are not
    ``yyyyMMdd`` dates.
    """
    import datetime as _dt
    ds = sorted(dts)
    try:
        dates = [_dt.datetime.strptime(d, "%Y%m%d").date() for d in ds]
    except ValueError:
        return None
    rows, i, day = [], 0, dates[0] + _dt.timedelta(days=1)
    while day <= dates[-1]:
        while dates[i] < day:
            i += 1
        rows.append((day.strftime("%Y%m%d"), ds[i]))
        day += _dt.timedelta(days=1)
    return spark.createDataFrame(rows, "cal_dt string, cal_tag string")


def fact_tasks(consultations: DataFrame) -> int:
    """Over how many tasks ``loaded_facts`` deals these rows, so that each task's memory is the same for any table."""
    return max(1, -(-consultations.count() // FACTS_PER_TASK))


def loaded_facts(consultations: DataFrame, tasks: int | None = None) -> DataFrame:
    """The consultations of known doctors, once each, with what the marts count.

    Rows sharing a ``consultation_id`` are whole copies, so a distinct over the
    projected columns keeps one of each; its key spreads a busy doctor over all
    tasks. Few rows are copies, so with ``tasks`` the rows are dealt first: a task
    that reads a large part of a file then needn't remember all of its rows.
    """
    gender = F.upper(F.trim(F.col("patient_gender")))
    rows = (
        consultations.where(F.col("doctor_id").isNotNull())
        .select("consultation_id", "dt", "doctor_id", valid_date("consultation_date").alias("day"), "consultation_method",
                "disease_name", "disease_category", F.col("interactions").cast("long").alias("interactions"),
                F.when(gender.isin(MALE), "m").when(gender.isin(FEMALE), "f").alias("gender"))
    )
    if tasks:
        rows = rows.repartition(tasks, *rows.columns)
    return rows.distinct().drop("consultation_id")


def tagged_facts(facts: DataFrame, dts: list[str]) -> DataFrame:
    """``facts`` with ``tag``, the smallest snapshot D with ``dt <= D``; rows loaded after the last one are left out.

    Rows up to the first snapshot take it directly; later ones look their day up in a broadcast calendar, and only a
    ``dt`` that is not a calendar day falls back to scanning the snapshot list.
    """
    ds = sorted(dts)
    facts = facts.where(F.col("dt") <= F.lit(ds[-1]))
    first = F.when(F.col("dt") <= F.lit(ds[0]), F.lit(ds[0]))
    if len(ds) == 1:
        return facts.withColumn("tag", first)
    scan = F.try_element_at(F.filter(F.array(*[F.lit(d) for d in ds]), lambda d: d >= F.col("dt")), F.lit(1))
    calendar = snapshot_calendar(facts.sparkSession, ds)
    if calendar is None:
        return facts.withColumn("tag", scan)
    return (facts.join(F.broadcast(calendar), facts["dt"] == calendar["cal_dt"], "left")
            .withColumn("tag", F.coalesce(first, F.col("cal_tag"), scan)).drop("cal_dt", "cal_tag"))


def _merged(facts: DataFrame, members: DataFrame, member: str, keys: list[str], measures: list) -> DataFrame:
    """``measures`` of tagged ``facts`` by ``keys`` for each snapshot that counts them.

    ``members`` says in which snapshots ``dt`` each value of the column ``member`` is. Facts are summed by tag first, so
    only sums are repeated for the snapshots.
    """
    inner = list(dict.fromkeys([member, *keys]))
    summed = facts.groupBy("tag", *inner).agg(*measures)
    names = [c for c in summed.columns if c not in ("tag", *inner)]
    counted = summed.join(members, member).where(F.col("tag") <= F.col("dt"))
    return counted.groupBy("dt", *keys).agg(*[F.sum(c).cast("long").alias(c) for c in names])


def _kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once to ``path`` and read back, so that whatever reads it repeatedly doesn't repeat its work."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare(base: BaseTables, dts: list[str], facts: DataFrame | None = None, folder: str | None = None,
            counted: bool = True) -> Snapshots:
    """Snapshot doctors, snapshot hospitals and their facts for ``dts``.

    ``facts`` are the consultations once each; by default they are taken from ``base``. What several marts share is written
    once to ``folder`` (default: one of this run) and read back, so a lost executor only costs a re-read of files.
    With ``counted`` false the consultations are not read and every count is zero.
    """
    dts = sorted(set(dts))
    spark = base.doctors.sparkSession
    doctors = base.doctors.where(F.col("dt").isin(dts)).dropDuplicates(["dt", "doctor_id"])
    hospitals = base.hospitals.where(F.col("dt").isin(dts))
    if not counted:
        return Snapshots(tuple(dts), doctors, hospitals)
    folder = folder or run_dir(spark)

    def kept(df: DataFrame, name: str) -> DataFrame:
        return _kept(df, f"{folder}/{name}")

    if facts is None:
        loaded = base.consultations.where(F.col("dt") <= F.lit(dts[-1]))
        facts = kept(loaded_facts(loaded, fact_tasks(loaded)), "facts")
    facts = tagged_facts(facts, dts)
    own = [F.count(F.lit(1)).alias("n"), F.sum("interactions").alias("inter_sum"), F.count("interactions").alias("inter_n")]
    genders = [F.count_if(F.col("gender") == g).alias(name) for g, name in (("m", "male_n"), ("f", "female_n"))]
    # Written first, so that Spark knows their size and broadcasts them only if they are small.
    members = kept(doctors.select("doctor_id", "dt"), "members")
    together = members.groupBy("doctor_id").agg(F.array_sort(F.collect_set("dt")).alias("dts"))
    crews = together.groupBy("dts").agg(F.min("doctor_id").alias("crew"))
    crew_of = kept(together.join(crews, "dts").select("doctor_id", "crew"), "crew_of")
    return Snapshots(
        tuple(dts), doctors, hospitals,
        kept(_merged(facts, members, "doctor_id", ["doctor_id", "disease_name", "disease_category"], own), "by_disease"),
        _merged(facts.where("day is not null").join(crew_of, "doctor_id"), crews.select("crew", F.explode("dts").alias("dt")),
                "crew", ["day", "consultation_method"], own + genders))


# ---------------------------------------------------------------- summaries

def doctor_summary(s: Snapshots) -> DataFrame:
    """Per snapshot doctor: attributes, hospital attributes and fact measures."""
    doctors = s.doctors
    if s.by_disease is None:
        doctors = doctors.select("*", *[F.lit(None).cast("long").alias(c) for c in ("consultation_count", "inter_sum", "inter_n")])
    else:
        doctors = doctors.join(s.by_disease.groupBy("dt", "doctor_id").agg(
            F.sum("n").alias("consultation_count"),
            F.sum("inter_sum").alias("inter_sum"),
            F.sum("inter_n").alias("inter_n"),
        ), ["dt", "doctor_id"], "left")
    hosp = s.hospitals.select(
        "dt", "hospital_id", "hospital_name", "hospital_level", "city", "province",
        F.lit(True).alias("hospital_known"))
    return (
        doctors.join(hosp, ["dt", "hospital_id"], "left")
        .select(
            "dt", "doctor_id", "doctor_name", "doctor_title", "department", "hospital_id",
            F.col("consultation_price").cast("double").alias("consultation_price"),
            F.col("recommendation_star").cast("double").alias("recommendation_star"),
            F.col("doctor_response_rate").cast("double").alias("doctor_response_rate"),
            "is_online", "hospital_name", "hospital_level", "city", "province",
            F.coalesce("hospital_known", F.lit(False)).alias("hospital_known"),
            F.coalesce("consultation_count", F.lit(0)).cast("long").alias("consultation_count"),
            F.coalesce("inter_sum", F.lit(0)).cast("long").alias("inter_sum"),
            F.coalesce("inter_n", F.lit(0)).cast("long").alias("inter_n"),
        )
    )


def _doctor_measures() -> list:
    exact = lambda c: F.sum(F.col(c).cast("decimal(18,2)"))  # the same in whatever order the rows are added
    return [
        F.count(F.lit(1)).alias("doctor_count"),
        F.sum("consultation_count").alias("consultation_count"),
        exact("consultation_price").alias("price_sum"),
        F.count("consultation_price").alias("price_n"),
        exact("recommendation_star").alias("star_sum"),
        F.count("recommendation_star").alias("star_n"),
        exact("doctor_response_rate").alias("rate_sum"),
        F.count("doctor_response_rate").alias("rate_n"),
        F.count_if(F.col("is_online")).alias("online_n"),
    ]


def hospital_summary(s: Snapshots, doctors: DataFrame) -> DataFrame:
    """Per snapshot hospital: attributes and the measures of its snapshot doctors."""
    per_hospital = doctors.where("hospital_known").groupBy("dt", "hospital_id").agg(*_doctor_measures())
    filled = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("doctor_count", "consultation_count", "price_n", "star_n", "rate_n", "online_n")}
    return (
        s.hospitals.join(per_hospital, ["dt", "hospital_id"], "left")
        .select("dt", "hospital_id", "hospital_name", "hospital_level", "city", "province",
                *filled.values(), "price_sum", "star_sum", "rate_sum")
    )


def disease_summary(s: Snapshots, doctors: DataFrame) -> DataFrame:
    """Per snapshot, disease, category and doctor: facts, with the doctor's department and hospital."""
    attrs = doctors.select("dt", "doctor_id", "department", "hospital_id")
    return (s.by_disease.where(F.col("disease_name").isNotNull())
            .select("dt", "disease_name", "disease_category", "doctor_id", "n").join(attrs, ["dt", "doctor_id"]))


def city_summary(hospitals: DataFrame) -> DataFrame:
    """Per snapshot, province, city and hospital name: hospital and doctor measures."""
    tier = F.coalesce(*[F.when(F.col("hospital_level") == lvl, F.lit(t)) for lvl, t in LEVEL_TIERS.items()])
    return (
        hospitals.withColumn("tier", tier)
        .groupBy("dt", "province", "city", "hospital_name")
        .agg(
            F.count(F.lit(1)).alias("hospital_count"),
            F.sum("tier").alias("tier_sum"),
            F.count("tier").alias("tier_n"),
            *[F.sum(c).alias(c) for c in ("doctor_count", "consultation_count", "price_sum", "price_n",
                                          "star_sum", "star_n")],
        )
    )


def department_summary(doctors: DataFrame) -> DataFrame:
    """Per snapshot, department and hospital name: doctor measures (name NULL for unknown hospitals)."""
    return doctors.groupBy("dt", "department", "hospital_name").agg(*_doctor_measures())


def build_summaries(base: BaseTables, dts: list[str], facts: DataFrame | None = None, folder: str | None = None,
                    counted: bool = True, shared: bool = False) -> dict[str, DataFrame]:
    """The six summary tables for the snapshots ``dts``, keyed by name; see ``prepare`` for the arguments.

    Those that only count consultations are left out if ``counted`` is false. With ``shared``, for several marts, those that
    the marts or other summaries read repeatedly are written once to ``folder``.
    """
    folder = folder or run_dir(base.doctors.sparkSession)
    keep = (lambda df, name: _kept(df, f"{folder}/{name}")) if shared else (lambda df, name: df)
    s = prepare(base, dts, facts, folder, counted)
    doctors = keep(doctor_summary(s), "doctors")
    hospitals = keep(hospital_summary(s, doctors), "hospitals")
    summaries = {
        "dws_doctor_service": doctors,
        "dws_hospital_service": hospitals,
        "dws_region_service": city_summary(hospitals),
        "dws_department_service": department_summary(doctors),
        "_snapshots": s,
    }
    if counted:
        summaries |= {"dws_consultation_service": s.by_day, "dws_disease_service": keep(disease_summary(s, doctors), "diseases")}
    return summaries


# ---------------------------------------------------------------- marts

def hospital_ranking(sm: dict) -> DataFrame:
    h = sm["dws_hospital_service"].select(
        "hospital_id", "hospital_name", "hospital_level", "city", "doctor_count", "consultation_count",
        mean_of("price_sum", "price_n").alias("avg_consultation_price"),
        mean_of("star_sum", "star_n").alias("avg_recommendation_star"), "dt")
    ranked = rank_within(h, ["dt"], "consultation_count", ["hospital_id"])
    return ranked.select(*mart_schema("ads_hospital_ranking").fieldNames())


def doctor_ranking(sm: dict) -> DataFrame:
    d = sm["dws_doctor_service"]
    return d.select(
        "doctor_id", "doctor_name", "doctor_title", "department", "hospital_name", "city",
        "consultation_count", "consultation_price", "recommendation_star", "doctor_response_rate",
        mean_of("inter_sum", "inter_n").alias("avg_interactions"), "dt")


def disease_analysis(sm: dict) -> DataFrame:
    rows = sm["dws_disease_service"]
    keys = ["dt", "disease_name", "disease_category"]
    per = rows.groupBy(*keys).agg(
        F.sum("n").alias("consultation_count"),
        F.count(F.lit(1)).alias("doctor_count"),
        F.count_distinct("hospital_id").alias("hospital_count"),
    )
    busiest = (
        rows.where(F.col("department").isNotNull())
        .groupBy(*keys, "department").agg(F.sum("n").alias("dn"))
        .groupBy(*keys).agg(F.min(F.struct((-F.col("dn")).alias("k"), F.col("department"))).alias("b"))
        .select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("b.department").alias("department"))
    )
    ranked = rank_within(per, ["dt"], "consultation_count", ["disease_name", "disease_category"])
    joined = ranked.join(busiest, [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys], "left")
    totals = rows.groupBy("dt").agg(F.sum("n").alias("_total"))
    joined = joined.join(F.broadcast(totals), "dt")
    joined = joined.withColumn("consultation_ratio", half_up_ratio("consultation_count", "_total"))
    return joined.select(*mart_schema("ads_disease_analysis").fieldNames())


def region_resource(sm: dict) -> DataFrame:
    return (
        sm["dws_region_service"].groupBy("dt", "province", "city")
        .agg(F.sum("hospital_count").cast("long").alias("hospital_count"),
             F.sum("doctor_count").cast("long").alias("doctor_count"))
        .select(*mart_schema("ads_region_medical_resource").fieldNames())
    )


def department_service(sm: dict) -> DataFrame:
    rows = sm["dws_department_service"]
    top = (
        rows.where(F.col("hospital_name").isNotNull())
        .groupBy("dt", "department")
        .agg(F.min(F.struct((-F.col("consultation_count")).alias("k"), F.col("hospital_name"))).alias("t"))
        .select(F.col("dt").alias("_t_dt"), F.col("department").alias("_t_dep"),
                F.col("t.hospital_name").alias("top_hospital"))
    )
    # The distinct hospital count cannot be merged from the per-name rows, so it
    # is a distributed distinct aggregate over the doctor summary.
    per = sm["dws_doctor_service"].groupBy("dt", "department").agg(
        *_doctor_measures(), F.count_distinct("hospital_id").alias("hospital_count"))
    cond = [per["dt"] == top["_t_dt"], per["department"].eqNullSafe(top["_t_dep"])]
    return (
        per.join(top, cond, "left")
        .select(
            "department", F.col("doctor_count").cast("long").alias("doctor_count"), "hospital_count",
            F.col("consultation_count").cast("long").alias("consultation_count"),
            mean_of("price_sum", "price_n").alias("avg_consultation_price"),
            mean_of("star_sum", "star_n").alias("avg_recommendation_star"),
            half_up_ratio("online_n", "doctor_count").alias("online_ratio"),
            "top_hospital", "dt")
    )


def consultation_trend(sm: dict) -> DataFrame:
    r = sm["dws_consultation_service"]
    return r.select(
        F.col("day").alias("consultation_date"), "consultation_method",
        F.col("n").alias("consultation_count"),
        mean_of("inter_sum", "inter_n").alias("avg_interactions"),
        half_up_ratio("male_n", "n").alias("male_ratio"),
        half_up_ratio("female_n", "n").alias("female_ratio"), "dt")


def _share_of_snapshot(df: DataFrame, count_col: str, totals: DataFrame, ratio: str) -> DataFrame:
    joined = df.join(F.broadcast(totals), "dt", "left")
    return joined.withColumn(ratio, half_up_ratio(count_col, "_total")).drop("_total")


def doctor_title(sm: dict) -> DataFrame:
    d = sm["dws_doctor_service"]
    per = d.groupBy("dt", "doctor_title").agg(*_doctor_measures())
    totals = d.groupBy("dt").agg(F.count(F.lit(1)).alias("_total"))
    per = _share_of_snapshot(per, "doctor_count", totals, "doctor_ratio")
    return per.select(
        "doctor_title", F.col("doctor_count").cast("long").alias("doctor_count"), "doctor_ratio",
        F.col("consultation_count").cast("long").alias("consultation_count"),
        mean_of("price_sum", "price_n").alias("avg_consultation_price"),
        mean_of("star_sum", "star_n").alias("avg_recommendation_star"),
        mean_of("rate_sum", "rate_n").alias("avg_response_rate"), "dt")


def hospital_level(sm: dict) -> DataFrame:
    h = sm["dws_hospital_service"]
    per = h.groupBy("dt", "hospital_level").agg(
        F.count(F.lit(1)).alias("hospital_count"),
        *[F.sum(c).alias(c) for c in ("doctor_count", "consultation_count", "price_sum", "price_n",
                                      "star_sum", "star_n")])
    totals = h.groupBy("dt").agg(F.count(F.lit(1)).alias("_total"))
    per = _share_of_snapshot(per, "hospital_count", totals, "hospital_ratio")
    return per.select(
        "hospital_level", F.col("hospital_count").cast("long").alias("hospital_count"), "hospital_ratio",
        F.col("doctor_count").cast("long").alias("doctor_count"),
        F.col("consultation_count").cast("long").alias("consultation_count"),
        mean_of("doctor_count", "hospital_count").alias("avg_doctor_per_hospital"),
        mean_of("price_sum", "price_n").alias("avg_consultation_price"),
        mean_of("star_sum", "star_n").alias("avg_recommendation_star"), "dt")


def price_band(price) -> F.Column:
    out = None
    for lower, label in reversed(PRICE_BANDS):
        if lower is None:
            out = out.otherwise(F.lit(label))
        else:
            cond = price >= F.lit(lower)
            out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def star_band(star) -> F.Column:
    out = None
    for lower, label in STAR_BANDS:
        if lower is None:
            out = out.otherwise(F.lit(label))
        else:
            cond = star >= F.lit(lower)
            out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def price_range(sm: dict) -> DataFrame:
    d = sm["dws_doctor_service"].where(F.col("consultation_price").isNotNull())
    d = d.withColumn("price_range", price_band(F.col("consultation_price")))
    per = d.groupBy("dt", "price_range").agg(*_doctor_measures())
    totals = d.groupBy("dt").agg(F.count(F.lit(1)).alias("_total"))
    per = _share_of_snapshot(per, "doctor_count", totals, "doctor_ratio")
    return per.select(
        "price_range", F.col("doctor_count").cast("long").alias("doctor_count"), "doctor_ratio",
        F.col("consultation_count").cast("long").alias("consultation_count"),
        mean_of("star_sum", "star_n").alias("avg_recommendation_star"),
        mean_of("rate_sum", "rate_n").alias("avg_response_rate"), "dt")


def satisfaction(sm: dict) -> DataFrame:
    d = sm["dws_doctor_service"].where(F.col("recommendation_star").isNotNull())
    d = d.withColumn("satisfaction_level", star_band(F.col("recommendation_star")))
    per = d.groupBy("dt", "satisfaction_level").agg(*_doctor_measures())
    totals = d.groupBy("dt").agg(F.count(F.lit(1)).alias("_total"))
    per = _share_of_snapshot(per, "doctor_count", totals, "doctor_ratio")
    return per.select(
        "satisfaction_level", F.col("doctor_count").cast("long").alias("doctor_count"), "doctor_ratio",
        F.col("consultation_count").cast("long").alias("consultation_count"),
        mean_of("price_sum", "price_n").alias("avg_consultation_price"), "dt")


def city_comparison(sm: dict) -> DataFrame:
    rows = sm["dws_region_service"]
    by_name = rows.groupBy("dt", "city", "hospital_name").agg(
        *[F.sum(c).alias(c) for c in ("hospital_count", "tier_sum", "tier_n", "doctor_count",
                                      "consultation_count", "price_sum", "price_n", "star_sum", "star_n")])
    per = by_name.groupBy("dt", "city").agg(
        *[F.sum(c).alias(c) for c in ("hospital_count", "tier_sum", "tier_n", "doctor_count",
                                      "consultation_count", "price_sum", "price_n", "star_sum", "star_n")],
        F.min(F.struct((-F.col("consultation_count")).alias("k"), F.col("hospital_name"))).alias("t"),
    )
    return per.select(
        "city", F.col("hospital_count").cast("long").alias("hospital_count"),
        F.col("doctor_count").cast("long").alias("doctor_count"),
        F.col("consultation_count").cast("long").alias("consultation_count"),
        mean_of("tier_sum", "tier_n").alias("avg_hospital_level"),
        mean_of("price_sum", "price_n").alias("avg_consultation_price"),
        mean_of("star_sum", "star_n").alias("avg_recommendation_star"),
        F.col("t.hospital_name").alias("top_hospital"), "dt")


def overview_kpis(sm: dict, as_of=None) -> DataFrame:
    """Six headline indicators per snapshot, long form.

    Each snapshot gets all six names; distinct counts are 0 when empty and
    the consultation total is NULL when there are no facts.
    """
    s: Snapshots = sm["_snapshots"]
    spark = s.doctors.sparkSession
    h, d, dis = sm["dws_hospital_service"], sm["dws_doctor_service"], sm["dws_disease_service"]
    parts = [
        h.groupBy("dt").agg(F.count_distinct("hospital_id").alias("v")).withColumn("k", F.lit(OVERVIEW_NAMES[0])),
        d.groupBy("dt").agg(F.count_distinct("doctor_id").alias("v")).withColumn("k", F.lit(OVERVIEW_NAMES[1])),
        dis.groupBy("dt").agg(F.count_distinct("disease_name").alias("v")).withColumn("k", F.lit(OVERVIEW_NAMES[2])),
        h.groupBy("dt").agg(F.count_distinct("city").alias("v")).withColumn("k", F.lit(OVERVIEW_NAMES[3])),
        d.groupBy("dt").agg(F.count_distinct("department").alias("v")).withColumn("k", F.lit(OVERVIEW_NAMES[4])),
        d.groupBy("dt").agg(F.sum("consultation_count").alias("v")).where(F.col("v") > 0)
        .withColumn("k", F.lit(OVERVIEW_NAMES[5])),
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    grid = _dts_frame(spark, list(s.dts)).crossJoin(
        spark.createDataFrame([(n, i) for i, n in enumerate(OVERVIEW_NAMES)], "k string, _ord int"))
    out = grid.join(values, ["dt", "k"], "left")
    value = F.when(F.col("k") == OVERVIEW_NAMES[5], F.col("v")).otherwise(F.coalesce("v", F.lit(0)))
    return out.select(
        F.col("k").alias("indicator_name"), value.cast("long").alias("indicator_value"),
        as_of_lit(as_of).alias("etl_time"), "dt")


MART_BUILDERS = {
    "ads_hospital_ranking": hospital_ranking,
    "ads_doctor_ranking": doctor_ranking,
    "ads_disease_analysis": disease_analysis,
    "ads_region_medical_resource": region_resource,
    "ads_department_service_analysis": department_service,
    "ads_consultation_trend": consultation_trend,
    "ads_doctor_title_analysis": doctor_title,
    "ads_hospital_level_analysis": hospital_level,
    "ads_price_range_analysis": price_range,
    "ads_satisfaction_analysis": satisfaction,
    "ads_city_medical_comparison": city_comparison,
}


def build_mart(base: BaseTables, table: str, dts: list[str] | None = None, as_of=None,
               summaries: dict | None = None) -> DataFrame:
    """One mart for the snapshots ``dts`` (default: every ``dt`` of ``doctors``)."""
    if summaries is None:
        summaries = build_summaries(base, dts if dts is not None else snapshot_dates(base.doctors),
                                    counted=table not in UNCOUNTED)
    if table == "ads_overview":
        return overview_kpis(summaries, as_of)
    return MART_BUILDERS[table](summaries)
