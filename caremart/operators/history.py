"""What changes from one snapshot to the next, and what becomes of every loaded row and new account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremart.functions.exprs import as_of_lit, rank_within, valid_date
from caremart.operators.activity import login_rows
from caremart.operators.marts import snapshot_dates, tagged_facts
from caremart.sources.warehouse import BaseTables

DOCTOR_VALUES = ["doctor_name", "doctor_title", "department", "hospital_id", "hospital_name", "hospital_level",
                 "consultation_price"]


def _successors(spark: SparkSession, dts: list[str]) -> DataFrame:
    """Each snapshot ``dt`` with the one ``before`` it; one row per snapshot."""
    return F.broadcast(spark.createDataFrame(list(zip(dts, [None, *dts])), "dt string, before string"))


def doctor_history(base: BaseTables) -> DataFrame:
    """Spans of successive snapshots in which a doctor and the doctor's hospital stay the same.

    A snapshot without the doctor ends a span, and so does a change in any of DOCTOR_VALUES; NULL equals NULL.
    """
    dts = snapshot_dates(base.doctors)
    hospitals = base.hospitals.select("dt", "hospital_id", "hospital_name", "hospital_level").dropDuplicates(["dt", "hospital_id"])
    states = (base.doctors.dropDuplicates(["dt", "doctor_id"]).join(hospitals, ["dt", "hospital_id"], "left")
              .join(_successors(base.doctors.sparkSession, dts), "dt"))
    doctor = Window.partitionBy("doctor_id").orderBy("dt")  # a row for each snapshot at most
    state = F.struct(*DOCTOR_VALUES)
    same = F.lag("dt").over(doctor).eqNullSafe(F.col("before")) & F.lag(state).over(doctor).eqNullSafe(state)
    starts = states.withColumn("new", F.when(F.col("before").isNotNull() & same, 0).otherwise(1))
    spans = starts.withColumn("span", F.sum("new").over(doctor)).groupBy("doctor_id", "span").agg(
        F.min("dt").alias("valid_from"), F.max("dt").alias("valid_to"), F.first(state).alias("state"))
    return spans.select("doctor_id", "valid_from", "valid_to", (F.col("valid_to") == F.lit(dts[-1] if dts else None)).alias("is_current"),
                        *[F.col("state")[c].alias(c) for c in ("doctor_name", "doctor_title", "department", "hospital_id",
                                                               "hospital_name", "hospital_level", "consultation_price")])


def ranking_changes(marts: dict[str, DataFrame], dts: list[str]) -> DataFrame:
    """Places and counts of hospitals, doctors and diseases in each snapshot beside those in the one before.

    An entry that only one of the two has is listed too. Each entry is dealt to its own snapshot and to the one after it, and
    both sides are grouped, which treats a NULL category like any other value and reads the rankings once.
    """
    doctors = rank_within(marts["ads_doctor_ranking"], ["dt"], "consultation_count", ["doctor_id"])
    pages = [("hospital", marts["ads_hospital_ranking"], "hospital_id", None, "hospital_name"),
             ("doctor", doctors, "doctor_id", None, "doctor_name"),
             ("disease", marts["ads_disease_analysis"], "disease_name", "disease_category", "disease_name")]
    entries = None
    for page, mart, key, category, name in pages:
        part = mart.select("dt", F.lit(page).alias("page"), F.col(key).alias("id"),
                           (F.col(category) if category else F.lit(None)).cast("string").alias("category"),
                           F.struct(F.col(name).alias("name"), F.col("ranking").alias("position"), "consultation_count").alias("entry"))
        entries = part if entries is None else entries.unionByName(part)
    steps = [step for before, dt in zip(dts, dts[1:]) for step in ((dt, dt, True), (before, dt, False))]
    uses = F.broadcast(entries.sparkSession.createDataFrame(steps, "ranked string, dt string, is_now boolean"))
    both = entries.withColumnRenamed("dt", "ranked").join(uses, "ranked").groupBy("dt", "page", "id", "category").agg(
        F.max(F.when(F.col("is_now"), F.col("entry"))).alias("now"), F.max(F.when(~F.col("is_now"), F.col("entry"))).alias("then"))
    return both.select("dt", "page", "id", "category", F.when(F.col("now").isNotNull(), F.col("now.name")).otherwise(F.col("then.name")).alias("name"),
                       F.col("now.position").alias("position"), F.col("then.position").alias("previous_position"),
                       F.col("now.consultation_count").alias("consultation_count"), F.col("then.consultation_count").alias("previous_count"))


def consultation_reconciliation(base: BaseTables) -> DataFrame:
    """What became of every loaded consultation row in each snapshot's marts: counted, or left out and why.

    ``later``, ``repeated``, ``no_doctor``, ``unknown_doctor``, ``absent_doctor`` and ``counted`` add up to all rows;
    ``undated``, ``no_disease`` and ``no_hospital`` say how many counted rows single marts miss. Rows are added up by
    doctor first, so only these sums are repeated for the snapshots.
    """
    spark, dts = base.doctors.sparkSession, snapshot_dates(base.doctors)
    snapshots = F.broadcast(spark.createDataFrame([(d,) for d in dts], "snapshot string"))
    copies = base.consultations.groupBy(
        "consultation_id", "dt", "doctor_id", valid_date("consultation_date").isNull().alias("undated"),
        F.col("disease_name").isNull().alias("no_disease")).agg(F.count(F.lit(1)).alias("rows"))
    measures = [F.count(F.lit(1)).alias("once"), F.sum("rows").alias("rows")]
    keys = ["tag", "doctor_id", "undated", "no_disease"]
    sums = copies.where(F.col("dt") > dts[-1]).withColumn("tag", F.lit(None).cast("string")) if dts else copies.withColumn("tag", F.lit(None))
    if dts:
        sums = sums.unionByName(tagged_facts(copies, dts))
    sums = sums.groupBy(*keys).agg(*measures)
    hospitals = base.hospitals.select("dt", "hospital_id").distinct().withColumn("known_hospital", F.lit(True))
    members = base.doctors.dropDuplicates(["dt", "doctor_id"]).join(hospitals, ["dt", "hospital_id"], "left").select(
        F.col("dt").alias("snapshot"), "doctor_id", F.coalesce("known_hospital", F.lit(False)).alias("known_hospital"))
    known = base.doctors.select("doctor_id").distinct().withColumn("known", F.lit(True))
    placed = sums.join(known, "doctor_id", "left").crossJoin(snapshots).join(members, ["snapshot", "doctor_id"], "left")
    later = F.col("tag").isNull() | (F.col("tag") > F.col("snapshot"))
    reason = (F.when(F.col("doctor_id").isNull(), "no_doctor").when(F.col("known").isNull(), "unknown_doctor")
              .when(F.col("known_hospital").isNull(), "absent_doctor").otherwise("counted"))
    total = lambda condition, value="once": F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))
    is_ = lambda name: ~later & (reason == name)
    outcomes = {"later": total(later, "rows"), "repeated": total(~later, "rows") - total(~later),
                **{name: total(is_(name)) for name in ("no_doctor", "unknown_doctor", "absent_doctor", "counted")},
                "undated": total(is_("counted") & F.col("undated")), "no_disease": total(is_("counted") & F.col("no_disease")),
                "no_hospital": total(is_("counted") & ~F.col("known_hospital"))}
    found = placed.groupBy("snapshot").agg(*[value.alias(name) for name, value in outcomes.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("outcome"), F.coalesce(name, F.lit(0)).cast("long").alias("records")) for name in outcomes])
    return snapshots.join(found, "snapshot", "left").select(F.col("snapshot").alias("dt"), F.inline(rows))


def user_retention(users: DataFrame, audit: DataFrame, as_of=None) -> DataFrame:
    """Of the accounts that joined in a week, how many log in during each week from then on; weeks begin on Monday."""
    week = lambda c: F.date_trunc("week", c).cast("date")
    now = as_of_lit(as_of)
    joined = users.where(~F.col("is_deleted") & (F.col("date_joined") <= now)).select(
        F.col("id").alias("user_id"), week("date_joined").alias("cohort_week"))
    cohorts = joined.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("users"))
    weeks = cohorts.select("*", F.explode(F.sequence("cohort_week", week(now), F.expr("interval 7 days"))).alias("week"))
    active = login_rows(audit, as_of).select("user_id", week("created_at").alias("week")).distinct().join(joined, "user_id")
    active = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    seen = F.coalesce("active_users", F.lit(0))
    return weeks.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number"), "users",
        seen.alias("active_users"), (100.0 * seen / F.col("users")).alias("retention"))
