"""Login attempts, lockouts and retry delays, found without replaying events one by one.

A failed login opens a counter, which lasts for a window of time or until a
login succeeds; at the fifth failure the account is locked for a while. Which
failure opens the next counter depends only on the one that has opened this
one, so every failure is given a pointer to the next opening that would follow
if it were an opening itself. Some failures surely are: those that no failure
precedes within the lock time. Whatever the pointers reach from there is real.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.functions.exprs import epoch_micros
from caremart.session import run_dir

SECOND = 1_000_000
WINDOW, LOCK = 300 * SECOND, 900 * SECOND
LOCK_AFTER = 5
MAX_DELAY_S = 60


def _spread(events: DataFrame, width: int, around: list[int]) -> DataFrame:
    """``events`` in stretches ``at`` of ``width``, each with its neighbours ``around`` as context (``own`` is false).

    What happens within that time of an event can thus be seen in its own partition, however many events a user has.
    """
    bucket = F.floor(F.col("t") / width)
    return events.withColumn("step", F.explode(F.array(*map(F.lit, around)))).select(
        "*", (bucket + F.col("step")).alias("at"), (F.col("step") == 0).alias("own")).drop("step")


def _candidates(events: DataFrame) -> DataFrame:
    """Every failure with the ``next`` opening if it is one itself, when that would lock (``locks``), and whether it is ``sure``."""
    key, failed, earlier = F.struct("t", "id"), F.col("failure"), (Window.unboundedPreceding, -1)
    # The next opening is sure by itself if it comes more than a window and two lock times after this one.
    rows = _spread(events, WINDOW + 2 * LOCK, [-1, 0, 1])
    part = Window.partitionBy("username", "at")
    forward, backward, by_time = part.orderBy("t", "id"), part.orderBy(F.desc("t"), F.desc("id")), part.orderBy(-F.col("t"))
    failure_after = lambda wait: F.min(F.when(failed, key)).over(by_time.rangeBetween(Window.unboundedPreceding, -wait))
    rows = rows.select(
        "*", key.alias("key"), F.max(F.when(failed, F.col("t"))).over(forward.rowsBetween(*earlier)).alias("before"),
        F.min(F.when(failed, key)).over(backward.rowsBetween(*earlier)).alias("following"),
        failure_after(WINDOW).alias("late"), failure_after(LOCK).alias("unlocked"))
    success = F.min(F.when(~failed, F.struct("key", "following"))).over(backward.rowsBetween(*earlier))
    rows = rows.withColumn("success", success).where("failure")
    last = F.lead(F.struct("key", "unlocked"), LOCK_AFTER - 1).over(forward)
    locks = (F.col("last.key.t") < F.col("t") + WINDOW) & (F.col("success").isNull() | (F.col("last.key") < F.col("success.key")))
    rows = rows.withColumn("last", last).where("own").withColumn("locking", F.coalesce(locks, F.lit(False)))
    following = F.when(F.col("locking"), F.col("last.unlocked")).otherwise(F.least("success.following", "late"))
    return rows.select("id", F.coalesce(F.col("t") - F.col("before") >= LOCK, F.lit(True)).alias("sure"),
                       following["id"].alias("next"), F.when(F.col("locking"), F.col("last.key.t")).alias("locks"))


def _openings(failures: DataFrame, folder: str) -> DataFrame:
    """The ids of all failures that open a counter: what pointers reach from the sure ones.

    In each round the pointers double their reach, so the longest chain takes few rounds; each one is written.
    """
    spark = failures.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    real = failures.where("sure").select("id")
    doubtful = failures.where("not sure").select(F.col("id").alias("next"))
    jumps = kept(failures.where("next is not null").select("id", "next").join(doubtful, "next"), "jumps-0")
    reach = 0
    while not jumps.isEmpty():
        reach += 1
        real = kept(real.unionByName(jumps.join(real, "id").select(F.col("next").alias("id"))).distinct(), f"real-{reach}")
        further = jumps.select(F.col("id").alias("next"), F.col("next").alias("further"))
        jumps = kept(jumps.join(further, "next").select("id", F.col("further").alias("next")), f"jumps-{reach}")
    return real


def lockout_audit(audit: DataFrame) -> DataFrame:
    """Each login event with the attempts counted after it, whether it met a lock, and how long to wait.

    Events go by time and then id within a username. See the module for how; no step holds a user's whole history.
    """
    spark, folder = audit.sparkSession, run_dir(audit.sparkSession)
    action = F.lower("action")
    events = (audit.where(F.col("username").isNotNull() & (F.col("username") != "") & action.isin("login", "login_failed"))
              .select("id", "username", "created_at", epoch_micros("created_at").alias("t"),
                      (action == "login_failed").alias("failure")))
    failures = _candidates(events.drop("created_at"))
    failures.write.parquet(f"{folder}/failures")
    failures = spark.read.schema(failures.schema).parquet(f"{folder}/failures")
    opened = failures.join(_openings(failures, folder), "id").select("id", "locks", F.lit(True).alias("opens"))

    rows = _spread(events.join(opened, "id", "left"), WINDOW + LOCK, [0, 1])
    so_far = Window.partitionBy("username", "at").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("failures", F.count_if("failure").over(so_far))
    opening = F.last(F.when(F.col("opens"), F.struct("failures", "locks")), ignorenulls=True).over(so_far)
    rows = rows.withColumn("opening", opening).where("own")
    # Failures from the opening on; what follows the last one before a lock is over counts no more.
    count = F.col("failures") - F.col("opening.failures") + 1
    full = F.col("opening.locks").isNotNull() & (count >= LOCK_AFTER)
    locking = full & F.col("failure") & (count == LOCK_AFTER)
    locked = F.coalesce(full & (F.col("t") < F.col("opening.locks") + LOCK), F.lit(False))
    attempts = F.when(F.col("failure") & (locking | ~locked), count).otherwise(0).cast("int")
    left = F.floor((F.col("opening.locks") + LOCK - F.col("t")) / SECOND)
    return rows.select("id", "username", "created_at", attempts.alias("attempts"), locked.alias("locked"),
                       F.when(locked, left).otherwise(0).cast("long").alias("lock_remaining_s"),
                       F.when(attempts > 0, F.least(F.pow(F.lit(2), attempts), F.lit(MAX_DELAY_S))).otherwise(0)
                       .cast("long").alias("delay_s"))
