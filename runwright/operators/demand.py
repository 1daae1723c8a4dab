"""How many CI runs are in progress over time, from their beginnings and ends.

Every beginning adds one and every end takes one away.  The running total is
summed up in three steps -- moments within a second, seconds within an hour,
hours -- so that no task holds the timeline of the whole fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwright.session import shared

SECOND = 1_000_000
HOUR = 3600 * SECOND


def run_spans(run_events: DataFrame) -> DataFrame:
    """(waits_from, begins, ends) in microseconds of every completed run that took any time.

    A run begins with its first 'in_progress' event, or at its start if it has
    none, and ends with its current event.
    """
    runs = run_events.groupBy("run_id").agg(
        F.max_by(F.struct("status", "created_at", "updated_at"), F.struct("updated_at", "event_id")).alias("e"),
        F.min(F.when(F.col("status") == "in_progress", F.col("updated_at"))).alias("picked_up"))
    return (runs.where("e.status = 'completed'")
            .select(F.unix_micros("e.created_at").alias("waits_from"), F.unix_micros(F.coalesce("picked_up", "e.created_at")).alias("begins"),
                    F.unix_micros("e.updated_at").alias("ends"))
            .where("begins < ends"))


def prefix_peaks(steps: DataFrame, part: str, order: str) -> DataFrame:
    """(part, change, peak) from (part, order, change, peak): the total change of each part and the greatest running total within it."""
    before = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (steps.withColumn("reached", F.coalesce(F.sum("change").over(before), F.lit(0)) + F.col("peak"))
            .groupBy(part).agg(F.sum("change").alias("change"), F.max("reached").alias("peak")))


def hourly_demand(spans: DataFrame) -> DataFrame:
    """Per UTC hour with a run in progress: most runs at once, their time within it, how many began and how long those had waited.

    A run counts up to its end, but no longer at the end itself.
    """
    spans = shared(spans)
    turns = spans.select(F.explode(F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))).alias("t")).select("t.*")
    hour = lambda c: F.col(c) - F.pmod(F.col(c), F.lit(HOUR))
    # Each hour's first moment counts even if nothing happens at it.
    starts = (spans.agg(F.min(hour("begins")).alias("first"), F.max("ends").alias("last")).where("first is not null")
              .select(F.explode(F.expr(f"sequence(first, last, {HOUR}L)")).alias("at"), F.lit(0).alias("change")))
    moments = turns.union(starts).groupBy("at").agg(F.sum("change").alias("change")).withColumn("peak", F.col("change"))
    seconds = prefix_peaks(moments.withColumn("second", F.floor(F.col("at") / SECOND)), "second", "at")
    hours = prefix_peaks(seconds.withColumn("hour", F.floor(F.col("second") / 3600) * HOUR), "hour", "second")
    running = F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    left = lambda c: F.col("hour") + HOUR - F.col(c)
    begun = spans.withColumn("hour", hour("begins")).groupBy("hour").agg(
        F.count("*").alias("begun"), F.sum(left("begins").cast("decimal(38,0)")).alias("more"),
        F.sum(F.greatest(F.col("begins") - F.col("waits_from"), F.lit(0)).cast("decimal(38,0)")).alias("waited"))
    ended = spans.withColumn("hour", hour("ends")).groupBy("hour").agg(F.sum(left("ends").cast("decimal(38,0)")).alias("less"))
    none = F.lit(0)
    busy = F.col("running") * F.lit(HOUR) + F.coalesce("more", none) - F.coalesce("less", none)
    return (hours.withColumn("running", running).join(begun, "hour", "left").join(ended, "hour", "left").withColumn("busy", busy).where("busy > 0")
            .select(F.timestamp_micros("hour").alias("hour"), (F.col("running") + F.col("peak")).cast("int").alias("peak_running"),
                    (F.col("busy") / SECOND).cast("double").alias("run_seconds"), F.coalesce("begun", none).cast("long").alias("begun"),
                    F.coalesce(F.col("waited") / SECOND, none).cast("double").alias("wait_seconds")))
