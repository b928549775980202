"""What users do in the shop: visits, and steps taken in order.

One user (a crawler, say) can hold a large share of all events. Both reports
therefore cut time into stretches and group by user and stretch first, so no
task has to sort all events of a user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VISIT_GAP_MINUTES = 30
FUNNEL_STEPS = ("view", "click", "purchase")
FUNNEL_HOURS = 24


def _stretch(ts: Column, seconds: int) -> Column:
    """Number of the stretch of so many seconds that a local time lies in."""
    day = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    second = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.floor((day * 86400 + second) / seconds)


def _seconds(n: int) -> Column:
    return F.expr(f"INTERVAL '{n}' SECOND")


def event_stretches(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """First and last time of every event per user and stretch as long as the gap.

    Events of one stretch always belong to one visit. The result can be merged
    with that of other events by :func:`merge_stretches`.
    """
    known = events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
    return merge_stretches(known.select(
        "user_id", _stretch(F.col("ts"), gap_minutes * 60).alias("stretch"), "event_id",
        F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts")))


def merge_stretches(parts: DataFrame) -> DataFrame:
    """One row per user, stretch and event; an event that was sent again counts once."""
    return parts.groupBy("user_id", "stretch", "event_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def visits_of(stretches: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Join stretches into visits: ``user_id``, ``visit_start``, ``visit_end``, ``events``."""
    busy = stretches.groupBy("user_id", "stretch").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    order = Window.partitionBy("user_id").orderBy("stretch")
    before = F.lag("last_ts").over(order)
    starts = busy.withColumn("start", F.when(
        before.isNull() | (F.col("first_ts") > before + _seconds(gap_minutes * 60)), F.col("first_ts")))
    placed = starts.select("user_id", "stretch", F.last("start", ignorenulls=True).over(
        order).alias("visit_start"))
    return stretches.join(placed, ["user_id", "stretch"]).groupBy("user_id", "visit_start").agg(
        F.max("last_ts").alias("visit_end"), F.count_distinct("event_id").alias("events"))


def user_visits(events: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Visits of each user: runs of events never more than ``gap_minutes`` apart.

    Events without a user or time are left out. ``events`` counts different event ids.
    """
    return visits_of(event_stretches(events, gap_minutes), gap_minutes)


def visit_funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS,
                 hours: int = FUNNEL_HOURS) -> DataFrame:
    """How many users take the steps in order within ``hours``, and where others stop.

    Each step must come strictly later than the one before; other events may lie
    between, and any event of the first step may be the start. One row per step:
    ``step``, ``event_type``, ``users`` who reach it and those who ``stopped`` there.

    Whoever starts in one stretch of ``hours`` is done by the end of the next, so
    each pair of stretches is looked at alone. For every step the latest start
    that led to it is kept: no other leaves more time for the rest.
    """
    spec = events.sparkSession.createDataFrame(
        list(enumerate(steps, 1)), "step int, event_type string")
    taken = (events.filter("user_id IS NOT NULL AND ts IS NOT NULL")
             .filter(F.col("event_type").isin(*steps))
             .join(F.broadcast(spec), "event_type").select("user_id", "ts", "step").distinct())
    stretch = _stretch(F.col("ts"), hours * 3600)
    # Starts count in their own stretch only, later steps also in the one before.
    placed = taken.select("user_id", F.explode(F.when(F.col("step") == 1, F.array(stretch)).otherwise(
        F.array(stretch, stretch - 1))).alias("stretch"), "ts", "step")
    # At equal times later steps come first, so that they cannot build on each other.
    rows = placed.groupBy("user_id", "stretch").agg(F.sort_array(F.collect_list(
        F.struct("ts", (-F.col("step")).alias("order")))).alias("taken"))

    def take(starts: Column, event: Column) -> Column:
        step = -event["order"]
        earlier = F.get(starts, step - 2)
        led = F.when(step == 1, event["ts"]).when(
            event["ts"] <= earlier + _seconds(hours * 3600), earlier)
        return F.transform(starts, lambda old, i: F.when(i + 1 == step, F.greatest(old, led)).otherwise(old))

    none = F.array_repeat(F.lit(None).cast(events.schema["ts"].dataType), len(steps))
    reached = F.aggregate("taken", none, take, lambda starts: F.size(F.array_compact(starts)))
    users = rows.groupBy("user_id").agg(F.max(reached).alias("reached")).groupBy("reached").agg(
        F.count("*").alias("n"))
    counts = spec.join(F.broadcast(users), F.col("reached") >= F.col("step"), "left").groupBy(
        "step", "event_type").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("users"),
        F.coalesce(F.sum(F.when(F.col("reached") == F.col("step"), F.col("n"))), F.lit(0)).alias("stopped"))
    return counts.orderBy("step")
