"""What devices did, told from their readings: sessions of activity, and alarms.

Both split a busy device by time or arrival, so no task has to hold all of its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.events import window_start_seconds
from tidemill.operators.running import RunningAgg, running_aggregate

DAY_S = 86_400


def _joined_spans(spans: DataFrame, within: list[str], gap_s: int) -> DataFrame:
    """Join spans (``start, end, lines, value``) that follow each other by at most ``gap_s``."""
    earlier = Window.partitionBy(*within).orderBy("start")
    fresh = F.coalesce(F.col("start") - F.lag("end").over(earlier) > gap_s, F.lit(True))
    numbered = (spans.withColumn("_fresh", fresh.cast("long"))
                .withColumn("_session", F.sum("_fresh").over(
                    earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return numbered.groupBy(*within, "_session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.sum("lines").alias("lines"), F.sum("value").alias("value")).drop("_session")


def activity_sessions(events: DataFrame, gap_s: int = 60) -> DataFrame:
    """Sessions per ``id``: readings of which each is at most ``gap_s`` after the one before.

    Readings of one second are added up first, then joined to sessions within each day, and
    these to sessions across days. ``silence_s`` is the time since the device's last session,
    null for its first.
    """
    seconds = events.groupBy("id", F.col("ts").cast("long").alias("start")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("value").cast("long")).alias("value"))
    spans = seconds.withColumns({"end": F.col("start"), "day": F.floor(F.col("start") / DAY_S)})
    sessions = _joined_spans(_joined_spans(spans, ["id", "day"], gap_s), ["id"], gap_s)
    before = F.lag("end").over(Window.partitionBy("id").orderBy("start"))
    return sessions.select(
        "id", F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"), "lines", "value",
        (F.col("start") - before).alias("silence_s"))


def alarm_signals(events: DataFrame, high: int, low: int) -> DataFrame:
    """The readings that can change an alarm, with ``signal`` = ``2 * seq + 1`` for those of at
    least ``high`` and ``2 * seq`` for those under ``low``.

    Whatever came before, an alarm is on after the first kind and off after the second. So the
    largest earlier signal of a device tells its state.
    """
    on = F.when(F.col("value") >= high, 1).when(F.col("value") < low, 0)
    return (events.select("seq", "id", "ts", "value", (F.col("seq") * 2 + on).alias("signal"))
            .where("signal is not null"))


def alarm_changes(signals: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """The signals that raise or clear an alarm: ``seq, id, ts, value, state``.

    ``last`` (``id, signal``) holds each device's last signal of earlier input.
    """
    ranked = running_aggregate(signals, ["id"], ["seq"], [RunningAgg("_before", "max", "signal")],
                               include_current=False)
    before = F.col("_before")
    if last is not None:
        ranked = ranked.join(last.select("id", F.col("signal").alias("_last")), "id", "left")
        before = F.coalesce("_before", "_last")
    on, was_on = F.pmod("signal", F.lit(2)), F.pmod(F.coalesce(before, F.lit(0)), F.lit(2))
    return ranked.where(on != was_on).select(
        "seq", "id", "ts", "value", F.when(on == 1, "raised").otherwise("cleared").alias("state"))


def filled_timeline(events: DataFrame, size_s: int = 10, max_age_s: int = 300) -> DataFrame:
    """An even series per ``id``: one row for each window of ``size_s`` with a reading in force.

    In force is the latest reading (by ``ts``, then ``seq``) before the window's end, for up to
    ``max_age_s``. ``lines`` counts the readings within the window, 0 where one is carried over.
    """
    start = window_start_seconds(F.col("ts"), size_s).alias("_start")
    windows = events.groupBy("id", start).agg(
        F.max(F.struct("ts", "seq", "value")).alias("last"), F.count(F.lit(1)).alias("lines"))
    # Readings are combined by window first, so a device has no more rows here than the time has
    # windows.
    following = F.lead("_start").over(Window.partitionBy("id").orderBy("_start"))
    oldest = F.floor((F.col("last.ts") + F.lit(max_age_s).cast("long") - F.col("_start")) / size_s) - 1
    steps = F.greatest(F.lit(0).cast("long"), F.least(
        oldest, F.coalesce((following - F.col("_start")) / size_s - 1, oldest).cast("long")))
    return windows.withColumn("_steps", steps).select(
        "id", "_start", "last", "lines", F.explode(F.sequence(F.lit(0).cast("long"), "_steps")).alias("i")
    ).select("id", F.timestamp_seconds(F.col("_start") + F.col("i") * size_s).alias("window_start"),
             "last.ts", "last.value",
             F.when(F.col("i") == 0, F.col("lines")).otherwise(F.lit(0)).cast("long").alias("lines"))
