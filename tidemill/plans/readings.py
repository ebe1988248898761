"""Jobs over received reading lines (``event_lines``: ``seq, arrived_at, feed, value``).

Each function takes a session and the folder holding the input tables and returns a lazy
DataFrame; nothing is collected on the driver except small scalar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.render import event_line
from tidemill.operators.devices import activity_sessions, filled_timeline
from tidemill.operators.events import (event_time, parse_lenient, parse_strict, repair_lines,
                                       with_tumbling_window)
from tidemill.operators.running import RunningAgg, running_aggregate
from tidemill.operators.sketches import quantiles
from tidemill.operators.watermarks import (MAX_BEFORE, bounded_ms, late_marked,
                                           max_seen_ms, with_max_ts_before,
                                           with_periodic_max_before)
from tidemill.operators.windows import window_sums
from tidemill.session import run_dir, shared_dir
from tidemill.sinks import tables
from tidemill.sources.tables import event_lines

EVENT_COLS = ["seq", "id", "ts", "value"]


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reading lines as typed events; invalid lines are skipped."""
    events, _ = parse_lenient(event_lines(spark, tables_dir))
    return events


def arrival_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines' ``seq`` column: block sizes for arrival-order prefixes come from it
    without parsing any line."""
    return event_lines(spark, tables_dir).select("seq")


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines as events; the job fails on the first invalid line it meets, naming it."""
    return parse_strict(event_lines(spark, tables_dir)).select(*EVENT_COLS)


def parse_events_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as events; invalid ones go to :func:`parse_events_rejects`."""
    return valid_events(spark, tables_dir).select(*EVENT_COLS)


def parse_events_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: ``seq, value, reason`` of every invalid line."""
    _, quarantine = parse_lenient(event_lines(spark, tables_dir))
    return quarantine


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_events(spark, tables_dir).select(
        *EVENT_COLS, event_time(F.col("ts")).alias("event_time"))


def tumbling_window(spark: SparkSession, tables_dir: str, size_s: int = 10) -> DataFrame:
    return with_tumbling_window(valid_events(spark, tables_dir), size_s).select(
        "seq", "id", "window_start", "window_end")


def tumbling_sum(spark: SparkSession, tables_dir: str, size_s: int = 10) -> DataFrame:
    """Window sums with nothing dropped as late."""
    return window_sums(valid_events(spark, tables_dir), size_s, unique_order=True)


def watermark_bounded(spark: SparkSession, tables_dir: str, delay_s: float = 2.0) -> DataFrame:
    marked = with_max_ts_before(valid_events(spark, tables_dir),
                                bounds_from=arrival_bounds(spark, tables_dir))
    return marked.select("seq", F.timestamp_millis(bounded_ms(F.col(MAX_BEFORE), delay_s))
                         .alias("watermark"))


def watermark_max_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    marked = with_max_ts_before(valid_events(spark, tables_dir),
                                bounds_from=arrival_bounds(spark, tables_dir))
    return marked.select("seq", F.timestamp_millis(max_seen_ms(F.col(MAX_BEFORE)))
                         .alias("watermark"))


def watermark_periodic(spark: SparkSession, tables_dir: str, interval_s: float = 5.0,
                       delay_s: float = 2.0) -> DataFrame:
    marked = with_periodic_max_before(valid_events(spark, tables_dir), interval_s=interval_s)
    return marked.select("seq", F.timestamp_millis(bounded_ms(F.col(MAX_BEFORE), delay_s))
                         .alias("watermark"))


def drop_late(spark: SparkSession, tables_dir: str, delay_s: float = 2.0) -> DataFrame:
    marked = late_marked(valid_events(spark, tables_dir), delay_s,
                         bounds_from=arrival_bounds(spark, tables_dir))
    return marked.filter(~F.col("late")).select(*EVENT_COLS)


def late_rows_side_output(spark: SparkSession, tables_dir: str, delay_s: float = 2.0,
                          side_table: str | None = None) -> DataFrame:
    """The lines a window job drops as late, with the watermark that rejected each, written to
    ``side_table``."""
    side_table = side_table or f"{run_dir(spark, 'late-lines')}/late"
    marked = late_marked(valid_events(spark, tables_dir), delay_s,
                         bounds_from=arrival_bounds(spark, tables_dir))
    marked.filter(F.col("late")).select(
        *EVENT_COLS, "window_start", F.timestamp_millis("watermark_ms").alias("watermark")
    ).write.parquet(side_table)
    return spark.read.parquet(side_table)


def late_rows_per_key(spark: SparkSession, tables_dir: str, delay_s: float = 2.0) -> DataFrame:
    marked = late_marked(valid_events(spark, tables_dir), delay_s,
                         bounds_from=arrival_bounds(spark, tables_dir))
    per_id = marked.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("late"), 1)).alias("late"))
    return per_id.withColumn("late_share", F.col("late") / F.col("lines"))


def late_rows_per_feed(spark: SparkSession, tables_dir: str, delay_s: float = 2.0) -> DataFrame:
    """Per connection (feed): valid lines, late lines and the late share, to find slow feeds."""
    marked = late_marked(valid_events(spark, tables_dir), delay_s,
                         bounds_from=arrival_bounds(spark, tables_dir))
    per_feed = marked.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("late"), 1)).alias("late"))
    return per_feed.withColumn("late_share", F.col("late") / F.col("lines"))


def window_sum_corrections(spark: SparkSession, tables_dir: str, size_s: int = 10,
                           delay_s: float = 2.0) -> DataFrame:
    """Windows whose sum the late-line rule changed: the emitted sum next to the full sum.

    One row per device window with at least one late line: ``kept_value`` is what the window
    job emits (null when every line was late), ``full_value`` the sum with the late lines,
    ``late_lines`` / ``late_value`` what was dropped.
    """
    marked = late_marked(valid_events(spark, tables_dir), delay_s, size_s,
                         bounds_from=arrival_bounds(spark, tables_dir))
    value = F.col("value").cast("long")
    per_window = marked.groupBy("id", "_wstart").agg(
        F.sum(F.when(~F.col("late"), value)).alias("kept_value"),
        F.sum(value).alias("full_value"),
        F.count(F.when(F.col("late"), 1)).alias("late_lines"),
        F.sum(F.when(F.col("late"), value)).alias("late_value"))
    return per_window.filter(F.col("late_lines") > 0).select(
        "id", F.timestamp_seconds("_wstart").alias("window_start"),
        "kept_value", "full_value", "late_lines", "late_value")


def lateness_histogram(spark: SparkSession, tables_dir: str, max_delay_s: int = 10,
                       size_s: int = 10) -> DataFrame:
    """Late lines for every tolerated delay 0..max_delay_s, from one pass over the data.

    With delay ``d`` a line is late when ``max_before - window_end >= d`` (seconds), so each
    delay's count is one conditional sum in a single global aggregate.
    """
    marked = with_tumbling_window(
        with_max_ts_before(valid_events(spark, tables_dir),
                           bounds_from=arrival_bounds(spark, tables_dir)), size_s)
    slack = F.col(MAX_BEFORE) - (F.col("_wstart") + size_s)
    sums = marked.agg(*[F.count(F.when(slack >= d, 1)).alias(f"d{d}")
                        for d in range(max_delay_s + 1)])
    pairs = ", ".join(f"{d}, d{d}" for d in range(max_delay_s + 1))
    return sums.selectExpr(f"stack({max_delay_s + 1}, {pairs}) as (delay_s, late)").select(
        F.col("delay_s").cast("int"), F.col("late").cast("long"))


def _sums_after_drop(events: DataFrame, mode: str, delay_s: float = 2.0,
                     size_s: int = 10, bounds_from: DataFrame | None = None) -> DataFrame:
    marked = late_marked(events, delay_s, size_s, mode=mode, bounds_from=bounds_from)
    return window_sums(marked.filter(~F.col("late")), size_s, unique_order=True)


def tumbling_sum_no_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sums_after_drop(valid_events(spark, tables_dir), "max_seen",
                            bounds_from=arrival_bounds(spark, tables_dir))


def tumbling_sum_periodic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sums_after_drop(valid_events(spark, tables_dir), "periodic")


def event_window_sum_job(spark: SparkSession, tables_dir: str, size_s: int = 10,
                         delay_s: float = 2.0, base: str | None = None) -> DataFrame:
    """The flagship window job on a clean feed: any invalid line fails the whole job.

    Below ``base``, ``sums`` has the result and ``printed`` the same as lines of text.
    """
    base = base or run_dir(spark, "window-job")
    events = parse_strict(event_lines(spark, tables_dir)).select(*EVENT_COLS)
    _sums_after_drop(events, "bounded", delay_s, size_s).write.parquet(f"{base}/sums")
    sums = spark.read.parquet(f"{base}/sums")
    sums.select(event_line(F.col("id"), F.col("ts"), F.col("value"))).write.text(f"{base}/printed")
    return sums


def event_window_sum_lenient(spark: SparkSession, tables_dir: str, size_s: int = 10,
                             delay_s: float = 2.0, base: str | None = None) -> DataFrame:
    """The flagship window job for dirty feeds: invalid lines are quarantined, not fatal.

    Below ``base``, ``windows`` has the sums with the number of late lines dropped from each,
    ``counters`` the total of late lines (``name, value``), and ``quarantine`` the invalid lines
    with a reason.
    """
    base = base or run_dir(spark, "window-job")
    events, rejects = parse_lenient(event_lines(spark, tables_dir))
    rejects.select("seq", "value", "reason").write.parquet(f"{base}/quarantine")
    marked = late_marked(events, delay_s, size_s, bounds_from=arrival_bounds(spark, tables_dir))
    kept = ~F.col("late")
    per_window = marked.groupBy("id", "_wstart").agg(
        F.min_by("ts", F.when(kept, F.col("seq"))).alias("ts"),
        F.sum(F.when(kept, F.col("value").cast("long"))).alias("value"),
        F.count(F.when(F.col("late"), 1)).alias("late_lines"))
    per_window.select("id", F.timestamp_seconds("_wstart").alias("window_start"),
                      F.timestamp_seconds(F.col("_wstart") + size_s).alias("window_end"),
                      "ts", "value", "late_lines").write.parquet(f"{base}/windows")
    windows = spark.read.parquet(f"{base}/windows")
    windows.agg(F.lit("late_lines").alias("name"),
                F.coalesce(F.sum("late_lines"), F.lit(0)).alias("value")
                ).write.parquet(f"{base}/counters")
    # A window of late lines only has no sum.
    return windows.where("value is not null").drop("late_lines")


def window_fire_points(spark: SparkSession, tables_dir: str, size_s: int = 10,
                       delay_s: int = 2) -> DataFrame:
    """For each window of the lenient job, the ``seq`` of the line whose arrival closes it.

    A window ending at ``E`` closes at the first line (any id) with ``ts >= E + delay``: the
    minimum ``seq`` over lines with ``ts`` at or above that threshold. Thresholds and
    distinct ``ts`` values are merged into one table ordered by descending ``ts``, where a
    running minimum of ``seq`` gives every threshold its answer.
    """
    shared_dir(spark)  # checkpoints below go to the shared checkpoint folder
    events = valid_events(spark, tables_dir)
    # The window list and the merged threshold table are small aggregates that are read more
    # than once below; checkpointing them (to the shared checkpoint folder) runs the heavy
    # pipeline that produces them only once.
    windows = _sums_after_drop(events, "bounded", float(delay_s), size_s,
                               bounds_from=arrival_bounds(spark, tables_dir)).select(
        "id", "window_start",
        (F.unix_seconds("window_start") + size_s + delay_s).alias("_threshold")).checkpoint()
    per_ts = events.groupBy(F.col("ts").cast("long").alias("_t")).agg(F.min("seq").alias("_seq"))
    thresholds = windows.select(F.col("_threshold").alias("_t")).distinct()
    merged = (per_ts.select((-F.col("_t")).alias("_neg"), F.lit(0).alias("_kind"), "_seq")
              .unionByName(thresholds.select((-F.col("_t")).alias("_neg"),
                                             F.lit(1).alias("_kind"),
                                             F.lit(None).cast("long").alias("_seq")))
              ).checkpoint()
    fired = running_aggregate(merged, [], ["_neg", "_kind"],
                              [RunningAgg("fire_seq", "min", "_seq")])
    answers = fired.filter(F.col("_kind") == 1).select(
        (-F.col("_neg")).alias("_threshold"), "fire_seq")
    return windows.join(answers, "_threshold", "left").select("id", "window_start", "fire_seq")


def running_sum(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """Per device in arrival order: running 64-bit sum, with the device's first ``ts``."""
    events = valid_events(spark, tables_dir).select(*EVENT_COLS)
    kwargs.setdefault("bounds_from", arrival_bounds(spark, tables_dir))
    out = running_aggregate(events, ["id"], ["seq"],
                            [RunningAgg("_sum", "sum", "value"),
                             RunningAgg("_first_ts", "first", "ts")], **kwargs)
    return out.select("seq", "id", F.col("_first_ts").alias("ts"),
                      F.col("_sum").cast("long").alias("value"))


def running_first(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """Keep-first reduce: every line re-emits its device's first line (not deduplication)."""
    events = valid_events(spark, tables_dir).select(*EVENT_COLS)
    kwargs.setdefault("bounds_from", arrival_bounds(spark, tables_dir))
    out = running_aggregate(events, ["id"], ["seq"],
                            [RunningAgg("_first_ts", "first", "ts"),
                             RunningAgg("_first_value", "first", "value")], **kwargs)
    return out.select("seq", "id", F.col("_first_ts").alias("ts"),
                      F.col("_first_value").alias("value"))


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events by (id, ts, value), keeping the first arrival's seq and a copy count."""
    events = valid_events(spark, tables_dir)
    return events.groupBy("id", "ts", "value").agg(
        F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies")).select(
        "seq", "id", "ts", "value", "copies")


def print_sink(spark: SparkSession, tables_dir: str, label: str = "sum result=",
               printed: str | None = None) -> DataFrame:
    """Each valid event rendered as a labelled line of text, and the lines written to
    ``printed``."""
    lines = valid_events(spark, tables_dir).select(
        "seq", event_line(F.col("id"), F.col("ts"), F.col("value"), label).alias("line"))
    lines.select("line").write.text(printed or f"{run_dir(spark, 'printed')}/lines")
    return lines


def approx_window_sum_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: exact window count and approximate median / 95th percentile of sums."""
    sums = tumbling_sum(spark, tables_dir)
    return quantiles(sums, ["id"], "value", [0.5, 0.95], ["p50", "p95"])


def device_activity_sessions(spark: SparkSession, tables_dir: str, gap_s: int = 60) -> DataFrame:
    """When each device was up, and how long it was silent in between."""
    return activity_sessions(valid_events(spark, tables_dir), gap_s)


def device_timeline_filled(spark: SparkSession, tables_dir: str, max_age_s: int = 300) -> DataFrame:
    """Each device's readings as an even ten-second series, carried over short silences."""
    return filled_timeline(valid_events(spark, tables_dir), max_age_s=max_age_s)


def quarantine_repair(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Readings rescued from lines that are invalid only by their formatting.

    Below ``base``, ``events`` has the valid readings and the rescued ones, and the newest version
    of ``quarantine`` the lines that are left. Running it again on the same ``base`` adds nothing.
    """
    base = base or run_dir(spark, "repair")
    events, quarantine = f"{base}/events", f"{base}/quarantine"
    if tables.latest_before(quarantine) is None:
        valid, rejects = parse_lenient(event_lines(spark, tables_dir).select("seq", "value"))
        tables.write_batch(valid.select(*EVENT_COLS), events, "valid")
        tables.write_version(rejects, quarantine, 0)
    repaired, left = repair_lines(tables.read_version(spark, quarantine, 0))
    tables.write_batch(repaired, events, "repaired")
    tables.write_version(left, quarantine, 1)
    return spark.read.parquet(tables.batch_dir(events, "repaired"))
