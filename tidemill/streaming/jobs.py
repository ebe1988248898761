"""Restartable streaming jobs over folders of Parquet input files or any other stream.

The ``source`` of a job is a folder, read with an explicit schema, or a streaming DataFrame with
the same columns, such as a subscription to a message bus. Every job keeps its progress in a
checkpoint folder: stopping a job and starting it again on the same checkpoint continues
after the last committed micro-batch, and every sink used here is exactly-once (the built-in
file sink, per-batch folders, versioned tables or the named text sink). Jobs run with
``availableNow`` when given ``until_done=True`` (process what is there, then stop), or return
the started query for continuous operation.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.functions.render import event_line, pair_text
from tidemill.functions.text import decode_utf8, index_text
from tidemill.operators.events import event_time, parse_lenient, with_parsed_fields
from tidemill.operators.running import prefix_max_before
from tidemill.operators.text import tokenize
from tidemill.operators.udf import process_window
from tidemill.sinks import tables
from tidemill.sinks.named_files import named_text_stream, write_named_text
from tidemill.sinks.text_files import hour_bucket
from tidemill.sources import message_log as ml
from tidemill.sources.tables import LINE_SCHEMA, MESSAGE_SCHEMA, SEQ_VALUE_SCHEMA
from tidemill.streaming.stateful import (keep_first_stream, keyed_reduce_stream, rocksdb_state,
                                         running_count_stream, unusual_values_stream)


def read_stream(spark: SparkSession, source: str | DataFrame, schema: T.StructType,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of a folder, schema given, not inferred.

    Files are taken oldest first; new files are picked up while the job runs. A streaming
    DataFrame given as ``source`` is used as it is, with the columns of ``schema``.
    """
    if isinstance(source, DataFrame):
        return source.select(*schema.names)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run(writer, until_done: bool = True, processing_time: str | None = None):
    """Start a configured ``DataStreamWriter``; with ``until_done`` drain the input and stop."""
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_lines(spark: SparkSession, source: str, out: str, checkpoint: str,
                 glob: str | None = None, until_done: bool = True):
    """Line ingestion with the fixed schema ``seq bigint, value string`` into a Parquet table."""
    lines = read_stream(spark, source, SEQ_VALUE_SCHEMA, glob)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return run(writer, until_done)


def parse_with_quarantine(spark: SparkSession, source: str, out: str, quarantine: str,
                          checkpoint: str, glob: str | None = None, until_done: bool = True,
                          max_files_per_trigger: int | None = None):
    """Incremental parse: valid events to ``out``, invalid lines with a reason to ``quarantine``."""
    lines = read_stream(spark, source, LINE_SCHEMA, glob, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        events, rejects = parse_lenient(batch.select("seq", "value"))
        tables.write_batch(events.select("seq", "id", "ts", "value"), out, batch_id)
        tables.write_batch(rejects, quarantine, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return run(writer, until_done)


def reduce_readings(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                    reducer: Callable[[Row, Row], Row], glob: str | None = None,
                    until_done: bool = True, max_files_per_trigger: int | None = None):
    """Fold ``reducer`` over each device's valid readings (``id, ts, value``), emitting every result.

    Results go to a Parquet table (``seq, id, ts, value``), each once across restarts.
    """
    lines = read_stream(spark, source, LINE_SCHEMA, glob, max_files_per_trigger)
    events, _ = parse_lenient(lines.select("seq", "value"))
    results = keyed_reduce_stream(events.select("seq", "id", "ts", "value"), "id", "seq", reducer)
    writer = (results.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    with rocksdb_state(spark):
        return run(writer, until_done)


def unusual_readings(spark: SparkSession, source: str | DataFrame, out: str, checkpoint: str,
                     history: int = 50, factor: float = 6.0, glob: str | None = None,
                     until_done: bool = True, max_files_per_trigger: int | None = None):
    """Report valid readings far from what their device sent just before, each once.

    See :func:`tidemill.streaming.stateful.unusual_values_stream`. Reports are a Parquet table
    (``seq, id, ts, value, usual, spread``).
    """
    lines = read_stream(spark, source, LINE_SCHEMA, glob, max_files_per_trigger)
    events, _ = parse_lenient(lines.select("seq", "value"))
    reports = unusual_values_stream(events.select("seq", "id", "ts", "value"), "id", "seq", "value",
                                    history, factor)
    writer = (reports.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    with rocksdb_state(spark):
        return run(writer, until_done)


def running_word_count(spark: SparkSession, source: str, out: str, checkpoint: str,
                       printed: str | None = None, glob: str | None = None,
                       until_done: bool = True, max_files_per_trigger: int | None = None):
    """Running word count: every token emits ``n``, its word's count so far, never restarting.

    The count of each word is kept in the checkpoint's state store, where a micro-batch reads and
    writes only the words it has. Rows go to per-batch folders of ``out``; with ``printed`` each
    row is also written as the text ``(word,n)``.
    """
    lines = read_stream(spark, source, SEQ_VALUE_SCHEMA, glob, max_files_per_trigger)
    counted = running_count_stream(tokenize(lines).select("seq", "pos", "word"), "word",
                                   ["seq", "pos"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not printed:
            tables.write_batch(batch, out, batch_id)
            return
        rows = batch.persist()
        try:
            tables.write_batch(rows, out, batch_id)
            text = rows.select(pair_text(F.col("word"), F.col("n")).alias("value"))
            tables.write_batch(text, printed, batch_id, fmt="text")
        finally:
            rows.unpersist()

    writer = counted.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    with rocksdb_state(spark):
        return run(writer, until_done)


def window_sum_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                      size_s: int = 10, delay_s: int = 2, glob: str | None = None,
                      until_done: bool = True, max_files_per_trigger: int | None = None):
    """The window sum as a stream: each window is emitted once, when the watermark closes it.

    Spark advances the watermark between micro-batches, so a window closes one batch after
    the line that passes its end; windows still open when the input stops are not emitted.
    """
    lines = read_stream(spark, source, LINE_SCHEMA, glob, max_files_per_trigger)
    events, _ = parse_lenient(lines.select("seq", "value"))
    timed = events.withColumn("event_time", event_time(F.col("ts")))
    sums = (timed.withWatermark("event_time", f"{delay_s} seconds")
            .groupBy("id", F.window("event_time", f"{size_s} seconds").alias("w"))
            .agg(F.min_by("ts", "seq").alias("ts"),
                 F.sum(F.col("value").cast("long")).alias("value"))
            .select("id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "ts", "value"))
    writer = (sums.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return run(writer, until_done)


def merge_word_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                      glob: str | None = None, until_done: bool = True,
                      max_files_per_trigger: int | None = None):
    """Keep a table of current word counts by merging each micro-batch's counts into it."""
    lines = read_stream(spark, source, SEQ_VALUE_SCHEMA, glob, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        increment = tokenize(batch).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        base = tables.latest_before(table, batch_id)
        if base is not None:
            increment = increment.unionByName(tables.read_version(spark, table, base))
        merged = increment.groupBy("word").agg(F.sum("count").cast("long").alias("count"))
        tables.write_version(merged, table, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return run(writer, until_done)


def upsert_window_sums(spark: SparkSession, source: str, table: str, quarantine: str,
                       checkpoint: str, size_s: int = 10, glob: str | None = None,
                       until_done: bool = True, max_files_per_trigger: int | None = None):
    """Maintain per-device window sums by upserting each micro-batch; nothing is dropped.

    The table keeps ``first_seq`` beside ``ts`` so a later increment never changes ``ts``.
    """
    lines = read_stream(spark, source, LINE_SCHEMA, glob, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        events, rejects = parse_lenient(batch.select("seq", "value"))
        tables.write_batch(rejects, quarantine, batch_id)
        start = F.col("ts").cast("long") - F.pmod(F.col("ts").cast("long"), F.lit(size_s))
        increment = events.groupBy("id", start.alias("_wstart")).agg(
            F.min("seq").alias("first_seq"), F.min_by("ts", "seq").alias("ts"),
            F.sum(F.col("value").cast("long")).alias("value"))
        base = tables.latest_before(table, batch_id)
        if base is not None:
            old = tables.read_version(spark, table, base).select(
                "id", F.unix_seconds("window_start").alias("_wstart"), "first_seq", "ts", "value")
            increment = increment.unionByName(old)
        merged = increment.groupBy("id", "_wstart").agg(
            F.min("first_seq").alias("first_seq"), F.min_by("ts", "first_seq").alias("ts"),
            F.sum("value").cast("long").alias("value"))
        tables.write_version(merged.select(
            "id", F.timestamp_seconds("_wstart").alias("window_start"),
            F.timestamp_seconds(F.col("_wstart") + size_s).alias("window_end"),
            "ts", "value", "first_seq"), table, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return run(writer, until_done)


def resume_log(spark: SparkSession, source: str, positions: DataFrame, topics: str, group: str,
               out: str, commits: str, checkpoint: str, printed: str | None = None,
               glob: str | None = None, until_done: bool = True,
               max_files_per_trigger: int | None = None, processing_time: str = "10 minutes"):
    """Consume archived log files from the group's positions, decode values, commit positions.

    ``positions`` (``topic, partition, position``) says where the group starts. Which offsets
    the job has read since is kept in a versioned table beside the output (``<out>/_read``),
    tied to the micro-batches of the checkpoint, so a restart resumes from the job's own state
    and files may arrive in any order: every message from the start on is read exactly once.
    After each micro-batch the positions of the partitions it read, which never move back, are
    appended to the ``commits`` history with the commit time. With ``printed``, values are also
    written there as lines of text. With ``until_done=False`` the job goes on, takes up new
    partitions as they come, and records its progress every ``processing_time``.
    """
    log = read_stream(spark, source, MESSAGE_SCHEMA, glob, max_files_per_trigger)
    subscribed = log.filter(F.col("topic").isin(ml.topic_names(topics)))
    state = f"{out}/_read"
    seed = ml.nothing_read(positions)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        base = tables.latest_before(state, batch_id)
        current = tables.read_version(spark, state, base) if base is not None else seed
        fresh = ml.unread(batch, current).persist()
        try:
            values = ml.decode_values(fresh)
            tables.write_batch(values, out, batch_id)
            if printed:
                text = values.select(F.coalesce("value", F.lit("null")).alias("value"))
                tables.write_batch(text, printed, batch_id, fmt="text")
            read = ml.mark_read(current, fresh)
            reached = read.groupBy("topic", "partition").agg(
                F.max("next_offset").alias("next_offset"))
            advanced = ml.next_commits(fresh, group).drop("next_offset").join(
                reached, ["topic", "partition"])
            tables.write_batch(advanced.withColumn("committed_at", F.current_timestamp()),
                               commits, batch_id)
            tables.write_version(read, state, batch_id)
        finally:
            fresh.unpersist()

    writer = subscribed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        each_batch)
    return run(writer, until_done, processing_time=processing_time)


def archive_lines(spark: SparkSession, source: str, out: str, checkpoint: str,
                  glob: str | None = None, until_done: bool = True,
                  max_files_per_trigger: int | None = None, **sink_options):
    """Archive received lines into hourly folders (by arrival) of named, rolling text files."""
    lines = read_stream(spark, source, LINE_SCHEMA, glob, max_files_per_trigger)
    bucket = F.concat(F.lit("bucket="), hour_bucket(F.col("arrived_at")))
    rows = lines.select(bucket.alias("bucket"),
                        F.col("value").alias("line"))
    return run(named_text_stream(rows, out, checkpoint, **sink_options), until_done)


def archive_messages(spark: SparkSession, source: str, out: str, checkpoint: str,
                     topics: str | None = None, glob: str | None = None,
                     until_done: bool = True, max_files_per_trigger: int | None = None,
                     **sink_options):
    """Archive decoded message values into ``topic=<t>/hour=<yyyy-MM-dd HH>`` text folders.

    Every partition is read from its earliest archived offset. As in :func:`resume_log`, the
    job keeps which offsets it has read (``<out>/_read``), so files may arrive in any order and
    a later copy of a message already archived is skipped. Each
    micro-batch's files are published once (see :mod:`tidemill.sinks.named_files`).
    """
    log = read_stream(spark, source, MESSAGE_SCHEMA, glob, max_files_per_trigger)
    if topics:
        log = log.filter(F.col("topic").isin(ml.topic_names(topics)))
    state = f"{out}/_read"
    empty = spark.createDataFrame([], ml.READ_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        base = tables.latest_before(state, batch_id)
        current = tables.read_version(spark, state, base) if base is not None else empty
        fresh = ml.unread(batch, current).persist()
        try:
            rows = fresh.select(
                F.concat(F.lit("topic="), F.col("topic"), F.lit("/hour="),
                         hour_bucket(F.col("timestamp"))).alias("bucket"),
                decode_utf8(F.col("value")).alias("line")).filter(F.col("line").isNotNull())
            write_named_text(rows, out, batch_id=batch_id, **sink_options)
            tables.write_version(ml.mark_read(current, fresh), state, batch_id)
        finally:
            fresh.unpersist()

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return run(writer, until_done)


def write_paced(records: DataFrame, folder: str, rows_per_second: int) -> None:
    """Write ``seq, value`` records, numbered from 0, as one file for each second of a paced stream."""
    second = F.floor(F.col("seq") / rows_per_second).alias("second")
    (records.select("*", second).repartition("second").sortWithinPartitions("second", "seq")
     .write.mode("append").partitionBy("second").parquet(folder))


def paced_records(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The files of :func:`write_paced` as a stream of one file for each micro-batch.

    On a one-second processing-time trigger no more than ``rows_per_second`` records pass per
    second. A restarted query goes on after the last committed file.
    """
    paced = T.StructType([*schema, T.StructField("second", T.LongType())])
    return read_stream(spark, folder, paced, max_files_per_trigger=1).drop("second")


def archive_records(records: DataFrame, out: str, checkpoint: str, until_done: bool = True,
                    processing_time: str = "1 second", **sink_options):
    """Durable archive of generated records into hourly folders by processing time.

    ``records`` is a stream of ``seq, value`` (e.g. :func:`paced_records`). Each record
    becomes one text line in a folder named ``yyyy-MM-dd HH`` for the hour (session time zone) it
    is written, in named, rolling part files. With ``until_done=False`` the job
    runs on a ``processing_time`` trigger, which is also its checkpoint interval.
    """
    rows = records.select(hour_bucket(F.current_timestamp(), utc=False).alias("bucket"),
                          F.col("value").alias("line"))
    return run(named_text_stream(rows, out, checkpoint, **sink_options), until_done,
               processing_time=processing_time)


def _close_point(max_ts_s, wstart_s, size_s: int, delay_ms: int):
    """True once a watermark built from ``max_ts_s`` has passed the window's last millisecond."""
    return max_ts_s * 1000 - delay_ms - 1 >= (wstart_s + size_s) * 1000 - 1


def _late_marked(events: DataFrame, carried: int | None, size_s: int, delay_ms: int) -> DataFrame:
    """``events`` with ``_wstart`` and ``_late``: whether the window closed before the line came.

    Each line is judged by the largest event time before it, ``carried`` from earlier
    micro-batches or seen in this one, so results don't depend on where batches are cut.
    """
    ranked = prefix_max_before(events.withColumn("_t", F.col("ts").cast("long")),
                               ["seq"], "_t", "_in_batch")
    before = F.greatest(F.col("_in_batch"), F.lit(carried).cast("long"))
    wstart = F.col("_t") - F.pmod(F.col("_t"), F.lit(size_s))
    return ranked.withColumn("_wstart", wstart).withColumn(
        "_late", F.coalesce(_close_point(before, F.col("_wstart"), size_s, delay_ms),
                            F.lit(False))).drop("_t", "_in_batch")


def _not_flushed(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """``rows`` without the windows that an end-of-input flush has given out."""
    if not tables.committed_versions(root):
        return rows
    flushed = spark.read.parquet(root).select("id", "_wstart")
    return rows.join(flushed, ["id", "_wstart"], "left_anti")


def _merged_windows(events: DataFrame, open_windows: DataFrame | None) -> DataFrame:
    """Sums per ``id, _wstart`` of ``events`` and of windows still open, in a single aggregation."""
    rows = events.select("id", "_wstart", F.col("seq").alias("first_seq"), "ts",
                         F.col("value").cast("long").alias("value"))
    if open_windows is not None:
        rows = rows.unionByName(open_windows)
    return rows.groupBy("id", "_wstart").agg(
        F.min("first_seq").alias("first_seq"), F.min_by("ts", "first_seq").alias("ts"),
        F.sum("value").alias("value"))


def lenient_window_sums_to_text(spark: SparkSession, source: str, out: str, quarantine: str,
                                checkpoint: str, size_s: int = 10, delay_s: int = 2,
                                label: str = "sum result=", glob: str | None = None,
                                until_done: bool = True,
                                max_files_per_trigger: int | None = None):
    """The flagship window job for dirty feeds, run incrementally, printing each result once.

    Late lines are decided per line exactly as in the batch job, whatever the micro-batch
    cuts: the state (``<out>/_state``, a versioned table) carries the largest event time seen
    and the partial sums of windows still open. Each micro-batch computes every line's
    watermark from that carried maximum and the maximum of earlier lines in the batch, adds
    its kept lines to open windows, writes the windows its lines have closed as
    ``sum result=> EventBean{…}`` lines to its own folder of ``out``, and keeps the rest open.
    Windows still open at the end of input are written by :func:`flush_open_windows`; if more
    input comes after that, lines for these windows are late.
    """
    lines = read_stream(spark, source, LINE_SCHEMA, glob, max_files_per_trigger)
    state = f"{out}/_state"
    delay_ms = delay_s * 1000

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        read = batch.select("seq", "value")
        # Kept for the micro-batch, so that lines are read and parsed once; only invalid ones need
        # their text.
        parsed = with_parsed_fields(read).withColumn(
            "line", F.when(F.col("reason").isNotNull(), F.col("line"))).persist()
        try:
            events, rejects = parse_lenient(read, parsed=parsed)
            tables.write_batch(rejects, quarantine, batch_id)
            base = tables.latest_before(f"{state}/max", batch_id)
            carried = None
            open_windows = None
            if base is not None:
                carried = tables.read_version(spark, f"{state}/max", base).first()["max_ts"]
                open_windows = tables.read_version(spark, f"{state}/windows", base)
            marked = _late_marked(events, carried, size_s, delay_ms)
            batch_max = events.agg(F.max(F.col("ts").cast("long"))).first()[0]
            new_max = max(x for x in (carried, batch_max) if x is not None) \
                if (carried is not None or batch_max is not None) else None
            if new_max is None:
                closed_flag = F.lit(False)
            else:
                closed_flag = _close_point(F.lit(new_max).cast("long"), F.col("_wstart"),
                                           size_s, delay_ms)
            merged = _not_flushed(spark, f"{state}/flushed", _merged_windows(
                marked.filter(~F.col("_late")), open_windows)).persist()
            closed = merged.filter(closed_flag)
            text = closed.select(event_line(F.col("id"), F.col("ts"), F.col("value"), label)
                                 .alias("value"))
            tables.write_batch(text, out, batch_id, fmt="text")
            tables.write_version(merged.filter(~closed_flag), f"{state}/windows", batch_id)
            tables.write_version(spark.createDataFrame([(new_max,)], "max_ts long"),
                                 f"{state}/max", batch_id)
            merged.unpersist()
        finally:
            parsed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return run(writer, until_done)


def flush_open_windows(spark: SparkSession, out: str, label: str = "sum result=") -> None:
    """At end of input, write every window the incremental job still holds open (once)."""
    state = f"{out}/_state"
    base = tables.latest_before(f"{state}/max")
    if base is None:
        return
    open_windows = tables.read_version(spark, f"{state}/windows", base)
    if base in tables.committed_versions(f"{state}/flushed"):
        return
    open_windows = _not_flushed(spark, f"{state}/flushed", open_windows)
    text = open_windows.select(event_line(F.col("id"), F.col("ts"), F.col("value"), label)
                               .alias("value"))
    tables.write_batch(text, out, f"{base}-end", fmt="text")
    tables.write_version(open_windows.select("id", "_wstart"), f"{state}/flushed", base)


def stop_after_rows(query, rows: int, poll_seconds: float = 0.5):
    """Let a started query run until it has read at least ``rows`` rows, then stop it.

    For endless sources (generators): started again on its checkpoint, the query goes on from there.
    """
    seen: dict[int, int] = {}
    try:
        while sum(seen.values()) < rows:
            if query.exception() is not None:
                raise query.exception()
            time.sleep(poll_seconds)
            # recentProgress keeps only the latest updates, so rows are kept per batch id.
            for progress in query.recentProgress:
                seen[progress["batchId"]] = progress["numInputRows"]
    finally:
        query.stop()
    return query


def to_message_records(records: DataFrame, topic: str, partitions: int = 1) -> DataFrame:
    """Generated ``seq, value`` records in the message-log layout, ready for a message bus.

    Records without a key are spread over ``partitions`` by index; ``offset`` is the position
    within the partition.
    """
    return records.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.col("seq"), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col("seq") / partitions).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def kafka_sink_stream(messages: DataFrame, bootstrap_servers: str, checkpoint: str):
    """A ``DataStreamWriter`` publishing message rows to a live broker (needs the connector)."""
    return (messages.select("key", "value", "topic").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint))


def generated_to_log(records: DataFrame, topic: str, out: str, checkpoint: str,
                     partitions: int = 1, until_done: bool = True,
                     processing_time: str = "1 second"):
    """Generated records written exactly once, in message-log layout, to a Parquet archive."""
    messages = to_message_records(records, topic, partitions)
    writer = (messages.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return run(writer, until_done, processing_time=processing_time)


def counted_keep_first(spark: SparkSession, records: DataFrame, out: str, counters: str,
                       checkpoint: str, counter: str = "myCounter",
                       printed: str | None = None, until_done: bool = True,
                       processing_time: str = "1 second"):
    """Records counted by a named counter, then keyed by value with a keep-first reduce.

    ``records`` is a stream of ``seq, value``. Each record emits ``seq`` and the value of the
    first record of its key, which the checkpoint's state store keeps. The counter's value for each
    micro-batch is published once to ``counters`` (``name, value`` rows), so summing that table
    gives the total over all batches and restarts. With ``printed``, results are also written there
    as lines of text.
    """
    keyed = records.select("seq", F.col("value").alias("key"), "value")
    firsts = keep_first_stream(keyed, "key", "seq", "value").select("seq", "value")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            tables.write_batch(rows, out, batch_id)
            if printed:
                tables.write_batch(rows.select("value"), printed, batch_id, fmt="text")
            count = spark.createDataFrame([(counter, rows.count())], "name string, value long")
            tables.write_batch(count, counters, batch_id)
        finally:
            rows.unpersist()

    writer = firsts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    with rocksdb_state(spark):
        return run(writer, until_done, processing_time=processing_time)


def counter_total(spark: SparkSession, counters: str) -> DataFrame:
    """The named counters summed over every published micro-batch."""
    return tables.read_batches(spark, counters).groupBy("name").agg(
        F.sum("value").cast("long").alias("value"))


def _last_closed(max_ts_s: int | None, size_s: int, delay_ms: int) -> int:
    """The latest window start that a watermark built from ``max_ts_s`` has closed."""
    return -1 << 62 if max_ts_s is None else (max_ts_s * 1000 - delay_ms) // 1000 - size_s


def _with_window(rows: DataFrame, size_s: int) -> DataFrame:
    return rows.select("seq", "id", "ts", "value",
                       F.timestamp_seconds("_wstart").alias("window_start"),
                       F.timestamp_seconds(F.col("_wstart") + size_s).alias("window_end"))


def process_window_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          fn, schema, size_s: int = 10, delay_s: int = 2,
                          glob: str | None = None, until_done: bool = True,
                          max_files_per_trigger: int | None = None):
    """Call ``fn(key, (start, end), chunks)`` once per device window, when the window closes.

    Valid reading lines wait beside the output (``<out>/_pending``) until the watermark (largest
    event time seen, minus ``delay_s``, minus 1 ms) passes their window's end; then the window's
    records go through :func:`tidemill.operators.udf.process_window` and its rows are published in
    that micro-batch's folder of ``out``. Mark ``fn`` with :func:`tidemill.operators.udf.plain_records`
    where most windows have few records. Lines that come after their window closed are late and
    dropped.

    A waiting line is written once, in files sorted by window, and read once: the watermark closes
    windows in order, so each micro-batch reads the range of windows that it closes and skips all
    other files. :func:`flush_pending_windows` processes what is still open at the end of input.
    """
    lines = read_stream(spark, source, LINE_SCHEMA, glob, max_files_per_trigger)
    pending, max_root = f"{out}/_pending", f"{out}/_max"
    delay_ms = delay_s * 1000

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        events, _ = parse_lenient(batch.select("seq", "value"))
        events = events.select("seq", "id", "ts", "value").persist()
        try:
            base = tables.latest_before(max_root, batch_id)
            carried = (tables.read_version(spark, max_root, base).first()["max_ts"]
                       if base is not None else None)
            batch_max = events.agg(F.max(F.col("ts").cast("long"))).first()[0]
            new_max = max((x for x in (carried, batch_max) if x is not None), default=None)
            closed = _last_closed(new_max, size_s, delay_ms)
            kept = _late_marked(events, carried, size_s, delay_ms).filter(~F.col("_late")).select(
                "seq", "id", "ts", "value", "_wstart")
            ready = kept.filter(F.col("_wstart") <= closed)
            if base is not None:
                before = _last_closed(carried, size_s, delay_ms)
                waited = spark.read.schema(PENDING_SCHEMA).parquet(pending).drop("batch_id")
                ready = ready.unionByName(waited.filter(
                    (F.col("_wstart") > before) & (F.col("_wstart") <= closed)))
            ready = _with_window(_not_flushed(spark, f"{out}/_flushed", ready), size_s)
            tables.write_batch(process_window(ready, "id", "window_start", "window_end", fn,
                                              schema), out, batch_id)
            waiting = kept.filter(F.col("_wstart") > closed)
            tables.write_batch(waiting.repartitionByRange("_wstart").sortWithinPartitions("_wstart"),
                               pending, batch_id)
            tables.write_version(spark.createDataFrame([(new_max,)], "max_ts long"), max_root,
                                 batch_id)
        finally:
            events.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return run(writer, until_done)


PENDING_SCHEMA = "seq long, id string, ts int, value int, _wstart long, batch_id string"


def flush_pending_windows(spark: SparkSession, out: str, fn, schema, size_s: int = 10,
                          delay_s: int = 2) -> None:
    """At end of input, process every window the stream still holds open (once)."""
    base = tables.latest_before(f"{out}/_max")
    if base is None or base in tables.committed_versions(f"{out}/_flushed"):
        return
    closed = _last_closed(tables.read_version(spark, f"{out}/_max", base).first()["max_ts"],
                          size_s, delay_s * 1000)
    waiting = spark.read.schema(PENDING_SCHEMA).parquet(f"{out}/_pending").drop("batch_id").filter(
        F.col("_wstart") > closed)
    waiting = _not_flushed(spark, f"{out}/_flushed", waiting)
    tables.write_batch(process_window(_with_window(waiting, size_s), "id", "window_start",
                                      "window_end", fn, schema), out, f"{base}-end")
    tables.write_version(waiting.select("id", "_wstart").distinct(), f"{out}/_flushed", base)
