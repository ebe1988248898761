"""Stream jobs that keep tables and logs up to date from any stream of lines or messages.

Each takes a streaming DataFrame (files, a socket or a message bus) and writes below ``out``:
results in one folder per micro-batch, state in versioned tables. A replayed or restarted
micro-batch neither repeats nor loses anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.functions.text import decode_utf8
from tidemill.operators.devices import alarm_changes, alarm_signals
from tidemill.operators.events import parse_lenient
from tidemill.sinks import tables
from tidemill.sinks.paths import filesystem
from tidemill.sources import message_log as ml
from tidemill.streaming.jobs import run


def alarm_log(lines: DataFrame, out: str, checkpoint: str, high: int = 1000, low: int = 500,
              until_done: bool = True):
    """Raise a device's alarm at a value of ``high`` or more, clear it below ``low``.

    Lines (``seq, value``) count in the order of ``seq``, and each micro-batch holds later ones
    than those before it. Changes are in the folders of ``<out>/changes``.
    """
    state = f"{out}/last-signals"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        base = tables.latest_before(state, batch_id)
        last = None if base is None else tables.read_version(batch.sparkSession, state, base)
        # Kept for the micro-batch, so that its lines are read and parsed once for all that follows.
        # The signals are told from what is kept: their filter would parse a line again.
        events = parse_lenient(batch.select("seq", "value"))[0].persist()
        try:
            signals = alarm_signals(events, high, low)
            tables.write_batch(alarm_changes(signals, last), f"{out}/changes", batch_id)
            seen = signals.select("id", "signal")
            seen = seen if last is None else seen.unionByName(last)
            tables.write_version(seen.groupBy("id").agg(F.max("signal").alias("signal")), state,
                                 batch_id)
        finally:
            events.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return run(writer, until_done)


def latest_by_key(messages: DataFrame, out: str, checkpoint: str, topic: str,
                  until_done: bool = True):
    """Keep, per partition and key of ``topic``, the message with the largest offset.

    Messages may come in any order and more than once. Deletion markers (null values) stay in
    the table, so that an older document that comes later doesn't bring its key back;
    :func:`documents_in_force` leaves them out.
    """
    keyed = messages.where((F.col("topic") == topic) & F.col("key").isNotNull())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("partition", "key", "offset", "timestamp", "value")
        base = tables.latest_before(out, batch_id)
        if base is not None:
            rows = rows.unionByName(tables.read_version(batch.sparkSession, out, base))
        newest = rows.groupBy("partition", "key").agg(
            F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("m"))
        tables.write_version(newest.select("partition", "key", "m.*"), out, batch_id)

    writer = keyed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return run(writer, until_done)


def documents_in_force(spark: SparkSession, table: str) -> DataFrame:
    """The current documents of a table kept by :func:`latest_by_key`, as text."""
    return tables.read_latest(spark, table).where("value is not null").select(
        "partition", "offset", decode_utf8(F.col("key")).alias("key"), "timestamp",
        decode_utf8(F.col("value")).alias("value"))


VERSIONS = ("partition int, key binary, offset long, timestamp timestamp, value binary, "
            "replaced_at timestamp, batch_id long")


def _versions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """Every message once, as the last micro-batch (of those ``before`` one) left it."""
    rows = spark.read.schema(VERSIONS).parquet(table)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    last = F.max_by(F.struct("key", "timestamp", "value", "replaced_at"), "batch_id")
    return rows.groupBy("partition", "offset").agg(last.alias("m")).select(
        "partition", "offset", "m.*")


def history_by_key(messages: DataFrame, out: str, checkpoint: str, topic: str,
                   until_done: bool = True):
    """Keep every message of ``topic`` with the time at which its key's next message replaced it.

    Messages may come in any order and more than once; one that comes late splits the period it
    falls into. A micro-batch looks up the messages of its own keys only, and appends new ones and
    those whose period has changed, at most one for each new message.
    :func:`document_history` reads the table.
    """
    fs, folder = filesystem(out)
    fs.create_dir(folder, recursive=True)
    keyed = messages.where((F.col("topic") == topic) & F.col("key").isNotNull())
    in_order = Window.partitionBy("partition", "key").orderBy("offset")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("partition", "key", "offset", "timestamp", "value",
                           F.lit(None).cast("timestamp").alias("replaced_at"),
                           F.lit(False).alias("known"))
        known = (_versions(batch.sparkSession, out, batch_id).withColumn("known", F.lit(True))
                 .join(new.select("partition", "key").distinct(), ["partition", "key"], "left_semi"))
        rows = (known.unionByName(new).groupBy("partition", "key", "offset")
                .agg(F.first("timestamp").alias("timestamp"), F.first("value").alias("value"),
                     F.max("replaced_at").alias("before"), F.max("known").alias("known"))
                .withColumn("replaced_at", F.lead("timestamp").over(in_order)))
        changed = rows.where(~F.col("known") | ~F.col("replaced_at").eqNullSafe(F.col("before")))
        tables.write_batch(changed.drop("before", "known"), out, batch_id)

    writer = keyed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return run(writer, until_done)


def document_history(spark: SparkSession, table: str) -> DataFrame:
    """All documents of a table kept by :func:`history_by_key`, as text, each with the time from
    which it was in force and that of the next document or deletion marker, if there is one."""
    return _versions(spark, table).where("value is not null").select(
        "partition", "offset", decode_utf8(F.col("key")).alias("key"),
        decode_utf8(F.col("value")).alias("value"), F.col("timestamp").alias("valid_from"),
        F.col("replaced_at").alias("valid_to"))


def publish_readings(lines: DataFrame, out: str, checkpoint: str, topic: str = "plant.clean",
                     partitions: int = 8, until_done: bool = True):
    """Publish valid reading lines to a new ``topic`` as messages keyed by device.

    A device's lines share a partition and keep their order; offsets have no gaps. Lines
    (``seq, value``) come in the order of ``seq`` from one micro-batch to the next. Messages go to
    ``<out>/messages`` and invalid lines with a reason to ``<out>/quarantine``.
    """
    ends = f"{out}/ends"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        raw = batch.select("seq", "value", F.col("value").alias("text"))
        events, rejects = parse_lenient(raw)
        tables.write_batch(rejects.drop("text"), f"{out}/quarantine", batch_id)
        numbered = ml.numbered_log(
            events.select("seq", F.lit(topic).alias("topic"),
                          F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int")
                          .alias("partition"),
                          F.col("id").cast("binary").alias("key"),
                          F.col("text").cast("binary").alias("value")),
            "topic", "partition", ["seq"])
        base = tables.latest_before(ends, batch_id)
        old = None if base is None else tables.read_version(batch.sparkSession, ends, base)
        if old is not None:
            numbered = numbered.join(F.broadcast(old), "partition", "left").withColumn(
                "offset", F.col("offset") + F.coalesce("end", F.lit(0))).drop("end")
        tables.write_batch(numbered.select("seq", "topic", "partition", "offset", "key", "value"),
                           f"{out}/messages", batch_id)
        published = batch.sparkSession.read.parquet(tables.batch_dir(f"{out}/messages", batch_id))
        new = published.select("partition", (F.col("offset") + 1).alias("end"))
        new = new if old is None else new.unionByName(old)
        tables.write_version(new.groupBy("partition").agg(F.max("end").alias("end")), ends,
                             batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return run(writer, until_done)
