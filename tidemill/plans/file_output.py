"""Jobs that write text files and return what a reader of those files sees.

Output goes to a fresh folder under the cluster's shared checkpoint folder unless a location
is given, and is read back from the files, so the result reflects what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.session import run_dir
from tidemill.sinks import named_files, text_files
from tidemill.sources.tables import event_lines, read_table, stream_source
from tidemill.streaming import jobs


def file_sink_rows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every reading line written as one text line; the files read back split at ``\\n``."""
    out = out or f"{run_dir(spark, 'text-rows')}/out"
    text_files.write_lines(event_lines(spark, tables_dir), out, line="value")
    return text_files.read_lines(spark, out)


def file_sink_time_buckets(spark: SparkSession, tables_dir: str,
                           out: str | None = None) -> DataFrame:
    """Reading lines written into one folder per arrival hour (UTC), read back with buckets."""
    out = out or f"{run_dir(spark, 'text-hours')}/out"
    lines = event_lines(spark, tables_dir).withColumn(
        "bucket", text_files.hour_bucket(F.col("arrived_at")))
    text_files.write_lines(lines, out, line="value", bucket="bucket")
    return text_files.read_lines(spark, out, bucketed=True)


def _named_lines(spark: SparkSession, tables_dir: str, out: str, **options) -> DataFrame:
    lines = event_lines(spark, tables_dir).select(
        F.concat(F.lit("bucket="), text_files.hour_bucket(F.col("arrived_at"))).alias("bucket"),
        F.col("value").alias("line"))
    named_files.write_named_text(lines, out, **options)
    return text_files.read_lines(spark, out, bucketed=True, with_file=True)


def file_sink_naming(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Hourly folders of part files named ``learn-…log``: ``bucket, file, line`` per line."""
    out = out or f"{run_dir(spark, 'named-text')}/out"
    return _named_lines(spark, tables_dir, out)


def file_sink_rolling(spark: SparkSession, tables_dir: str, out: str | None = None,
                      max_part_bytes: int = named_files.DEFAULT_MAX_PART_BYTES,
                      rollover_seconds: float = named_files.DEFAULT_ROLLOVER_SECONDS) -> DataFrame:
    """Part files rolled at ``max_part_bytes`` or ``rollover_seconds``: one row per file."""
    out = out or f"{run_dir(spark, 'rolling-text')}/out"
    lines = _named_lines(spark, tables_dir, out, max_part_bytes=max_part_bytes,
                         rollover_seconds=rollover_seconds)
    return lines.groupBy("bucket", "file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"))


def events_hourly_file_sink(spark: SparkSession, tables_dir: str,
                            out: str | None = None) -> DataFrame:
    """Shared events' ids as text lines in hourly folders by event time, written by a stream.

    The stream reads the events table from its folder, so each run needs its own output and
    checkpoint folders.
    """
    base = out or run_dir(spark, "event-hours")
    schema = read_table(spark, tables_dir, "events").schema
    stream = jobs.read_stream(spark, stream_source(tables_dir, "events"), schema)
    # ``ts`` is stored without a zone and means UTC: its own wall clock is the bucket.
    rows = stream.select(
        F.col("event_id").cast("string").alias("line"),
        F.date_format(F.col("ts").cast("timestamp_ntz"), text_files.HOUR_FORMAT).alias("bucket"))
    jobs.run(text_files.lines_stream(rows, f"{base}/out", f"{base}/checkpoint", bucket="bucket"))
    return text_files.read_lines(spark, f"{base}/out", bucketed=True)

