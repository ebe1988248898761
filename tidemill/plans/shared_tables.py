"""Jobs that derive their input from the shared ``events`` and ``documents`` tables.

``readings`` turns events into timed device readings: time is compressed (ten minutes of
event time become one second) so that 10-second windows hold several readings, and every
seventh event is moved back in time so that some readings arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import int_div
from tidemill.operators.text import split_lines, tokenize, word_counts
from tidemill.operators.watermarks import late_marked
from tidemill.operators.windows import window_sums
from tidemill.sources.tables import read_table, shared_events

# Epoch seconds of 2024-01-01T00:00:00Z, the start of the events table's time range.
READINGS_EPOCH_S = 1704067200


def readings(events: DataFrame) -> DataFrame:
    """``seq, id, ts, value`` readings built from shared events (``ts`` as a UTC instant)."""
    eid = F.col("event_id")
    jitter = F.when(eid % 7 == 0, eid % 13).otherwise(F.lit(0))
    minutes10 = int_div(F.unix_seconds("ts") - F.lit(READINGS_EPOCH_S), 600)
    ts = (minutes10 + 20 - jitter).cast("int")
    return events.select(
        eid.alias("seq"),
        F.col("event_type").alias("id"),
        ts.alias("ts"),
        F.floor("value").cast("int").alias("value"))


def flagship_readings_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings summed per event type and 10-second window, nothing dropped."""
    sums = window_sums(readings(shared_events(spark, tables_dir)), 10, with_end=False)
    return sums.select("id", "window_start", "ts", "value")


def readings_drop_late(spark: SparkSession, tables_dir: str, delay_s: float = 2.0) -> DataFrame:
    """Readings summed per window after dropping those that arrive after their window closed."""
    marked = late_marked(readings(shared_events(spark, tables_dir)), delay_s)
    sums = window_sums(marked.filter(~F.col("late")), 10, with_end=False)
    return sums.select("id", "window_start", "ts", "value")


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over documents split into lines and tokenized like received text lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lines = split_lines(docs, "text", "doc_id")
    return word_counts(tokenize(lines, "line", keep=("doc_id", "line_no")))
