"""Readers for the raw input tables, each with an explicit schema.

Nothing is inferred from data: a reader states the columns it needs, so Spark prunes every
other column at the Parquet scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The minimal schema of a line source: arrival order and the raw text.
SEQ_VALUE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source(tables_dir: str, name: str) -> str:
    """A table's path for a stream reader, which takes single files only by a pattern."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(tables_dir, "event_lines"))


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(tables_dir, "text_lines"))


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, "message_log"))


def committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(table_path(tables_dir, "committed_offsets"))


def shared_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared ``events`` table with ``ts`` (stored without a zone) read as a UTC instant."""
    df = read_table(spark, tables_dir, "events")
    wall = F.col("ts").cast("timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    # Re-express the UTC wall clock in the session zone, whose cast then yields the instant.
    return df.withColumn("ts", F.convert_timezone(F.lit("UTC"), F.lit(zone), wall)
                         .cast("timestamp"))
