"""Jobs over the archived message log and the consumer groups' commit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import decode_utf8
from tidemill.operators.events import parse_lenient
from tidemill.operators.running import RunningAgg, running_aggregate
from tidemill.operators.text import tokenize, word_counts
from tidemill.operators.windows import window_sums
from tidemill.session import run_dir
from tidemill.sinks import tables
from tidemill.sources import message_log as ml
from tidemill.sources.tables import (committed_offsets, message_log, shared_events,
                                     stream_source)
from tidemill.streaming import jobs

DEFAULT_GROUP = "ingest-main"
DEFAULT_TOPICS = "plant.readings,chat.lines"
READINGS_TOPIC = "plant.readings"
CHAT_TOPIC = "chat.lines"


def kafka_subscribe(spark: SparkSession, tables_dir: str,
                    topics: str = READINGS_TOPIC) -> DataFrame:
    return ml.subscribe(message_log(spark, tables_dir), topics)


def kafka_decode_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.decode_values(ml.distinct_messages(message_log(spark, tables_dir)))


def kafka_resume_offsets(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP,
                         topics: str = DEFAULT_TOPICS) -> DataFrame:
    log = message_log(spark, tables_dir).filter(F.col("topic").isin(ml.topic_names(topics)))
    positions = ml.positions_in_force(committed_offsets(spark, tables_dir), group)
    return ml.distinct_messages(ml.resume(log, positions))


def kafka_commit_offsets(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP,
                         topics: str = DEFAULT_TOPICS, history: str | None = None) -> DataFrame:
    """The group's new commits after a resumed read, appended to ``history`` with their time."""
    history = history or f"{run_dir(spark, 'commits')}/history"
    commits = ml.next_commits(kafka_resume_offsets(spark, tables_dir, group, topics), group)
    return ml.append_commits(commits, history)


def kafka_consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.consumer_lag(message_log(spark, tables_dir), committed_offsets(spark, tables_dir))


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages still pending at every commit of every group, to chart lag over time."""
    return ml.pending_at_commits(message_log(spark, tables_dir),
                                 committed_offsets(spark, tables_dir))


def consumer_delay_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long messages waited for each group, by hour, and how many still wait."""
    return ml.processing_delays(message_log(spark, tables_dir), committed_offsets(spark, tables_dir))


def message_log_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset ranges missing from the archived log, with the times around each."""
    return ml.missing_offsets(message_log(spark, tables_dir))


def kafka_value_print_job(spark: SparkSession, tables_dir: str, topics: str = READINGS_TOPIC,
                          group: str = DEFAULT_GROUP, base: str | None = None) -> DataFrame:
    """Values of subscribed topics from the group's positions on, decoded as text.

    Runs as a stream until the log is read. Below ``base``, ``printed`` has the values as lines
    of text and ``commits`` the group's new positions.
    """
    base = base or run_dir(spark, "values")
    positions = ml.positions_in_force(committed_offsets(spark, tables_dir), group)
    jobs.resume_log(spark, stream_source(tables_dir, "message_log"), positions, topics, group,
                    f"{base}/out", f"{base}/commits", f"{base}/checkpoint",
                    printed=f"{base}/printed")
    return tables.read_batches(spark, f"{base}/out")


def _readings_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.decode_values(ml.subscribe(message_log(spark, tables_dir), READINGS_TOPIC))


def kafka_window_sum(spark: SparkSession, tables_dir: str, size_s: int = 10) -> DataFrame:
    """Reading lines from the log summed per device and window; nothing is dropped as late."""
    events, _ = parse_lenient(_readings_messages(spark, tables_dir))
    sums = window_sums(events.withColumn("seq", F.col("offset")), size_s,
                       extra_aggs=[F.count(F.lit(1)).alias("lines")])
    return sums.select("id", "window_start", "window_end", "value", "lines")


def kafka_window_sum_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of the log window sum: invalid messages with their position."""
    _, rejects = parse_lenient(_readings_messages(spark, tables_dir))
    return rejects


def kafka_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    chat = ml.decode_values(ml.subscribe(message_log(spark, tables_dir), CHAT_TOPIC))
    return word_counts(tokenize(chat.filter(F.col("value").isNotNull()), keep=("offset",)))


def running_concat(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    """Per keyed chat user, the running concatenation of their lines in log order."""
    chat = ml.subscribe(message_log(spark, tables_dir), CHAT_TOPIC).filter(F.col("key").isNotNull())
    typed = chat.select("partition", "offset",
                        decode_utf8(F.col("key")).alias("key"),
                        F.coalesce(decode_utf8(F.col("value")), F.lit("null")).alias("_text"))
    out = running_aggregate(typed, ["key"], ["partition", "offset"],
                            [RunningAgg("value", "concat", "_text")], block_cols=2, **kwargs)
    return out.select("partition", "offset", "key", "value")


def events_message_log_resume(spark: SparkSession, tables_dir: str,
                              topics: str = "click,view") -> DataFrame:
    """A log built from the shared events, resumed from fixed committed positions."""
    events = shared_events(spark, tables_dir).select(
        "event_id", F.col("event_type").alias("topic"),
        (F.col("user_id") % 4).cast("int").alias("partition"),
        F.col("props").alias("value"))
    log = ml.numbered_log(events.filter(F.col("topic").isin(ml.topic_names(topics))),
                          "topic", "partition", ["event_id", "value"])
    positions = spark.createDataFrame(
        [("click", 0, 100), ("click", 1, 250), ("view", 0, 50)],
        "topic string, partition int, position long")
    return ml.resume(log, positions).select("topic", "partition", "offset", "value")


def message_log_dedup(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the archived log into a table keyed by position, twice: the rerun adds nothing."""
    target = target or f"{run_dir(spark, 'message-table')}/messages"
    source = message_log(spark, tables_dir)
    ml.merge_new_messages(spark, source, target)
    ml.merge_new_messages(spark, source, target)
    return spark.read.parquet(target)
