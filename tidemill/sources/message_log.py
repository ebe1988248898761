"""Partitioned message logs: subscribing, decoding and resuming consumer groups.

The same operations serve two inputs with the connector's column layout
(``key, value, topic, partition, offset, timestamp, timestampType``):

* a live broker, read with Spark's Kafka source (:func:`kafka_stream`), where the source
  itself tracks offsets in the query checkpoint; and
* an archived log table, where a message delivered twice into the archive appears as two
  identical rows and consumer positions come from a commit history table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.functions.text import decode_utf8
from tidemill.operators.running import RunningAgg, running_aggregate
from tidemill.sinks.paths import exists, filesystem

MESSAGE_KEY = ["topic", "partition", "offset"]
# Largest fetch per partition and request, as the consumer is configured (4 MiB).
MAX_PARTITION_FETCH_BYTES = 4 * 1024 * 1024
# How often a live subscription looks for newly created partitions (milliseconds).
PARTITION_DISCOVERY_MS = 10_000
# Stands for a time before all others (microseconds).
BEFORE_ALL_TIMES = -1 << 62


def topic_names(topics: str) -> list[str]:
    """Split a comma-separated topic list; names are matched exactly, spaces included."""
    return topics.split(",")


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); archived copies are identical rows."""
    return log.dropDuplicates(MESSAGE_KEY)


def subscribe(log: DataFrame, topics: str) -> DataFrame:
    """All partitions of the listed topics from their earliest archived offset."""
    return distinct_messages(log.filter(F.col("topic").isin(topic_names(topics))))


def decode_values(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, value`` with the payload decoded as UTF-8 text."""
    return messages.select(*MESSAGE_KEY, decode_utf8(F.col("value")).alias("value"))


READ_SCHEMA = "topic string, partition int, block long, seen binary, next_offset long"


def nothing_read(positions: DataFrame) -> DataFrame:
    """The read state of a consumer that starts at ``topic, partition, position``.

    A read state has a bitmap of the offsets read for every block of 32,768 offsets, so that
    messages may arrive in any order. Rows without a block hold the starting positions.
    """
    return positions.select("topic", "partition", F.lit(None).cast("long").alias("block"),
                            F.lit(None).cast("binary").alias("seen"),
                            F.col("position").cast("long").alias("next_offset"))


def unread(messages: DataFrame, read: DataFrame) -> DataFrame:
    """Messages at or after the starting positions and not yet in the read state, once each."""
    starts = read.filter("block is null").select("topic", "partition",
                                                 F.col("next_offset").alias("_start"))
    seen = read.filter("block is not null").select("topic", "partition",
                                                   F.col("block").alias("_block"), "seen")
    byte = F.substring("seen", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))
    known = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("_bit") % 8).cast("int")) == 1
    return (messages.join(starts, ["topic", "partition"], "left")
            .filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
            .withColumns({"_block": F.bitmap_bucket_number("offset"),
                          "_bit": F.bitmap_bit_position("offset")})
            .join(seen, ["topic", "partition", "_block"], "left")
            .filter(F.col("seen").isNull() | ~known)
            .select(*messages.columns).dropDuplicates(MESSAGE_KEY))


def mark_read(read: DataFrame, messages: DataFrame) -> DataFrame:
    """The read state after ``messages``."""
    block = F.bitmap_bucket_number("offset").alias("block")
    new = messages.groupBy("topic", "partition", block).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("seen"),
        (F.max("offset") + 1).alias("next_offset"))
    blocks = read.filter("block is not null").unionByName(new)
    return read.filter("block is null").unionByName(
        blocks.groupBy("topic", "partition", "block").agg(
            F.bitmap_or_agg("seen").alias("seen"), F.max("next_offset").alias("next_offset")))


def positions_in_force(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Committed position per (group, topic, partition): the latest commit wins.

    Ties on ``committed_at`` go to the larger ``next_offset``; earlier commits, rewinds
    included, are overridden.
    """
    if group is not None:
        commits = commits.filter(F.col("group_id") == group)
    latest = F.max_by("next_offset", F.struct("committed_at", "next_offset"))
    return commits.groupBy("group_id", "topic", "partition").agg(latest.alias("position"))


def resume(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's position; partitions without one from the start.

    ``positions`` has ``topic, partition, position`` (one row per partition). A position below
    the first archived offset reads the whole partition and one past the end reads nothing.
    """
    pos = positions.select("topic", "partition", "position")
    joined = messages.join(pos, ["topic", "partition"], "left")
    keep = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    return joined.filter(keep).select(*messages.columns)


def next_commits(read: DataFrame, group: str) -> DataFrame:
    """The group's new position for every partition it read at least one message from."""
    return read.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset")).select(
        F.lit(group).alias("group_id"), "topic", "partition", "next_offset")


def append_commits(commits: DataFrame, history_path: str) -> DataFrame:
    """Append new commits, stamped with the commit time, to a commit-history table.

    There is one row per partition. Returns the commits appended.
    """
    at = commits.sparkSession.range(1).select(F.current_timestamp()).first()[0]
    commits.withColumn("committed_at", F.lit(at)).write.mode("append").parquet(history_path)
    history = commits.sparkSession.read.parquet(history_path)
    return history.where(F.col("committed_at") == F.lit(at)).select(*commits.columns)


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """How far every group's committed position trails the archived log, per partition.

    A group covers every archived partition of each topic it has any commit for. ``pending``
    counts distinct archived offsets at or after the position (all of them without one).
    """
    pos = positions_in_force(commits).withColumnRenamed("position", "committed")
    # Messages are counted once, between the committed positions of all groups; a group's
    # pending ones are the sum of the counts from its position on.
    steps = pos.groupBy("topic", "partition").agg(F.collect_set("committed").alias("_steps"))
    passed = F.array_max(F.filter("_steps", lambda p: p <= F.col("offset")))
    between = (distinct_messages(log.select(*MESSAGE_KEY))
               .join(steps, ["topic", "partition"], "left")
               .groupBy("topic", "partition", passed.alias("from"))
               .agg(F.count(F.lit(1)).alias("n"), (F.max("offset") + 1).alias("end")))
    partitions = between.groupBy("topic", "partition").agg(
        F.max("end").alias("log_end"), F.collect_list(F.struct("from", "n")).alias("_counts"))
    covered = commits.select("group_id", "topic").distinct().join(partitions, "topic")
    ahead = F.filter("_counts", lambda c: F.col("committed").isNull()
                     | (c["from"] >= F.col("committed")))
    return covered.join(pos, ["group_id", "topic", "partition"], "left").select(
        "group_id", "topic", "partition", "committed", "log_end",
        F.aggregate(ahead, F.lit(0).cast("long"), lambda n, c: n + c["n"]).alias("pending"))


def _counts_between_commits(messages: DataFrame, commits: DataFrame, times: DataFrame,
                            block: int = 1 << 20) -> DataFrame:
    """``messages`` (``topic, partition, offset, _time``) counted by the commits they lie between.

    ``commits`` has ``topic, partition, _start`` and ``times`` has the order values of the log. Rows
    are ``topic, partition, offset, _time, _n``: ``_n`` messages that are pending at the commits with a
    start up to ``offset`` and a time after ``_time``, and at no others. There is a row only where
    there are messages, so never more rows than messages.
    """
    where = ["topic", "partition"]
    made = commits.where("_time is not null").select(*where, "_time").distinct()
    timed = running_aggregate(
        messages.unionByName(made.withColumn("_made", F.col("_time")), allowMissingColumns=True),
        where, ["_time"], [RunningAgg("_after", "max", "_made")], include_current=False,
        bounds_from=times).where("offset is not null")

    # The last start before a message is looked for in its block of offsets only, so that a large
    # partition is shared by many tasks. If there is none, the start of the block does as well.
    starts = commits.select(*where, F.col("_start").alias("offset")).distinct()
    number = F.floor(F.col("offset") / block)
    so_far = Window.partitionBy(*where, number).orderBy("offset")
    placed = (timed.select(*where, "offset", "_after", F.lit(1).alias("_n"))
              .unionByName(starts.withColumn("_start", F.col("offset")), allowMissingColumns=True)
              .withColumn("_from", F.coalesce(F.max("_start").over(so_far), number * block))
              .where("_n = 1"))
    last = commits.groupBy(*where).agg(F.max("_start").alias("_last"))
    return placed.join(F.broadcast(last), where).groupBy(
        *where, F.least("_from", "_last").alias("offset"),
        F.coalesce("_after", F.lit(BEFORE_ALL_TIMES)).alias("_time")).agg(F.sum("_n").alias("_n"))


def pending_at_commits(log: DataFrame, commits: DataFrame) -> DataFrame:
    """For every distinct commit, how many messages were pending when it was made.

    Pending are the offsets from the committed one on with a timestamp up to the commit's; a message
    without one counts as older than all commits. Messages between the same commits are counted
    first. The offsets from a position on are split into ranges whose lengths are powers of two, at
    most one per binary digit, so that commits share their ranges. Within a range, counts and
    commits are ordered by time and a running sum answers each commit. No message is paired
    with every commit.
    """
    columns = ["group_id", "topic", "partition", "next_offset", "committed_at"]
    asked = commits.select(*columns).distinct()
    start = F.greatest("next_offset", F.lit(0).cast("long"))
    made = asked.select("topic", "partition", start.alias("_start"),
                        F.unix_micros("committed_at").alias("_time"))
    sent = F.coalesce(F.unix_micros("timestamp"), F.lit(BEFORE_ALL_TIMES)).alias("_time")
    times = log.select(sent)
    messages = distinct_messages(log.select(*MESSAGE_KEY, "timestamp"))
    counts = _counts_between_commits(messages.select(*MESSAGE_KEY, sent), made, times)

    # The range of level k that holds offset o has number o >> k; those after a position are the
    # right neighbours of the left ones it is in. Level 0 also has the position itself.
    levels = F.sequence(F.lit(0), F.lit(61))

    def digit(offset, k):
        return F.call_function("shiftright", offset, k) % 2

    def after(k):
        return F.struct(k.alias("level"),
                        (F.call_function("shiftright", start, k) + 1).alias("range"))

    own = F.array(F.struct(F.lit(0).alias("level"), start.alias("range")))
    ranges = F.concat(own, F.transform(F.filter(levels, lambda k: digit(start, k) == 0), after))
    # Ranges past the last position hold nothing; most levels have only such ones, so they are left
    # out before each commit becomes a row for every range. The ends are one row for each partition.
    reach = made.groupBy("topic", "partition").agg(F.max("_start").alias("_end"))
    held = F.filter(ranges, lambda r: r["range"] <= F.call_function(
        "shiftright", F.col("_end"), r["level"]))
    wanted = asked.join(F.broadcast(reach), ["topic", "partition"]).select(*columns, F.inline(held))

    where = ["topic", "partition", "level", "range"]
    # Right neighbours have odd numbers: an offset is in one at each binary digit that is 1.
    inside = F.filter(levels, lambda k: (k == 0) | (digit(F.col("offset"), k) == 1))
    spread = counts.select("topic", "partition", "_time", "_n", F.inline(F.transform(
        inside, lambda k: F.struct(k.alias("level"), F.call_function(
            "shiftright", F.col("offset"), k).alias("range")))))
    # There are many more ranges than commits, and a table's size on disk doesn't show it: these joins
    # are never made by sending one side to every task.
    asked_for = spread.join(wanted.select(*where).distinct().hint("merge"), where, "left_semi")
    asked_at = wanted.select(*where, F.unix_micros("committed_at").alias("_time"),
                             F.lit(0).cast("long").alias("_n"))
    counted = running_aggregate(
        asked_for.select(*where, "_time", "_n").unionByName(asked_at)
        .groupBy(*where, "_time").agg(F.sum("_n").alias("_n")),
        where, ["_time"], [RunningAgg("_pending", "sum", "_n")], include_current=False,
        bounds_from=times)
    answers = (wanted.withColumn("_time", F.unix_micros("committed_at")).hint("merge")
               .join(counted.select(*where, "_time", "_pending"), [*where, "_time"])
               .groupBy(*columns).agg(F.sum("_pending").alias("pending")))
    return asked.join(answers, columns, "left").select(
        "group_id", "topic", "partition", "committed_at", "next_offset",
        F.coalesce("pending", F.lit(0)).cast("long").alias("pending"))


def processing_delays(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group, topic and hour, how long messages waited until the group had processed them.

    A message is done at the earliest commit of its partition past its offset. Messages and commits
    are put in one order, from the last offset to the first, in which the earliest commit so far is
    the answer for each message; quantiles are found by counting up the delays. Both use running
    aggregates, so neither a busy partition nor a busy hour has to fit into one task.
    """
    where = ["group_id", "topic", "partition"]
    messages = (distinct_messages(log).select("topic", "partition", "offset", "timestamp")
                .join(commits.select("group_id", "topic").distinct(), "topic")
                .select(*where, (-F.col("offset")).alias("_back"), F.lit(1).alias("_kind"),
                        F.unix_micros("timestamp").alias("_sent"), F.lit(None).cast("long").alias("_at")))
    done = commits.groupBy(*where, (1 - F.col("next_offset")).alias("_back")).agg(
        F.unix_micros(F.min("committed_at")).alias("_at"))
    both = messages.unionByName(done.select(*where, "_back", F.lit(0).alias("_kind"),
                                            F.lit(None).cast("long").alias("_sent"), "_at"))
    answered = running_aggregate(both, where, ["_back", "_kind"], [RunningAgg("_done", "min", "_at")],
                                 bounds_from=log.select((-F.col("offset")).alias("_back")))
    hour_us = 3_600_000_000
    hour = ["group_id", "topic", "hour"]
    delays = (answered.filter("_kind = 1")
              .select("group_id", "topic", (F.floor(F.col("_sent") / hour_us) * 3600).alias("hour"),
                      (F.col("_done") - F.col("_sent")).alias("delay"))
              .groupBy(*hour, "delay").agg(F.count(F.lit(1)).alias("n")))
    counted = running_aggregate(delays.filter("delay is not null"), hour, ["delay"],
                                [RunningAgg("upto", "sum", "n")])
    totals = delays.groupBy(*hour).agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("delay").isNull(), F.col("n"))), F.lit(0)).alias("waiting"))

    def quantile(percent: int) -> Column:
        enough = 100 * F.col("upto") >= percent * (F.col("messages") - F.col("waiting"))
        return F.min(F.when(enough, F.col("delay"))) / 1e6

    return (totals.join(counted.select(*hour, "delay", "upto"), hour, "left")
            .groupBy(*hour, "messages", "waiting").agg(
                quantile(50).alias("median_s"), quantile(95).alias("p95_s"),
                (F.max("delay") / 1e6).alias("max_s"))
            .withColumn("hour", F.timestamp_seconds("hour")))


def missing_offsets(log: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Runs of offsets that lie between a partition's first and last message but have none.

    Neighbours are compared within blocks of offsets, then the ends of the blocks, so that a
    large partition is shared by many tasks.
    """
    messages = distinct_messages(log.select(*MESSAGE_KEY, "timestamp")).withColumn(
        "block", F.floor(F.col("offset") / block))

    def gaps(rows: DataFrame, within: list[str], last: str, last_time: str) -> DataFrame:
        ordered = Window.partitionBy(*within).orderBy("offset")
        return (rows.withColumns({"_last": F.lag(last).over(ordered),
                                  "time_before": F.lag(last_time).over(ordered)})
                .where(F.col("offset") > F.col("_last") + 1)
                .select("topic", "partition", (F.col("_last") + 1).alias("first_missing"),
                        (F.col("offset") - 1).alias("last_missing"),
                        (F.col("offset") - F.col("_last") - 1).alias("missing"), "time_before",
                        F.col("timestamp").alias("time_after")))

    ends = messages.groupBy("topic", "partition", "block").agg(
        F.min("offset").alias("offset"), F.min_by("timestamp", "offset").alias("timestamp"),
        F.max("offset").alias("end"), F.max_by("timestamp", "offset").alias("end_time"))
    return (gaps(messages, ["topic", "partition", "block"], "offset", "timestamp")
            .unionByName(gaps(ends, ["topic", "partition"], "end", "end_time")))


def merge_new_messages(spark: SparkSession, source: DataFrame, target_path: str) -> int:
    """Insert messages whose (topic, partition, offset) is not yet in the target table.

    Existing rows stay; rerunning with the same input inserts nothing. Returns the number of
    rows inserted. The target is a Parquet table folder created on first use.
    """
    fresh = distinct_messages(source)
    fs, target = filesystem(target_path)
    if exists(fs, target):
        existing = spark.read.parquet(target_path).select(*MESSAGE_KEY)
        fresh = fresh.join(existing, MESSAGE_KEY, "left_anti")
    staged = fresh.persist()
    try:
        inserted = staged.count()
        if inserted:
            staged.write.mode("append").parquet(target_path)
    finally:
        staged.unpersist()
    return inserted


def offsets_json(positions: DataFrame) -> str:
    """Spark Kafka ``startingOffsets`` JSON from ``topic, partition, position`` rows.

    One entry per partition, so the collected table is as small as the partition count.
    """
    spec: dict[str, dict[str, int]] = {}
    for row in positions.select("topic", "partition", "position").collect():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["position"])
    return json.dumps(spec, sort_keys=True)


def kafka_options(bootstrap_servers: str, topics: str, group: str,
                  starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for Spark's Kafka source matching a subscribing consumer group.

    Spark discovers new partitions each time it plans a micro-batch; offsets live in the
    query checkpoint, so a restarted query resumes there and ignores ``startingOffsets``.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "kafka.group.id": group,
        "kafka.max.partition.fetch.bytes": str(MAX_PARTITION_FETCH_BYTES),
        "kafka.metadata.max.age.ms": str(PARTITION_DISCOVERY_MS),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str, group: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """A live subscription as a streaming DataFrame (needs the Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka")
    for key, value in kafka_options(bootstrap_servers, topics, group, starting_offsets).items():
        reader = reader.option(key, value)
    return reader.load()


def numbered_log(rows: DataFrame, topic: str, partition: str, order: list[str]) -> DataFrame:
    """Give rows 0-based offsets within (topic, partition) by ``order``, hot partitions split.

    Rows equal in every ``order`` column are numbered in any order among themselves.
    """
    counted = running_aggregate(rows, [topic, partition], order, [RunningAgg("_n", "count")])
    return counted.withColumn("offset", (F.col("_n") - 1).cast("long")).drop("_n")

