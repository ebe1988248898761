"""Message-log subscription, decoding, positions in force and resume."""

from __future__ import annotations

import datetime as dt

from tidemill.sources import message_log as ml
from tidemill.sources.tables import COMMIT_SCHEMA, MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 2)


def _log(spark):
    rows = []
    for p in (0, 1):
        for o in range(10, 20):
            rows.append((None, f"m{p}-{o}".encode(), "t", p, o, T0, 0))
    rows.append(rows[0])  # delivered twice into the archive
    rows.append((None, b"x", "T", 0, 1, T0, 0))  # topic names are case-sensitive
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_subscribe_matches_names_exactly_and_dedupes(spark):
    got = ml.subscribe(_log(spark), "t,unknown, t").collect()
    assert len(got) == 20


def test_positions_latest_commit_wins_with_ties(spark):
    commits = spark.createDataFrame([
        ("g", "t", 0, 15, T0), ("g", "t", 0, 12, T0 + dt.timedelta(1)),
        ("g", "t", 0, 13, T0 + dt.timedelta(1)), ("h", "t", 1, 5, T0)], COMMIT_SCHEMA)
    pos = {(r.group_id, r.partition): r.position for r in ml.positions_in_force(commits).collect()}
    assert pos == {("g", 0): 13, ("h", 1): 5}


def test_resume_edges(spark):
    positions = spark.createDataFrame([("t", 0, 30), ("t", 1, 3)],
                                      "topic string, partition int, position long")
    got = ml.resume(ml.subscribe(_log(spark), "t"), positions).collect()
    # Partition 0 is past its end (nothing); partition 1 is below its start (all).
    assert sorted((r.partition, r.offset) for r in got) == [(1, o) for o in range(10, 20)]


def test_decode_replaces_ill_formed_sequences(spark):
    # Made-up payloads: invalid UTF-8, a byte-order mark, empty and null.
    raw = [b"ok", b"\xff\xfeA", b"\xef\xbb\xbfhi", b"", None, b"\xe2\x82", b"caf\xc3\xa9"]
    rows = [(None, v, "t", 0, i, T0, 0) for i, v in enumerate(raw)]
    got = {r.offset: r.value for r in
           ml.decode_values(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    for i, v in enumerate(raw):
        assert got[i] == (None if v is None else v.decode("utf-8", "replace"))


def test_consumer_lag_counts_distinct_offsets(spark):
    commits = spark.createDataFrame([("g", "t", 0, 15, T0)], COMMIT_SCHEMA)
    lag = {r.partition: (r.committed, r.log_end, r.pending)
           for r in ml.consumer_lag(_log(spark), commits).collect()}
    assert lag == {0: (15, 20, 5), 1: (None, 20, 10)}


def test_kafka_options_match_the_consumer_settings():
    opts = ml.kafka_options("broker:9092", "a,b", "ingest-main")
    assert opts["subscribe"] == "a,b"
    assert opts["kafka.group.id"] == "ingest-main"
    assert opts["kafka.max.partition.fetch.bytes"] == str(4 * 1024 * 1024)
    assert opts["kafka.metadata.max.age.ms"] == "10000"
    assert opts["startingOffsets"] == "earliest"


def test_offsets_json_from_positions(spark):
    positions = spark.createDataFrame([("a", 0, 5), ("a", 1, 7), ("b", 0, 0)],
                                      "topic string, partition int, position long")
    import json
    assert json.loads(ml.offsets_json(positions)) == {"a": {"0": 5, "1": 7}, "b": {"0": 0}}


def test_ranges_of_commits_are_not_held_on_the_driver(spark, tmp_path):
    log = [(None, None, "t", o % 3, o, T0, 0) for o in range(3000)]
    commits = [("g", "t", o % 3, o, T0) for o in range(3000)]
    spark.createDataFrame(log, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/log")
    spark.createDataFrame(commits, COMMIT_SCHEMA).write.parquet(f"{tmp_path}/commits")
    pending = ml.pending_at_commits(spark.read.parquet(f"{tmp_path}/log"),
                                    spark.read.parquet(f"{tmp_path}/commits"))
    plan = pending._jdf.queryExecution().sparkPlan().toString().splitlines()

    def depth(line):
        return len(line) - len(line.lstrip(" :+-"))

    # The last join, on whole commits, has one row for each of them and may be of any kind.
    joins = [i for i, line in enumerate(plan)
             if "BroadcastHashJoin" in line and "committed_at" not in line]
    for i in joins:
        below = [j for j in range(i + 1, len(plan)) if depth(plan[j]) == depth(plan[i]) + 3][:2]
        built = below["BuildRight" in plan[i]]
        end = next((j for j in range(built + 1, len(plan)) if depth(plan[j]) <= depth(plan[built])),
                   len(plan))
        assert not any("Generate" in line for line in plan[built:end])
    assert joins
    assert pending.where("pending > 0").count() == 3000


def _made_rows(node, kind):
    """Rows made by all ``kind`` operators of a plan that has run."""
    own = node.metrics().apply("numOutputRows").value() if node.nodeName() == kind else 0
    children = node.children()
    return own + sum(_made_rows(children.apply(i), kind) for i in range(children.size()))


def test_messages_between_the_same_commits_are_one_row_in_each_range(spark):
    times = [T0 + dt.timedelta(seconds=i) for i in range(2000)]
    log = spark.createDataFrame([(None, None, "t", 0, o, times[o], 0) for o in range(2000)],
                                MESSAGE_SCHEMA)
    commits = spark.createDataFrame([("g", "t", 0, 500, times[999]), ("g", "t", 0, 1000, times[1499]),
                                     ("h", "t", 0, 0, times[1999])], COMMIT_SCHEMA)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pending = ml.pending_at_commits(log, commits)
        got = {(r["next_offset"], r["pending"]) for r in pending.collect()}
        rows = _made_rows(pending._jdf.queryExecution().executedPlan(), "Generate")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert got == {(500, 500), (1000, 500), (0, 2000)}
    assert rows < 500


def test_pending_with_empty_fields_and_copies(spark):
    at = lambda second: T0 + dt.timedelta(seconds=second)
    block = 1 << 20
    log = [("t", 0, 1, at(5)), ("t", 0, 1, at(5)), ("t", 0, 2, None), ("t", 0, None, at(1)),
           ("t", 0, block, at(3)), ("t", 0, 3 * block + 7, at(4)), ("t", None, 1, at(1)),
           (None, 0, 1, at(1)), ("u", 0, 9, at(1))]
    commits = [("g", "t", 0, 1, at(5)), ("g", "t", 0, 1, at(5)), ("g", "t", 0, 1, at(4)),
               ("g", "t", 0, 2, at(0)), ("g", "t", 0, block + 1, at(9)), ("g", "t", 0, -4, at(3)),
               ("g", "t", 0, 1, None), ("g", "t", 0, None, at(9)), (None, "t", 0, 1, at(9)),
               ("g", None, 0, 1, at(9)), ("g", "v", 0, 1, at(9))]
    got = ml.pending_at_commits(
        spark.createDataFrame([(None, None, *row, 0) for row in log], MESSAGE_SCHEMA),
        spark.createDataFrame(commits, COMMIT_SCHEMA)).collect()
    seconds = lambda t: None if t is None else int((t - T0).total_seconds())
    assert {(r["group_id"], r["topic"], r["next_offset"], seconds(r["committed_at"])): r["pending"]
            for r in got} == {
        # A message without a time is older than every commit.
        ("g", "t", 1, 5): 4, ("g", "t", 1, 4): 3, ("g", "t", 2, 0): 1, ("g", "t", block + 1, 9): 1,
        ("g", "t", -4, 3): 2, ("g", "t", 1, None): 0, ("g", "t", None, 9): 0, (None, "t", 1, 9): 0,
        ("g", None, 1, 9): 0, ("g", "v", 1, 9): 0}
    assert len(got) == 10
