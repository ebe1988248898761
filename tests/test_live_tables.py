"""Tables and logs kept by streams hold the same, however the input is cut and ordered."""

from __future__ import annotations

import itertools
import tempfile
from datetime import datetime, timezone

import pytest

from tidemill.sinks import tables
from tidemill.sources.tables import LINE_SCHEMA, MESSAGE_SCHEMA
from tidemill.streaming import live_tables
from tidemill.streaming.jobs import read_stream

# Made-up reading lines in three files.
READINGS = [["a,1,1200", "b,1,3", "a,2,700"], ["a,3,499", "bad", "b,2,1000", "a,4,100"],
            ["b,3,2000", "a,5,1000", "b,4,1"]]


def _run_in_parts(spark, parts, schema, job):
    """Run ``job`` after each part on one checkpoint, then once more without new input."""
    base = tempfile.mkdtemp(prefix="run-")
    for part in [*parts, []]:
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(
                f"{base}/src")
        job(read_stream(spark, f"{base}/src", schema), f"{base}/out", f"{base}/checkpoint")
    return f"{base}/out"


def _lines():
    seq, parts = 0, []
    for lines in READINGS:
        parts.append([(seq + i, None, "feed", line) for i, line in enumerate(lines)])
        seq += len(lines)
    return parts


def test_alarms_alternate_across_restarts(spark):
    out = _run_in_parts(spark, _lines(), LINE_SCHEMA, live_tables.alarm_log)
    got = tables.read_batches(spark, f"{out}/changes").orderBy("seq").collect()
    assert [(r["seq"], r["id"], r["state"]) for r in got] == [
        (0, "a", "raised"), (3, "a", "cleared"), (5, "b", "raised"), (8, "a", "raised"),
        (9, "b", "cleared")]


def test_alarm_lines_are_read_once(spark):
    read = []

    def job(lines, out, checkpoint):
        query = live_tables.alarm_log(lines, out, checkpoint)
        read.append(sum(p["numInputRows"] for p in query.recentProgress))

    _run_in_parts(spark, _lines(), LINE_SCHEMA, job)
    assert read == [*map(len, READINGS), 0]


def test_alarms_with_odd_and_repeated_lines(spark):
    # Made-up lines: a batch ends with two readings of one number, then come nulls and copies.
    parts = [[(0, None, "f", "a,1,1000"), (1, None, "f", "a,2,1"), (1, None, "f", "a,2,2000"),
              (2, None, "f", ",3,1500"), (2, None, "f", ",3,1500")],
             [(None, None, "f", "a,4,1"), (3, None, "f", None), (4, None, "f", "a,5,0"),
              (5, None, "f", ",6,0")], [(6, None, "f", "bad")]]
    out = _run_in_parts(spark, parts, LINE_SCHEMA, live_tables.alarm_log)
    got = tables.read_batches(spark, f"{out}/changes").orderBy("seq", "id").collect()
    assert [(r["seq"], r["id"], r["state"]) for r in got] == [
        (0, "a", "raised"), (1, "a", "cleared"), (2, "", "raised"), (2, "", "raised"),
        (4, "a", "cleared"), (5, "", "cleared")]


def test_readings_are_published_once_in_order(spark):
    def publish(lines, out, checkpoint):
        live_tables.publish_readings(lines, out, checkpoint, partitions=2)

    out = _run_in_parts(spark, _lines(), LINE_SCHEMA, publish)
    got = tables.read_batches(spark, f"{out}/messages").orderBy("seq").collect()
    assert [bytes(r["value"]).decode() for r in got] == [
        line for part in READINGS for line in part if line != "bad"]
    assert all(bytes(r["value"]).startswith(bytes(r["key"]) + b",") for r in got)
    for p in {r["partition"] for r in got}:
        offsets = [r["offset"] for r in got if r["partition"] == p]
        assert offsets == list(range(len(offsets)))
    assert len({(bytes(r["key"]), r["partition"]) for r in got}) == 2
    rejects = tables.read_batches(spark, f"{out}/quarantine").collect()
    assert [(r["seq"], r["value"], r["reason"]) for r in rejects] == [(4, "bad", "missing field")]


def test_older_documents_never_come_back(spark):
    def message(offset, key, value):
        return (key, value, "accounts", 0, offset, None, 0)

    parts = [[message(5, b"a", None), message(6, b"b", b"new"), message(7, b"c", b"")],
             [message(1, b"a", b"old"), message(2, b"b", b"old"), message(6, b"b", b"new")],
             [message(8, b"d", None), message(9, b"d", b"again"), message(3, None, b"no key")]]

    def keep(messages, out, checkpoint):
        live_tables.latest_by_key(messages, out, checkpoint, "accounts")

    out = _run_in_parts(spark, parts, MESSAGE_SCHEMA, keep)
    got = live_tables.documents_in_force(spark, out).orderBy("key").collect()
    assert [(r["key"], r["offset"], r["value"]) for r in got] == [
        ("b", 6, "new"), ("c", 7, ""), ("d", 9, "again")]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_late_documents_split_the_period_they_fall_into(spark, order):
    at = lambda minute: datetime(2024, 1, 1, 0, minute, tzinfo=timezone.utc)

    def message(offset, key, value):
        # Clocks differ: a message may be older than the one before it.
        return (key, value, "accounts", 0, offset, at(50 - offset if offset == 4 else offset), 0)

    parts = [[message(1, b"a", b"one"), message(5, b"a", None), message(2, None, b"no key")],
             [message(4, b"a", b"two"), message(3, b"b", b""), message(1, b"a", b"one")],
             [message(8, b"a", b"two"), message(6, b"b", b""), message(4, b"a", b"two")]]

    def keep(messages, out, checkpoint):
        live_tables.history_by_key(messages, out, checkpoint, "accounts")

    out = _run_in_parts(spark, [parts[i] for i in order], MESSAGE_SCHEMA, keep)
    got = live_tables.document_history(spark, out).orderBy("offset").selectExpr(
        "offset", "key", "value", "minute(valid_from) AS start", "minute(valid_to) AS end").collect()
    assert [tuple(r) for r in got] == [(1, "a", "one", 1, 46), (3, "b", "", 3, 6),
                                       (4, "a", "two", 46, 5), (6, "b", "", 6, None),
                                       (8, "a", "two", 8, None)]
