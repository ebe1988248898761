"""What the ready-made jobs write besides their result: printed lines, counters, side tables."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from tidemill.plans import messages, readings, user_functions
from tidemill.sources.tables import COMMIT_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA

# Made-up reading lines: "a,1" comes after its window closed, "x" is invalid.
LINES = ["a,3,1", "a,5,2", "b,14,4", "a,1,8", "x", "c,2,16"]


@pytest.fixture
def folder() -> str:
    return tempfile.mkdtemp(prefix="run-")


def _stage(spark, folder, lines):
    spark.createDataFrame([(i, None, "feed", line) for i, line in enumerate(lines)],
                          LINE_SCHEMA).write.parquet(f"{folder}/event_lines.parquet")


def _text(spark, path):
    return Counter(r["value"] for r in spark.read.text(path).select("value").collect())


def test_lenient_window_job_counts_late_and_keeps_invalid_lines(spark, folder):
    _stage(spark, folder, LINES)
    sums = readings.event_window_sum_lenient(spark, folder, base=f"{folder}/run")
    assert sorted((r["id"], r["ts"], r["value"]) for r in sums.collect()) == [
        ("a", 3, 3), ("b", 14, 4)]
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/run/counters").collect()] == [
        ("late_lines", 2)]
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/run/quarantine").collect()] == [
        (4, "x", "missing field")]


def test_strict_window_job_prints_its_results(spark, folder):
    _stage(spark, folder, LINES[:4])
    readings.event_window_sum_job(spark, folder, base=f"{folder}/run")
    assert _text(spark, f"{folder}/run/printed") == Counter([
        "sum result=> EventBean{id='a', ts=3, value=3}",
        "sum result=> EventBean{id='b', ts=14, value=4}"])


def test_late_lines_and_printed_lines_are_written(spark, folder):
    _stage(spark, folder, LINES)
    readings.late_rows_side_output(spark, folder, side_table=f"{folder}/late")
    assert {r["seq"] for r in spark.read.parquet(f"{folder}/late").collect()} == {3, 5}
    lines = readings.print_sink(spark, folder, printed=f"{folder}/printed")
    assert _text(spark, f"{folder}/printed") == Counter(r["line"] for r in lines.collect())
    assert lines.count() == 5


def test_setup_counter_equals_rows(spark, folder):
    _stage(spark, folder, LINES * 50)
    out = user_functions.map_with_setup(spark, folder, base=f"{folder}/run")
    assert out.columns == LINE_SCHEMA.names and out.count() == 300
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/run/counters").collect()] == [
        ("myCounter", 300)]


def test_consumer_prints_values_and_commits(spark, folder):
    def at(second):
        import datetime as dt
        return dt.datetime(2026, 1, 1, 0, 0, second)

    log = [(None, f"v{i}".encode(), "t", i % 2, i // 2, at(i), 0) for i in range(8)]
    spark.createDataFrame([*log, log[7]], MESSAGE_SCHEMA).write.parquet(
        f"{folder}/message_log.parquet")
    spark.createDataFrame([("g", "t", 0, 2, at(9)), ("g", "t", 0, 3, at(8))],
                          COMMIT_SCHEMA).write.parquet(f"{folder}/committed_offsets.parquet")
    out = messages.kafka_value_print_job(spark, folder, "t", "g", base=f"{folder}/run")
    expected = Counter(["v4", "v6", "v1", "v3", "v5", "v7"])
    assert Counter(r["value"] for r in out.collect()) == expected
    assert _text(spark, f"{folder}/run/printed") == expected
    commits = spark.read.parquet(f"{folder}/run/commits").collect()
    assert {(r["partition"], r["next_offset"]) for r in commits} == {(0, 4), (1, 4)}

    for _ in range(2):
        new = messages.kafka_commit_offsets(spark, folder, "g", "t", history=f"{folder}/history")
        assert {tuple(r) for r in new.collect()} == {("g", "t", 0, 4), ("g", "t", 1, 4)}
    history = spark.read.parquet(f"{folder}/history")
    assert history.count() == 4 and history.where("committed_at is null").count() == 0

    lag = messages.consumer_lag_history(spark, folder).collect()
    assert {(r["next_offset"], r["pending"]) for r in lag} == {(2, 2), (3, 1)}
