"""Streaming jobs equal their batch forms, whatever the micro-batch cuts and restarts."""

from __future__ import annotations

import tempfile
from tidemill.sinks import tables
from tidemill.sources.tables import LINE_SCHEMA
from tidemill.streaming import jobs

# Made-up reading lines, arriving in four files; some late, one invalid.
READINGS = [
    ["a,3,1", "a,1,2", "b,5,4", "a,11,8"],
    ["a,7,16", "b,12,32", "bad line"],
    ["a,9,64"],
    ["a,8,128", "a,22,256", "c,40,1"],
]
WORDS = [["a b a", "c  d"], ["", "a"], ["   ", "b a c"]]


def _stage(spark, folder, files, start=0):
    seq = start
    for lines in files:
        rows = []
        for line in lines:
            rows.append((seq, None, "feed", line))
            seq += 1
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return seq


def _all_lines(spark, files):
    rows, seq = [], 0
    for lines in files:
        for line in lines:
            rows.append((seq, None, "feed", line))
            seq += 1
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_window_job_reads_its_lines_once(spark):
    base = tempfile.mkdtemp(prefix="run-")
    at = 0
    for lines in (["a,3,1", "bad", None, "b,5,4"], ["a,4,2", "a,x,1", "a,30,8"]):
        at = _stage(spark, f"{base}/src", [lines], at)
        query = jobs.lenient_window_sums_to_text(spark, f"{base}/src", f"{base}/out", f"{base}/q",
                                                 f"{base}/ck")
        assert sum(p["numInputRows"] for p in query.recentProgress) == len(lines)
    rejects = tables.read_batches(spark, f"{base}/q").orderBy("seq").collect()
    assert [tuple(r) for r in rejects] == [(1, "bad", "missing field"), (2, None, "missing field"),
                                           (5, "a,x,1", "bad ts")]


def test_open_windows_are_merged_in_one_shuffle(spark):
    events = spark.createDataFrame(
        [("a", 0, 7, 3, 1), ("a", 0, 6, 4, 2), ("b", 10, 8, 11, 4), ("b", 0, None, 2, 8)],
        "id string, _wstart long, seq long, ts int, value int")
    waiting = spark.createDataFrame([("a", 0, 2, 1, 16), ("c", 0, 1, 5, 1 << 40)],
                                    "id string, _wstart long, first_seq long, ts int, value long")
    merged = jobs._merged_windows(events, waiting)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(map(tuple, merged.collect())) == [
        ("a", 0, 2, 1, 19), ("b", 0, None, None, 8), ("b", 10, 8, 11, 4), ("c", 0, 1, 5, 1 << 40)]


def test_parse_restart_adds_nothing_twice(spark):
    base = tempfile.mkdtemp(prefix="run-")
    _stage(spark, f"{base}/src", READINGS[:2])
    args = (spark, f"{base}/src", f"{base}/out", f"{base}/q", f"{base}/ck")
    jobs.parse_with_quarantine(*args)
    _stage(spark, f"{base}/src", READINGS[2:], start=7)
    jobs.parse_with_quarantine(*args)
    jobs.parse_with_quarantine(*args)
    seqs = [r.seq for r in tables.read_batches(spark, f"{base}/out").collect()]
    assert sorted(seqs) == [s for s in range(11) if s != 6]


def test_keep_first_stream_counts_every_record_once(spark):
    base = tempfile.mkdtemp(prefix="run-")
    schema = "seq long, value string"
    rows = [(i, str(i // 3)) for i in range(20)]
    spark.createDataFrame(rows[:8], schema).coalesce(1).write.parquet(f"{base}/src", mode="append")

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
                  .parquet(f"{base}/src"))
        jobs.counted_keep_first(spark, stream, f"{base}/out", f"{base}/counters", f"{base}/ck")

    run()
    spark.createDataFrame(rows[8:], schema).coalesce(1).write.parquet(f"{base}/src", mode="append")
    run()
    got = sorted(map(tuple, tables.read_batches(spark, f"{base}/out").collect()))
    assert got == [(i, str(i // 3)) for i in range(20)]
    assert [tuple(r) for r in jobs.counter_total(spark, f"{base}/counters").collect()] == \
        [("myCounter", 20)]


def test_running_count_state_continues_across_batches(spark):
    from tidemill.streaming.stateful import running_count_stream

    base = tempfile.mkdtemp(prefix="run-")
    schema = "seq long, word string"
    for chunk in ([(0, "a"), (1, "b"), (2, "a")], [(3, "a"), (4, "b")]):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{base}/src", mode="append")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .parquet(f"{base}/src"))
    counted = running_count_stream(stream, "word", ["seq"])
    jobs.run(counted.writeStream.format("parquet").option("path", f"{base}/out")
             .option("checkpointLocation", f"{base}/ck"))
    got = sorted((r.seq, r.n) for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [(0, 1), (1, 1), (2, 2), (3, 3), (4, 2)]


def test_log_consumer_resumes_from_its_own_positions(spark):
    import datetime as dt

    from tidemill.sources.tables import MESSAGE_SCHEMA

    base = tempfile.mkdtemp(prefix="run-")
    t0 = dt.datetime(2026, 3, 2)

    def stage(offsets, copies=()):
        rows = [(None, f"m{o}".encode(), "t", 0, o, t0, 0) for o in list(offsets) + list(copies)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{base}/src")

    def consume(position):
        seed = spark.createDataFrame([("t", 0, position)],
                                     "topic string, partition int, position long")
        jobs.resume_log(spark, f"{base}/src", seed, "t", "g", f"{base}/out", f"{base}/commits",
                        f"{base}/ck")

    stage(range(0, 10))
    consume(5)                    # the group's committed position
    stage(range(10, 15), copies=(7, 12))  # a late copy of an old message, and a repeated one
    consume(0)                    # a different seed must not matter after the first batch
    offsets = sorted(r.offset for r in tables.read_batches(spark, f"{base}/out").collect())
    assert offsets == list(range(5, 15))
    commits = tables.read_batches(spark, f"{base}/commits").collect()
    assert max(r.next_offset for r in commits) == 15


def test_log_consumers_read_files_in_any_order_once(spark):
    import datetime as dt

    from tidemill.sources.tables import MESSAGE_SCHEMA

    base = tempfile.mkdtemp(prefix="run-")

    def stage(*offsets):
        rows = [(None, f"m{o}".encode(), "t", 0, o, dt.datetime(2026, 3, 2), 0) for o in offsets]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{base}/src")

    def consume():
        seed = spark.createDataFrame([("t", 0, 3)], "topic string, partition int, position long")
        jobs.resume_log(spark, f"{base}/src", seed, "t", "g", f"{base}/out", f"{base}/commits",
                        f"{base}/ck", max_files_per_trigger=1)
        jobs.archive_messages(spark, f"{base}/src", f"{base}/text", f"{base}/ck-text",
                              max_files_per_trigger=1)

    stage(40_000, *range(10, 20, 2))
    stage(*range(0, 10), 12, 12)
    consume()
    stage(*range(9, 20))
    stage(40_000, 32_768, 32_767)
    consume()
    everything = [*range(0, 20), 32_767, 32_768, 40_000]
    got = tables.read_batches(spark, f"{base}/out")
    assert sorted(r.offset for r in got.collect()) == everything[3:]
    lines = spark.read.option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "[!_.]*").text(f"{base}/text/topic=t")
    assert sorted(int(r[0][1:]) for r in lines.collect()) == everything
    commits = tables.read_batches(spark, f"{base}/commits").collect()
    assert {r.next_offset for r in commits} == {40_001}


def test_process_window_stream_calls_each_closed_window_once(spark):
    import pandas as pd

    base = tempfile.mkdtemp(prefix="run-")
    schema = "id string, window_start timestamp, records long, total long"

    def summary(key, window, chunks) -> pd.DataFrame:
        rows = pd.concat(list(chunks))
        return pd.DataFrame({"id": [key], "window_start": [window[0]], "records": [len(rows)],
                             "total": [int(rows["value"].sum())]})

    _stage(spark, f"{base}/src", READINGS)
    jobs.process_window_stream(spark, f"{base}/src", f"{base}/out", f"{base}/ck", summary,
                               schema, max_files_per_trigger=1)
    jobs.flush_pending_windows(spark, f"{base}/out", summary, schema)
    got = sorted((r.id, r.window_start.replace(tzinfo=None).second + 60 * r.window_start.minute,
                  r.records, r.total)
                 for r in tables.read_batches(spark, f"{base}/out", schema).collect())
    # Files arrive as micro-batches: a 7 (file 2) joins [0,10); "b,12" closes it at the end of
    # file 2, so "a,9" and "a,8" (files 3 and 4) are late; [10,20) and [20,30) hold the rest.
    assert got == [("a", 0, 3, 19), ("a", 10, 1, 8), ("a", 20, 1, 256), ("b", 0, 1, 4),
                   ("b", 10, 1, 32), ("c", 40, 1, 1)]


def test_flushed_windows_are_not_printed_again(spark):
    base = tempfile.mkdtemp(prefix="run-")

    def step():
        # A job takes any streaming DataFrame with the columns it needs.
        lines = jobs.read_stream(spark, f"{base}/src", LINE_SCHEMA, max_files_per_trigger=1)
        jobs.lenient_window_sums_to_text(spark, lines, f"{base}/out", f"{base}/q", f"{base}/ck")
        jobs.flush_open_windows(spark, f"{base}/out")

    at = _stage(spark, f"{base}/src", [["a,3,1", "b,5,2"]])
    step()
    step()
    _stage(spark, f"{base}/src", [["a,4,4", "a,11,8"], ["b,30,16", "a,5,1"], ["a,31,3"]], at)
    step()
    got = sorted(r.value for r in spark.read.schema("value string, batch_id string")
                 .text(f"{base}/out").collect())
    assert got == [f"sum result=> EventBean{{{x}}}" for x in (
        "id='a', ts=11, value=8", "id='a', ts=3, value=1", "id='a', ts=31, value=3",
        "id='b', ts=30, value=16", "id='b', ts=5, value=2")]


def test_process_window_stream_flushes_once(spark):
    import pandas as pd

    base = tempfile.mkdtemp(prefix="run-")
    schema = "id string, records long"

    def summary(key, window, chunks) -> pd.DataFrame:
        return pd.DataFrame({"id": [key], "records": [sum(map(len, chunks))]})

    at = 0
    for lines in [["a,3,1", "b,5,2"]], [["a,4,4", "a,30,8"]]:
        at = _stage(spark, f"{base}/src", lines, at)
        jobs.process_window_stream(spark, f"{base}/src", f"{base}/out", f"{base}/ck", summary, schema)
        jobs.flush_pending_windows(spark, f"{base}/out", summary, schema)
    got = tables.read_batches(spark, f"{base}/out", schema).collect()
    assert sorted(map(tuple, got)) == [("a", 1), ("a", 1), ("b", 1)]


def _peak(peak, reading):
    return reading if reading.value > peak.value else peak


def test_fold_stream_equals_one_fold_across_batches_and_restart(spark):
    base = tempfile.mkdtemp(prefix="run-")
    last = _stage(spark, f"{base}/src", READINGS[:2])
    for files in (READINGS[2:], []):
        jobs.reduce_readings(spark, f"{base}/src", f"{base}/out", f"{base}/ck", _peak,
                             max_files_per_trigger=1)
        last = _stage(spark, f"{base}/src", files, start=last)
    jobs.reduce_readings(spark, f"{base}/src", f"{base}/out", f"{base}/ck", _peak)
    got = sorted(map(tuple, spark.read.parquet(f"{base}/out").collect()))
    assert got == [(0, "a", 3, 1), (1, "a", 1, 2), (2, "b", 5, 4), (3, "a", 11, 8), (4, "a", 7, 16),
                   (5, "b", 12, 32), (7, "a", 9, 64), (8, "a", 8, 128), (9, "a", 22, 256),
                   (10, "c", 40, 1)]


def test_unusual_readings_do_not_depend_on_the_cuts(spark):
    # Made-up readings near 10 or 11 with a few far off and one repeated device level.
    values = [10 + i % 2 if i % 9 else 500 + i for i in range(60)]
    lines = [f"{d},{i},{v}" for i, v in enumerate(values) for d in ("x", "y")]

    def reports(cuts):
        base = tempfile.mkdtemp(prefix="run-")
        _stage(spark, f"{base}/src", [lines[a:b] for a, b in zip([0, *cuts], [*cuts, len(lines)])])
        jobs.unusual_readings(spark, f"{base}/src", f"{base}/out", f"{base}/ck", history=10,
                              max_files_per_trigger=1)
        return sorted(map(tuple, spark.read.parquet(f"{base}/out").collect()))

    whole = reports([])
    assert [r[3] for r in whole if r[1] == "x"] == [500 + i for i in range(18, 60, 9)]
    assert reports([7, 50, 51]) == whole


def test_windows_flushed_twice_are_given_out_once(spark):
    from tidemill.plans.user_functions import WINDOW_SUMMARY_SCHEMA, window_summary

    base, last = tempfile.mkdtemp(prefix="run-"), 0
    for files in ([["a,3,1", "b,25,2"]], [["b,26,4", "a,41,8"]], [["a,43,16", "a,95,32"]]):
        last = _stage(spark, f"{base}/src", files, start=last)
        jobs.process_window_stream(spark, f"{base}/src", f"{base}/out", f"{base}/ck",
                                   window_summary, WINDOW_SUMMARY_SCHEMA)
        jobs.flush_pending_windows(spark, f"{base}/out", window_summary, WINDOW_SUMMARY_SCHEMA)
    got = tables.read_batches(spark, f"{base}/out", WINDOW_SUMMARY_SCHEMA)
    # Lines for a window that a flush has given out are late.
    assert sorted((r.id, r.window_start.timestamp() % 100, r.value) for r in got.collect()) == [
        ("a", 0, 1), ("a", 40, 8), ("a", 90, 32), ("b", 20, 2)]


def _grouped_state(spark, monkeypatch, job, schema, rows):
    """Run ``job`` on 40 keys in two files; the rows it gave and the entries of its state store."""
    from tidemill.streaming import stateful

    monkeypatch.setattr(stateful, "KEY_GROUPS", 4, raising=False)
    base = tempfile.mkdtemp(prefix="run-")
    for half in rows[:len(rows) // 2], rows[len(rows) // 2:]:
        spark.createDataFrame(half, schema).coalesce(1).write.parquet(f"{base}/src", mode="append")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
              .parquet(f"{base}/src"))
    query = jobs.run(job(stream).writeStream.format("parquet").option("path", f"{base}/out")
                     .option("checkpointLocation", f"{base}/ck"))
    return (sorted(map(tuple, spark.read.parquet(f"{base}/out").collect())),
            query.lastProgress["stateOperators"][0]["numRowsTotal"])


def test_keys_with_few_rows_share_state_for_first_values(spark, monkeypatch):
    from tidemill.streaming.stateful import keep_first_stream

    keys = [None if i % 40 == 7 else f"k{i % 40}" for i in range(160)]
    got, entries = _grouped_state(
        spark, monkeypatch, lambda s: keep_first_stream(s, "key", "seq", "value"),
        "seq long, key string, value string", [(i, k, f"v{i}") for i, k in enumerate(keys)])
    assert got == [(i, k, f"v{i % 40}") for i, k in enumerate(keys)]
    assert entries <= 4


def test_keys_with_few_rows_share_state_for_counts(spark, monkeypatch):
    from tidemill.streaming.stateful import running_count_stream

    words = [None if i % 40 == 7 else f"w{i % 40}" for i in range(160)]
    got, entries = _grouped_state(
        spark, monkeypatch, lambda s: running_count_stream(s, "word", ["seq"]),
        "seq long, word string", list(enumerate(words)))
    assert got == [(i, w, i // 40 + 1) for i, w in enumerate(words)]
    assert entries <= 4


def test_process_window_stream_passes_plain_values(spark):
    from tidemill.operators.udf import plain_records

    base = tempfile.mkdtemp(prefix="run-")
    schema = "id string, records long, total long"

    @plain_records
    def summary(key, window, chunks) -> list[tuple]:
        values = [v for chunk in chunks for v in chunk["value"]]
        return [(key, len(values), sum(values))]

    _stage(spark, f"{base}/src", [["a,3,1", "b,5,2", "a,4,4"], ["a,30,8"]])
    jobs.process_window_stream(spark, f"{base}/src", f"{base}/out", f"{base}/ck", summary, schema,
                               max_files_per_trigger=1)
    jobs.flush_pending_windows(spark, f"{base}/out", summary, schema)
    got = tables.read_batches(spark, f"{base}/out", schema).collect()
    assert sorted(map(tuple, got)) == [("a", 1, 8), ("a", 2, 5), ("b", 1, 2)]
