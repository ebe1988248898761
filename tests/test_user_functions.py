"""User-function operators agree with their Column-expression counterparts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.operators import udf
from tidemill.operators.running import RunningAgg, running_aggregate


def test_keyed_reduce_equals_running_sum(spark):
    rows = [(i, "k%d" % (i % 5), (i * 37) % 101 - 50) for i in range(600)]
    df = spark.createDataFrame(rows, "seq long, id string, value long")
    folded = udf.keyed_reduce(df, "id", "seq", "value", lambda a, b: a + b, T.LongType(),
                              partitions=3)
    running = running_aggregate(df, ["id"], ["seq"], [RunningAgg("s", "sum", "value")])
    assert {(r.seq, r.value) for r in folded.collect()} == \
        {(r.seq, r.s) for r in running.collect()}


def test_keyed_reduce_keep_first_and_concat(spark):
    rows = [(i, str(i // 3), str(i // 3)) for i in range(10)]
    df = spark.createDataFrame(rows, "seq long, key string, value string")
    concat = udf.keyed_reduce(df, "key", "seq", "value", lambda a, b: a + b, T.StringType())
    assert [r.value for r in concat.orderBy("seq").collect()] == \
        ["0", "00", "000", "1", "11", "111", "2", "22", "222", "3"]
    first = udf.keyed_reduce(df, "key", "seq", "value", lambda a, b: a, T.StringType())
    assert [r.value for r in first.orderBy("seq").collect()] == \
        ["0", "0", "0", "1", "1", "1", "2", "2", "2", "3"]


def test_map_with_setup_runs_setup_once_per_task(spark):
    df = spark.range(1000).repartition(4).withColumn("v", F.col("id") * 2)
    calls = spark.sparkContext.accumulator(0)

    def setup():
        calls.add(1)
        return None

    out = udf.map_with_setup(df, setup, lambda state, batch: batch, df.schema)
    assert out.count() == 1000
    assert calls.value == 4


def test_process_window_sees_whole_windows(spark):
    rows = [(i, "d%d" % (i % 3), 1_700_000_000 + i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, value int").withColumn(
        "window_start", F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(10)))).withColumn(
        "window_end", F.col("window_start") + F.expr("INTERVAL 10 SECONDS"))

    def summary(key, window, chunks) -> pd.DataFrame:
        records = pd.concat(list(chunks))
        return pd.DataFrame({"id": [key], "n": [len(records)], "s": [int(records["value"].sum())]})

    out = udf.process_window(df.repartition(5), "id", "window_start", "window_end", summary,
                             "id string, n long, s long", partitions=2)
    expected = df.groupBy("id", "window_start").agg(F.count("*").alias("n"),
                                                    F.sum("value").alias("s"))
    assert sorted((r.id, r.n, r.s) for r in out.collect()) == \
        sorted((r.id, r.n, r.s) for r in expected.collect())


def test_process_window_streams_large_windows(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(i, "hot", 1_700_000_000 + (i % 10), 1) for i in range(300)]
        df = spark.createDataFrame(rows, "seq long, id string, ts long, value int").withColumn(
            "window_start", F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(10)))).withColumn(
            "window_end", F.col("window_start") + F.expr("INTERVAL 10 SECONDS"))

        def count_chunks(key, window, chunks) -> pd.DataFrame:
            sizes = [len(c) for c in chunks]
            return pd.DataFrame({"id": [key], "n": [sum(sizes)], "pieces": [len(sizes)]})

        out = udf.process_window(df, "id", "window_start", "window_end", count_chunks,
                                 "id string, n long, pieces long", partitions=1).collect()
        seen = [(r.n, r.pieces) for r in out]
        assert seen[0][0] == 300 and seen[0][1] > 1
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_counted_observes_rows(spark):
    df, observation = udf.counted(spark.range(123), "myCounter")
    df.write.format("noop").mode("overwrite").save()
    assert observation.get["myCounter"] == 123


def test_process_window_passes_plain_values(spark):
    rows = [(i, "d%d" % (i % 3), 1_700_000_000 + i, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, value int").withColumn(
        "window_start", F.timestamp_seconds(F.col("ts") - F.pmod("ts", F.lit(10)))).withColumn(
        "window_end", F.col("window_start") + F.expr("INTERVAL 10 SECONDS"))

    @udf.plain_records
    def summary(key, window, chunks) -> list[tuple]:
        values = [v for chunk in chunks for v in chunk["value"]]
        return [(key, *window, len(values), sum(values))] if key != "d2" else []

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out = udf.process_window(df, "id", "window_start", "window_end", summary,
                                 "id string, window_start timestamp, window_end timestamp, n long, "
                                 "s long", partitions=2).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = df.where("id != 'd2'").groupBy("id", "window_start", "window_end").agg(
        F.count("*").alias("n"), F.sum("value").alias("s"))
    assert sorted(map(tuple, out)) == sorted(map(tuple, expected.collect()))
