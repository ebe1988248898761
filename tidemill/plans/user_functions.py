"""Jobs that run user-supplied Python functions over the line tables.

They show the slow path the library offers for logic that only exists as Python: the
functions see pandas batches, or plain lists where windows are small. Each one has a Column-expression twin elsewhere in the library
(parsing, tokenizing, running sums, window sums) that gives the same rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.operators import udf
from tidemill.operators.events import with_tumbling_window
from tidemill.plans.readings import valid_events
from tidemill.session import run_dir
from tidemill.sources.tables import LINE_SCHEMA, event_lines, text_lines

FIELDS_SCHEMA = "seq long, id string, ts_text string, value_text string, fields int"


def _line_fields(batch: pd.DataFrame) -> pd.DataFrame:
    """A user parser: split ``id,ts,value`` with trailing empty fields dropped."""
    def fields(line):
        kept = line.rstrip(",") if line else line
        return [] if line and not kept else (kept or "").split(",")

    parts = batch["value"].map(fields)

    def field(i):
        return parts.map(lambda p: p[i] if len(p) > i else None)
    return pd.DataFrame({"seq": batch["seq"], "id": field(0), "ts_text": field(1),
                         "value_text": field(2), "fields": parts.map(len).astype("int32")})


def map_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading line mapped by a Python function to its raw fields."""
    lines = event_lines(spark, tables_dir).select("seq", "value")
    return udf.map_records(lines, _line_fields, FIELDS_SCHEMA)


def _setup_counter():
    return {"task": TaskContext.get().partitionId(), "myCounter": 0}


def _pass_and_count(state, batch: pd.DataFrame) -> pd.DataFrame:
    before = state["myCounter"]
    state["myCounter"] += len(batch)
    return batch.assign(task=state["task"], myCounter=range(before + 1, state["myCounter"] + 1))


def map_with_setup(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Identity map whose setup registers the counter ``myCounter`` once per task.

    Each record is stored with the counter's reading, so that repeated tasks count once. Below
    ``base``, ``counters`` has the total over all tasks (``name, value``).
    """
    base = base or run_dir(spark, "map-with-setup")
    schema = T.StructType([*LINE_SCHEMA, T.StructField("task", T.IntegerType()),
                           T.StructField("myCounter", T.LongType())])
    (udf.map_with_setup(event_lines(spark, tables_dir), _setup_counter, _pass_and_count, schema)
     .write.parquet(f"{base}/out"))
    out = spark.read.parquet(f"{base}/out")
    (out.groupBy("task").agg(F.max("myCounter").alias("n"))
     .agg(F.lit("myCounter").alias("name"), F.coalesce(F.sum("n"), F.lit(0)).alias("value"))
     .write.parquet(f"{base}/counters"))
    return out.drop("task", "myCounter")


def _tokens(batch: pd.DataFrame) -> pd.DataFrame:
    """A user tokenizer: single spaces, trailing empty tokens dropped."""
    seqs, positions, words = [], [], []
    for seq, line in zip(batch["seq"].tolist(), batch["value"].tolist()):
        parts = [""] if line == "" else (line.rstrip(" ").split(" ") if line.rstrip(" ") else [])
        seqs.extend([seq] * len(parts))
        positions.extend(range(len(parts)))
        words.extend(parts)
    return pd.DataFrame({"seq": pd.Series(seqs, dtype="int64"),
                         "pos": pd.Series(positions, dtype="int32"),
                         "word": pd.Series(words, dtype=object)})


def flat_map_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines flat-mapped by a Python tokenizer into ``seq, pos, word``."""
    lines = text_lines(spark, tables_dir).select("seq", "value")
    return udf.flat_map_records(lines, _tokens, "seq long, pos int, word string")


def keyed_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device in arrival order, a Python fold (64-bit sum) emitting every step."""
    events = valid_events(spark, tables_dir).select(
        "id", "seq", F.col("value").cast("long").alias("value"))
    return udf.keyed_reduce(events, "id", "seq", "value", lambda a, b: a + b, T.LongType())


WINDOW_SUMMARY_SCHEMA = ("id string, window_start timestamp, window_end timestamp, records long, "
                         "first_seq long, value long, max_value int")


@udf.plain_records
def window_summary(key, window, chunks) -> list[tuple]:
    """A user function over a whole window, folding over its records piece by piece."""
    records, first_seq, total, largest = 0, None, 0, None
    for chunk in chunks:
        seqs, values = chunk["seq"], chunk["value"]
        records += len(seqs)
        low, high = min(seqs), max(values)
        first_seq = low if first_seq is None or low < first_seq else first_seq
        largest = high if largest is None or high > largest else largest
        total += sum(values)
    return [(key, *window, records, first_seq, total, largest)]


def process_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Python function called with each device window and all of its records."""
    windowed = with_tumbling_window(valid_events(spark, tables_dir)).select(
        "id", "window_start", "window_end", "seq", "value")
    return udf.process_window(windowed, "id", "window_start", "window_end", window_summary,
                              WINDOW_SUMMARY_SCHEMA)


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass every line through a counter named ``myCounter`` and report its final value."""
    lines, observation = udf.counted(event_lines(spark, tables_dir), "myCounter")
    lines.write.format("noop").mode("overwrite").save()
    total = int(observation.get["myCounter"])
    return spark.createDataFrame([("myCounter", total)], "name string, value long")
