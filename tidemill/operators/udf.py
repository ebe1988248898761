"""User-supplied functions over records: maps, flat maps, keyed folds and whole-window calls.

Column expressions are always preferred (they stay in the JVM); these operators are the
fallback for logic that only exists as Python. All of them hand Python whole Arrow batches
(pandas), never one row at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

PandasMap = Callable[[pd.DataFrame], pd.DataFrame]
# Results of per-group calls are handed back to Spark in batches of about this many rows.
OUTPUT_BATCH_ROWS = 10_000


def map_records(df: DataFrame, fn: PandasMap, schema: T.StructType | str) -> DataFrame:
    """Apply a one-to-one function to every record, batch by batch.

    ``fn`` receives a pandas batch and must return exactly one output row per input row.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError("map_records: the function must return one row per record")
            yield out
    return df.mapInPandas(run, schema)


def map_with_setup(df: DataFrame, setup: Callable[[], object],
                   fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                   schema: T.StructType | str) -> DataFrame:
    """One-to-one map whose ``setup()`` runs once per task before its first record.

    ``fn(state, batch)`` gets the object ``setup`` returned (a client, a model, a counter).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        started = False
        for batch in batches:
            if not started:
                state = setup()
                started = True
            out = fn(state, batch)
            if len(out) != len(batch):
                raise ValueError("map_with_setup: the function must return one row per record")
            yield out
    return df.mapInPandas(run, schema)


def flat_map_records(df: DataFrame, fn: PandasMap, schema: T.StructType | str) -> DataFrame:
    """Apply a one-to-many function: each batch may give any number of output rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out):
                yield out
    return df.mapInPandas(run, schema)


def keyed_reduce(df: DataFrame, key: str, order: str, value: str,
                 reducer: Callable[[object, object], object],
                 value_type: T.DataType, partitions: int | None = None) -> DataFrame:
    """Fold ``reducer`` over each key's values in ``order`` and emit every intermediate result.

    A key's first record passes through unchanged; each later record emits
    ``reducer(accumulator, value)``. Rows are hash-partitioned by key and sorted within each
    partition, and the accumulator is carried across Arrow batches, so a key never has to fit
    in memory. An arbitrary fold is sequential per key: a hot key is one task's work.
    """
    schema = T.StructType([
        T.StructField(key, df.schema[key].dataType),
        T.StructField(order, df.schema[order].dataType),
        T.StructField(value, value_type),
    ])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = object()
        acc = None
        for batch in batches:
            keys = batch[key].tolist()
            values = batch[value].tolist()
            out = []
            for k, v in zip(keys, values):
                if k != current_key:
                    current_key, acc = k, v
                else:
                    acc = reducer(acc, v)
                out.append(acc)
            yield pd.DataFrame({key: keys, order: batch[order].values, value: out})

    parts = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    arranged = (df.select(key, order, value)
                .repartition(int(parts), key)
                .sortWithinPartitions(key, order))
    return arranged.mapInPandas(run, schema)


def plain_records(fn: Callable) -> Callable:
    """Mark a window function that takes and gives plain Python values instead of pandas frames.

    :func:`process_window` then passes ``chunks`` as dictionaries from each column, without key and
    window, to the list of its values, and the window as two ``numpy.datetime64``; the function
    returns its rows as tuples in the order of the schema. Building data frames takes some hundred
    times longer than a call itself, which counts where most windows have only a few records.
    """
    fn.plain_records = True
    return fn


def process_window(df: DataFrame, key: str, window_start: str, window_end: str,
                   fn: Callable[[object, tuple, Iterator[pd.DataFrame]], pd.DataFrame],
                   schema: T.StructType | str, partitions: int | None = None) -> DataFrame:
    """Call ``fn(key, (start, end), chunks)`` once per key and window; it may emit any rows.

    ``chunks`` iterates over the window's records in pandas pieces, so a window of any size is
    streamed through the function rather than held in memory (``pd.concat(list(chunks))``
    gives the whole window when it is known to be small). Rows are hash-partitioned by
    (key, window) and sorted; each task cuts its Arrow batches into runs of one window and
    hands consecutive runs of the same window to one call. Functions marked with
    :func:`plain_records` get and give plain values.
    """
    group_cols = [key, window_start, window_end]
    plain = getattr(fn, "plain_records", False)
    others = [c for c in df.columns if c not in group_cols]
    names = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).names

    def pieces(batches: Iterator[pd.DataFrame]):
        """(window, rows) runs of consecutive rows of one window, cut with numpy."""
        for batch in batches:
            n = len(batch)
            if n == 0:
                continue
            keys, starts_at, ends_at = (batch[c].to_numpy() for c in group_cols)
            change = np.ones(n, dtype=bool)
            change[1:] = (keys[1:] != keys[:-1]) | (starts_at[1:] != starts_at[:-1])
            firsts = np.flatnonzero(change)
            lasts = np.append(firsts[1:], n)
            if plain:
                columns = {c: batch[c].tolist() for c in others}
                for k, ws, we, a, b in zip(keys[firsts], starts_at[firsts], ends_at[firsts],
                                           firsts.tolist(), lasts.tolist()):
                    yield (k, ws, we), {c: values[a:b] for c, values in columns.items()}
                continue
            for a, b in zip(firsts.tolist(), lasts.tolist()):
                yield (keys[a], starts_at[a], ends_at[a]), batch.iloc[a:b]

    def run_plain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = []
        for (k, ws, we), runs in itertools.groupby(pieces(batches), key=lambda p: p[0]):
            ready.extend(fn(k, (ws, we), (rows for _, rows in runs)))
            if len(ready) >= OUTPUT_BATCH_ROWS:
                yield pd.DataFrame(dict(zip(names, map(list, zip(*ready)))))
                ready = []
        if ready:
            yield pd.DataFrame(dict(zip(names, map(list, zip(*ready)))))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready, rows_ready = [], 0
        for (k, ws, we), runs in itertools.groupby(pieces(batches), key=lambda p: p[0]):
            group = (rows for _, rows in runs)
            out = fn(k, (pd.Timestamp(ws), pd.Timestamp(we)), group)
            for _ in group:  # a function that stopped early still moves past its window
                pass
            if out is not None and len(out):
                ready.append(out)
                rows_ready += len(out)
            if rows_ready >= OUTPUT_BATCH_ROWS:
                # Many small results go back to Spark as one Arrow batch.
                yield pd.concat(ready, ignore_index=True)
                ready, rows_ready = [], 0
        if ready:
            yield pd.concat(ready, ignore_index=True)

    parts = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arranged = (df.repartition(parts, key, window_start)
                .sortWithinPartitions(key, window_start))
    return arranged.mapInPandas(run_plain if plain else run, schema)


def counted(df: DataFrame, name: str) -> tuple[DataFrame, object]:
    """Pass records through unchanged while a named counter counts them.

    Returns the DataFrame and an ``Observation``; after an action on the DataFrame,
    ``observation.get[name]`` holds the number of records that passed.
    """
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias(name)), observation
