"""Per-key state carried across micro-batches, with one output row per input row or event.

Spark's streaming aggregations emit one row per key and micro-batch. A fold that must emit every
step, or a comparison with earlier rows of the same key, keeps what it needs of the past in
``transformWithState``. Spark stores it per key in RocksDB and writes the changed keys with each
checkpoint, so the work of a micro-batch follows its own rows, not all keys ever seen.

Running counts and first values do the same for groups of keys, which share one state entry: a
micro-batch reads and writes the groups that its keys are in.

Within a micro-batch all rows of a key come together and are put in order; the source must
deliver micro-batches in that order as well. A key's rows of one micro-batch are held in memory,
so ``max_files_per_trigger`` bounds what the busiest key needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.state import GroupStateTimeout

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB; others keep the session's setting."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(PROVIDER) if before is None else spark.conf.set(PROVIDER, before)


# Keys are dealt by hash to this many groups, which share a call and an entry of the state store. A
# call takes about as long as a thousand rows, so one for every key would be most of the work where
# keys have few rows each. The number belongs to the checkpoint: a running job can't change it.
KEY_GROUPS = 16_384
_GROUP = "_group"


def _by_key_group(rows: DataFrame, key: str):
    return rows.withColumn(_GROUP, F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))).groupBy(_GROUP)


def _numbered(keys: pd.Series) -> tuple[np.ndarray, list]:
    """For every row the number of its key, and the keys in the order of their first rows."""
    codes, found = pd.factorize(keys, use_na_sentinel=False)
    return codes, [None if k is None or k != k else k for k in found.tolist()]


def running_count_stream(rows: DataFrame, key: str, order: list[str], out: str = "n") -> DataFrame:
    """For every row, the number of rows with the same ``key`` up to it (in ``order``)."""
    fields = [f for f in rows.schema.fields]
    schema = T.StructType(fields + [T.StructField(out, T.LongType())])
    columns = [f.name for f in fields]
    state_schema = T.StructType([T.StructField("keys", T.ArrayType(rows.schema[key].dataType)),
                                 T.StructField("seen", T.ArrayType(T.LongType()))])

    def step(group, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = dict(zip(*state.get)) if state.exists else {}
        pdf = pd.concat(list(batches), ignore_index=True)
        if len(pdf) > 1:
            pdf = pdf.sort_values(order, kind="stable", ignore_index=True)
        codes, keys = _numbered(pdf[key])
        before = np.array([seen.get(k, 0) for k in keys], dtype="int64")
        pdf[out] = before[codes] + pdf.groupby(codes).cumcount().to_numpy() + 1
        seen.update(zip(keys, (before + np.bincount(codes)).tolist()))
        state.update((list(seen), list(seen.values())))
        yield pdf[columns + [out]]

    return _by_key_group(rows, key).applyInPandasWithState(
        step, schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def keep_first_stream(rows: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Every row with the ``value`` of the first row of its ``key``."""
    columns = rows.columns
    state_schema = T.StructType([T.StructField("keys", T.ArrayType(rows.schema[key].dataType)),
                                 T.StructField("firsts", T.ArrayType(rows.schema[value].dataType))])

    def step(group, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        firsts = dict(zip(*state.get)) if state.exists else {}
        known = len(firsts)
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(
            order, kind="stable", ignore_index=True)
        codes, keys = _numbered(pdf[key])
        _, places = np.unique(codes, return_index=True)
        for k, v in zip(keys, pdf[value].iloc[places].tolist()):
            firsts.setdefault(k, v)
        if len(firsts) > known:
            state.update((list(firsts), list(firsts.values())))
        kept = pd.Series([firsts[k] for k in keys], dtype=pdf[value].dtype)
        pdf[value] = kept.iloc[codes].to_numpy()
        yield pdf[columns]

    return _by_key_group(rows, key).applyInPandasWithState(
        step, rows.schema, state_schema, "append", GroupStateTimeout.NoTimeout)


class _Fold(StatefulProcessor):
    """Keeps one record per key: the result so far."""

    def __init__(self, order: str, fields: T.StructType, reducer: Callable[[Row, Row], Row]):
        self.order, self.fields, self.reducer = order, fields, reducer

    def init(self, handle) -> None:
        self.result = handle.getValueState("result", self.fields)

    def handleInputRows(self, key, rows: Iterator[Row], timers) -> Iterator[Row]:
        names = self.fields.names
        record = Row(*names)
        result = record(*self.result.get()) if self.result.exists() else None
        for row in sorted(rows, key=lambda r: r[self.order]):
            new = record(*(row[name] for name in names))
            result = new if result is None else self.reducer(result, new)
            yield Row(**{self.order: row[self.order]}, **result.asDict())
        self.result.update(tuple(result))

    def close(self) -> None:
        pass


def keyed_reduce_stream(records: DataFrame, key: str, order: str,
                        reducer: Callable[[Row, Row], Row]) -> DataFrame:
    """Fold ``reducer`` over each key's records in ``order`` and emit the result after each.

    A key's first record is itself the first result; every later one gives ``reducer(result so
    far, record)``, which returns a record with the same fields. Records have all columns but
    ``order``. The result so far outlives micro-batches and restarts, so results are those of
    one uninterrupted fold. Start the query within :func:`rocksdb_state`.
    """
    fields = T.StructType([f for f in records.schema if f.name != order])
    schema = T.StructType([records.schema[order], *fields])
    return records.groupBy(key).transformWithState(
        _Fold(order, fields, reducer), schema, "append", "None")


class _Unusual(StatefulProcessor):
    """Keeps the latest values of each key, oldest first."""

    def __init__(self, order: str, value: str, history: int, factor: float, columns: list[str]):
        self.order, self.value, self.columns = order, value, columns
        self.history, self.factor = history, factor

    def init(self, handle) -> None:
        self.latest = handle.getValueState("latest", "values array<double>")

    def handleInputRows(self, key, batches: Iterator[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(self.order, kind="stable")
        before = list(self.latest.get()[0]) if self.latest.exists() else []
        values = np.concatenate([before, rows[self.value].to_numpy(np.float64)])
        self.latest.update((values[-self.history:].tolist(),))
        first = max(self.history - len(before), 0)  # row with enough values before it
        for start in range(first, len(rows), CHUNK_ROWS):
            part = rows.iloc[start:start + CHUNK_ROWS]
            at = start + len(before)
            windows = np.lib.stride_tricks.sliding_window_view(
                values[at - self.history:at + len(part) - 1], self.history)
            usual = np.median(windows, axis=1)
            spread = np.median(np.abs(windows - usual[:, None]), axis=1)
            odd = np.abs(part[self.value].to_numpy(np.float64) - usual) > self.factor * spread
            if odd.any():
                yield part[self.columns][odd].assign(usual=usual[odd], spread=spread[odd])

    def close(self) -> None:
        pass


# Rows whose windows of earlier values are in memory at once.
CHUNK_ROWS = 20_000


def unusual_values_stream(records: DataFrame, key: str, order: str, value: str,
                          history: int = 50, factor: float = 6.0) -> DataFrame:
    """Records whose ``value`` is far from the ``history`` values of their key just before it.

    ``usual`` is the median of these values and ``spread`` the median of their distances from it;
    a record is unusual if it is more than ``factor`` times the spread away. A key's first
    ``history`` records are not judged. Start the query within :func:`rocksdb_state`.
    """
    schema = T.StructType([*records.schema, T.StructField("usual", T.DoubleType()),
                           T.StructField("spread", T.DoubleType())])
    return records.groupBy(key).transformWithStateInPandas(
        _Unusual(order, value, history, factor, records.columns), schema, "append", "None")
