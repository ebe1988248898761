"""Window sums, watermarks and late data on a small fixture with known answers."""

from __future__ import annotations

import datetime as dt

from tidemill.operators.events import with_tumbling_window

# Made-up readings: values are powers of two so each sum shows which rows were counted.
ROWS = [(0, "a", 3, 1), (1, "a", 1, 2), (2, "b", 5, 4), (3, "a", 11, 8), (4, "a", 7, 16),
        (5, "b", 12, 32), (6, "a", 9, 64), (7, "a", 8, 128), (8, "a", 22, 256)]


def _events(spark):
    return spark.createDataFrame(ROWS, "seq long, id string, ts int, value int")


def _sums(df):
    return {(r.id, r.window_start.replace(tzinfo=None)): (r.ts, r.value) for r in df.collect()}


def _t(s):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)


def test_window_boundaries_floor_toward_minus_infinity(spark):
    df = spark.createDataFrame([(0, "a", -1, 1), (1, "a", 0, 1), (2, "a", 9, 1), (3, "a", 10, 1)],
                               "seq long, id string, ts int, value int")
    starts = [r._wstart for r in with_tumbling_window(df).orderBy("seq").collect()]
    assert starts == [-10, 0, 0, 10]
