"""Running aggregates equal a sequential model, however the order is cut into blocks."""

from __future__ import annotations

import random

import pytest

from tidemill.operators.running import RunningAgg, _edges, _with_block, running_aggregate

AGGS = [RunningAgg("s", "sum", "v"), RunningAgg("c", "count"), RunningAgg("mx", "max", "v"),
        RunningAgg("mn", "min", "v"), RunningAgg("f", "first", "v"),
        RunningAgg("cc", "concat", "t")]


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["warm"] * 2 + [f"k{i}" for i in range(20)] + [None]
    # One row lies far behind all others.
    seqs = rng.sample(range(10 * n), n - 1) + [10 ** 15]
    return [(s, rng.choice(keys), rng.choice((None, *range(-50, 50))), rng.choice((*"xyz", None)))
            for s in seqs]


def _model(rows, include_current: bool):
    out = {}
    by_key: dict = {}
    for seq, key, v, t in sorted(rows, key=lambda r: r[0]):
        prior = by_key.setdefault(key, [])
        seen = prior + [(v, t)] if include_current else prior
        vals = [x for x, _ in seen if x is not None]
        texts = [y for _, y in seen if y is not None]
        out[seq] = (sum(vals) if vals else None, len(seen), max(vals, default=None),
                    min(vals, default=None), seen[0][0] if seen else None,
                    "".join(texts) if texts else None)
        prior.append((v, t))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("rows_per_block", [1_000_000, 30])
def test_matches_sequential_model(spark, seed, include_current, rows_per_block):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "seq long, k string, v int, t string")
    out = running_aggregate(df, ["k"], ["seq"], AGGS, include_current=include_current,
                            rows_per_block=rows_per_block)
    got = {r.seq: (r.s, r.c, r.mx, r.mn, r.f, r.cc) for r in out.collect()}
    assert got == _model(rows, include_current)


def test_global_prefix_without_key(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "seq long, k string, v int, t string")
    out = running_aggregate(df, [], ["seq"], [RunningAgg("mx", "max", "v")],
                            include_current=False, rows_per_block=80)
    best, expected = None, {}
    for seq, _, v, _ in sorted(rows, key=lambda r: r[0]):
        expected[seq] = best
        best = max((x for x in (best, v) if x is not None), default=None)
    assert {r.seq: r.mx for r in out.collect()} == expected


def test_two_column_order_with_leading_blocks(spark):
    rows = [(p, o, "u" if o % 3 else "w", str(o % 10)) for p in range(3) for o in range(40)]
    df = spark.createDataFrame(rows, "p int, o long, k string, t string")
    out = running_aggregate(df, ["k"], ["p", "o"], [RunningAgg("cc", "concat", "t")],
                            block_cols=2, rows_per_block=30)
    acc: dict = {}
    expected = {}
    for p, o, k, t in sorted(rows):
        acc[k] = acc.get(k, "") + t
        expected[(p, o)] = acc[k]
    assert {(r.p, r.o): r.cc for r in out.collect()} == expected


def test_blocks_are_even_whatever_the_values(spark):
    rows = [(i if i < 990 else 10 ** 12 * i,) for i in range(1000)]
    df = spark.createDataFrame(rows, "seq long")
    edges = _edges(df, "seq", rows_per_block=100, min_blocks=1)
    sizes = [r["count"] for r in _with_block(df, "seq", edges).groupBy("_blk").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 110
