"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math
import random
from collections import Counter

from tidemill.operators.sketches import distinct_estimate, heavy_hitters, quantiles


def _tokens(spark, n=60000, seed=7):
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) ** 1.1 for i in range(len(vocab))]
    words = rng.choices(vocab, weights=weights, k=n)
    return words, spark.createDataFrame([(i, w) for i, w in enumerate(words)],
                                        "seq long, word string").repartition(6)


def test_heavy_hitters_bounds(spark):
    words, df = _tokens(spark)
    exact = Counter(words)
    n = len(words)
    got = {r.word: r.est_count for r in heavy_hitters(df, slack=0.005).collect()}
    slack = 0.005 * n
    for word, count in exact.items():
        if count >= 0.01 * n:
            assert word in got
        if word in got:
            assert abs(got[word] - count) <= slack
            assert count >= 0.01 * n - slack


def test_heavy_hitters_default_slack(spark):
    words, df = _tokens(spark, seed=11)
    exact = Counter(words)
    n = len(words)
    got = {r.word: r.est_count for r in heavy_hitters(df).collect()}
    assert {w for w, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[w] >= 0.009 * n and abs(got[w] - exact[w]) <= 0.001 * n for w in got)


def test_heavy_hitters_of_nothing(spark):
    assert heavy_hitters(spark.createDataFrame([], "word string")).collect() == []


def test_distinct_estimate_within_five_percent(spark):
    rng = random.Random(3)
    rows = [(h, f"x{rng.randint(0, 20000)}") for h in range(3) for _ in range(20000)]
    df = spark.createDataFrame(rows, "hour int, word string")
    exact = {}
    for h, w in rows:
        exact.setdefault(h, set()).add(w)
    for r in distinct_estimate(df, ["hour"], "word").collect():
        assert abs(r.distinct_words - len(exact[r.hour])) <= 0.05 * len(exact[r.hour])


def test_quantile_ranks(spark):
    rng = random.Random(5)
    rows = [(k, rng.randint(-1000, 10**6)) for k in ("a", "b") for _ in range(5000)]
    df = spark.createDataFrame(rows, "id string, value long")
    for r in quantiles(df, ["id"], "value", [0.5, 0.95], ["p50", "p95"]).collect():
        vals = sorted(v for k, v in rows if k == r.id)
        n = len(vals)
        assert r.windows == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)
