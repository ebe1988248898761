"""Periodic runs against a scan of every period."""

from __future__ import annotations

import random
import time

from tidemill.llm.periodic_runs import Run, collapse_runs, collapsed, find_runs


def plain_runs(words):
    """Every stretch in which words so far apart are identical, for each distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(6, 4 * period):
                found.setdefault((i, length), period)
            i = end + 1
    return sorted((Run(*stretch, period) for stretch, period in found.items()),
                  key=lambda r: (r.start, r.period))


def test_runs_equal_a_plain_scan():
    rng, total = random.Random(1), 0
    for _ in range(3000):
        kinds = rng.choice((1, 2, 3, 10))
        words = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.6:
            start, period = rng.randrange(len(words)), rng.randrange(1, 20)
            words[start:] = [words[i - (i - start) // period * period]
                             for i in range(start, len(words))]
        assert find_runs(words) == plain_runs(words)
        total += len(find_runs(words))
    assert total > 1000


def test_collapsed_keeps_one_period():
    words = b"go a b a b a b a b a stop no no no no no no".split()
    runs = find_runs(words)
    assert runs == [(1, 9, 2), (11, 6, 1)]
    assert collapsed(words, runs) == b"go a b stop no"


def test_time_grows_with_the_text():
    def seconds(n):
        texts = [[b"a"] * n, [b"%d" % (i % 9) for i in range(n)], [b"%d" % (i % (n // 5)) for i in range(n)],
                 [b"x%d" % i if i % 6 == 5 else b"%d" % (i % 6) for i in range(n)]]
        start = time.process_time()
        assert [len(find_runs(t)) for t in texts] == [1, 1, 1, 0]
        return time.process_time() - start

    assert seconds(80_000) < 16 * seconds(20_000)


def test_texts_without_runs_stay(make_docs):
    docs = make_docs((1, None), (2, ""), (3, " \n"), (4, "one  two\nthree"), (None, "ha " * 20),
                     (5, "é É " * 9), (5, "é É " * 9), (6, "w " * 200_000 + "end"))
    got = collapse_runs(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in got.collect() if r.text is not None) == [
        (0, "ha"), (2, ""), (3, " \n"), (4, "one  two\nthree"), (5, "é É"), (5, "é É"), (6, "w end")]
    assert collapse_runs(docs.limit(0)).count() == 0
