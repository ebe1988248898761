"""Periodic runs: stretches of a text in which the same few words follow each other again and again.

The suffixes of a text, in order, form a tree of intervals: all suffixes of an interval begin with
the same words. The tree is walked from the deepest interval up. Each interval lists its places
in the text, every place in the class of the word to its left. Where two intervals join, a
place of one and its neighbour of the other share exactly the words of the joint interval; if
their left words are of different classes too, they are a maximal pair. A maximal pair whose
places are close enough together for what they share to overlap several times is a run as it
stands: its ends need no further look at the text.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.words import utf8

# A run has at least so many words and at least so many times its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4
# The fewest words that the two places of such a pair share, over all periods.
LEAST_SHARED = min(max((LEAST_REPEATS - 1) * period, LEAST_WORDS - period)
                   for period in range(1, LEAST_WORDS + 1))


class Run(NamedTuple):
    start: int
    length: int
    period: int


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the suffixes in order and how many words each shares with the next (0 for the last).

    ``words`` are numbers from 0 on. Suffixes that share fewer than ``LEAST_SHARED`` words with
    both neighbours are left out.
    """
    n, size, ranks = len(words), 1, [words]
    while ranks[-1].max() < n - 1:
        ahead = np.zeros(n, np.int64)
        ahead[:n - size] = ranks[-1][size:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + ahead, return_inverse=True)[1])
        size *= 2
    if size < LEAST_SHARED:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    a, b = order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks):
        rank = np.append(rank, -1)
        same = rank[a] == rank[b]
        a += size * same
        b += size * same
        size //= 2
    shared = np.append(a - order[:-1], 0)
    deep = shared >= LEAST_SHARED
    used = deep | np.append(False, deep[:-1])
    return order[used], (shared * deep)[used]


def maximal_pairs(order: np.ndarray, shared: np.ndarray,
                  left: list[int]) -> Iterator[tuple[int, int, int]]:
    """Neighbouring places ``(a, b, words shared)`` that neither side extends, deepest first."""
    intervals: list[tuple[int, list[int]]] = []
    for place, depth in zip(order.tolist(), shared.tolist()):
        places = [place]
        while intervals and intervals[-1][0] >= depth:
            common, many = intervals.pop()
            if len(many) < len(places):
                many, places = places, many
            for a in places:
                at = bisect(many, a)
                for b in many[max(at - 1, 0):at + 1]:
                    if left[a] != left[b]:
                        yield min(a, b), max(a, b), common
            for a in places:
                insort(many, a)
            places = many
        if depth:
            intervals.append((depth, places))


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of a text by start, then period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(w, len(numbers)) for w in words]
    order, shared = sorted_suffixes(np.array(ids, np.int64))
    periods: dict[tuple[int, int], int] = {}
    for a, b, common in maximal_pairs(order, shared, [-1, *ids]):
        period, length = b - a, b - a + common
        if common >= (LEAST_REPEATS - 1) * period and length >= LEAST_WORDS:
            # Places further apart may show the same stretch with a multiple of its period.
            periods[a, length] = min(period, periods.get((a, length), period))
    return sorted((Run(*stretch, period) for stretch, period in periods.items()),
                  key=lambda r: (r.start, r.period))


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without what repeats the first period of a run, joined by single spaces."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for run in runs:
            edges[run.start + run.period] += 1
            edges[run.start + run.length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """``n_words``, ``runs`` (``start, length, period`` in words, by start) and ``collapsed``, the
    text with one period left of every run, its words joined by single spaces.

    Words are parted by ASCII white space and compared as they are. A run is a stretch of at least
    six words and four periods, as long as the period holds, with its smallest period. Null
    texts, empty ones and those of white space only have no words and no runs.
    """
    @F.pandas_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, "
                  "collapsed string")
    def work(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = utf8(text).split()
            runs = find_runs(words)
            rows.append((len(words), [r._asdict() for r in runs],
                         collapsed(words, runs).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return work(text)


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the repeats of all periodic runs taken out of their texts.

    Texts without a run stay as they are, null ones too. Rows are judged one by one, so repeated
    rows, null ids and further columns pass through; an empty table gives an empty result.
    """
    found = "__periodic_runs"
    text = F.when(F.size(f"{found}.runs") > 0, F.col(f"{found}.collapsed")).otherwise(F.col(text_col))
    return (docs.withColumn(found, periodic_runs(F.col(text_col)))
            .withColumn(text_col, text).drop(found))
