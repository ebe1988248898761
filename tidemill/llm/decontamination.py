"""Benchmark decontamination: find test-set passages in training text and take them out.

Windows of the benchmark's normalised words become a hash set on every executor, kept as sorted
arrays beside the benchmark's words. Each text is scanned once: hashes of its own windows propose
hits, the words themselves verify them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemill.llm.words import alnum_words

WINDOW = 10
# Benchmark items go to the executors in blocks of at most this many bytes of text.
BLOCK_BYTES = 16 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


class Lookup(NamedTuple):
    """The different windows of one length, by hash."""
    hashes: np.ndarray  # sorted, each once
    places: np.ndarray  # number of the first word of each window in the block's words
    first: np.ndarray  # where the window's items start in ``items``, and the end of the last
    items: np.ndarray  # numbers of the items that hold each window


class Windows(NamedTuple):
    """Windows of one block of items, to be looked up in any text."""
    seed: int
    ids: list[str]
    words: bytes  # words of all items, each followed by a space
    starts: np.ndarray  # where each word starts in ``words``, and the end of the last
    lookups: dict[int, Lookup]  # by length in words


def word_hashes(words: list[bytes], seed: int) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, given by their hashes."""
    total = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for k in range(length if len(total) else 0):
        total = total * _BASE + hashes[k:k + len(total)]
    return total


def _window(words: bytes, starts: np.ndarray, place: int, length: int) -> bytes:
    return words[starts[place]:starts[place + length] - 1]


def _lookup(hashes: np.ndarray, places: np.ndarray, items: np.ndarray, length: int, words: bytes,
            starts: np.ndarray) -> Lookup | None:
    """The windows as a table, or None if two different ones have the same hash."""
    order = np.lexsort((items, hashes))
    hashes, places, items = hashes[order], places[order], items[order]
    same = hashes[1:] == hashes[:-1]
    for i in np.flatnonzero(same):
        if (_window(words, starts, places[i], length)
                != _window(words, starts, places[i + 1], length)):
            return None
    new = np.concatenate([[True], ~same])
    once = new | np.concatenate([[True], items[1:] != items[:-1]])
    first = np.append(np.flatnonzero(new[once]), once.sum())
    return Lookup(hashes[new], places[new], first.astype(np.uint32), items[once])


def build_windows(items: Iterable[tuple], length: int = WINDOW) -> Windows:
    """Windows of ``(item_id, text)`` rows; a shorter item with words is one window."""
    ids, texts, lengths = [], [], [np.zeros(1, np.uint32)]
    for item_id, text in items:
        words = alnum_words(text)
        if words:
            ids.append(str(item_id))
            texts.append(b" ".join(words) + b" ")
            lengths.append(np.fromiter(map(len, words), np.uint32, len(words)) + np.uint32(1))
    whole, starts = b"".join(texts), np.cumsum(np.concatenate(lengths), dtype=np.uint32)
    counts = [len(n) for n in lengths[1:]]
    for seed in count():
        found: dict[int, list] = {}
        place = 0
        for item, (text, n) in enumerate(zip(texts, counts)):
            hashes = window_hashes(word_hashes(text.split(), seed), min(length, n))
            found.setdefault(min(length, n), []).append(
                (hashes, np.arange(place, place + len(hashes), dtype=np.uint32),
                 np.full(len(hashes), item, np.uint32)))
            place += n
        lookups = {size: _lookup(*map(np.concatenate, zip(*parts)), size, whole, starts)
                   for size, parts in found.items()}
        if None not in lookups.values():
            return Windows(seed, ids, whole, starts, lookups)


def find_windows(words: list[bytes], windows: Windows) -> list[tuple[int, int, list]]:
    """(start, end, items) of every benchmark window in ``words``, by start."""
    found, hashes = [], word_hashes(words, windows.seed)
    for size, table in windows.lookups.items():
        own = window_hashes(hashes, size)
        at = np.minimum(np.searchsorted(table.hashes, own), len(table.hashes) - 1)
        for i in np.flatnonzero(table.hashes[at] == own):
            k = at[i]
            if (b" ".join(words[i:i + size])
                    == _window(windows.words, windows.starts, table.places[k], size)):
                items = table.items[table.first[k]:table.first[k + 1]]
                found.append((int(i), int(i) + size, sorted(windows.ids[n] for n in items)))
    return sorted(found)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of (start, end) spans as disjoint spans, by start."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


HITS = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def _hits(n_words: int, spans, items) -> dict:
    return {"n_words": n_words, "items": sorted(items),
            "spans": [{"start": s, "end": e} for s, e in merged(spans)]}


def _scanner(windows: Windows):
    """A column function that scans texts for one block of windows."""
    shared = SparkSession.active().sparkContext.broadcast(windows)

    @F.pandas_udf(HITS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = alnum_words(text)
            found = find_windows(words, shared.value)
            rows.append(_hits(len(words), [f[:2] for f in found], {i for f in found for i in f[2]}))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def _union(blocks: Column) -> Column:
    """The hits of one text in several blocks as one."""
    @F.pandas_udf(HITS)
    def joined(blocks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_hits(found[0]["n_words"],
                                   [(s["start"], s["end"]) for b in found for s in b["spans"]],
                                   {i for b in found for i in b["items"]})
                             for found in blocks], columns=["n_words", "spans", "items"])

    return joined(blocks)


def with_hits(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW,
              block_bytes: int = BLOCK_BYTES, text_col: str = "text",
              hits_col: str = "hits") -> DataFrame:
    """``docs`` with a column of benchmark hits: ``n_words``, ``spans`` (word positions that lie
    in an occurring window, merged) and ``items`` (ids of the items found, sorted as strings).

    A window is ``length`` consecutive words of a ``benchmark`` item (``item_id, text``); a
    shorter item is one window, one without words none. Null texts have no words. Repeated rows
    are scanned each, an empty benchmark hits nothing, and ``hits_col`` replaces a column of
    that name.

    One block of windows is held by each Python worker at a time. A benchmark larger than
    ``block_bytes`` is dealt to several blocks; every text is then scanned once per block, and
    the hits of equal texts meet under the text's hash.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    parts = [_scanner(build_windows((tuple(r) for r in items.where(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toLocalIterator()), length))
        for b in range(blocks)]
    if blocks == 1:
        return docs.withColumn(hits_col, parts[0](F.col(text_col)))
    key = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text")).dropDuplicates(["key"])
    hits = reduce(DataFrame.unionAll, [texts.select("key", scan("text").alias("hit"))
                                       for scan in parts])
    whole = hits.groupBy("key").agg(F.collect_list("hit").alias("hit"))
    return (docs.withColumn("__text_key", key)
            .join(whole.select(F.col("key").alias("__text_key"), _union(F.col("hit")).alias("__hits")),
                  "__text_key", "left")
            .withColumn(hits_col, F.col("__hits")).drop("__text_key", "__hits"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window; columns as they were."""
    hits = "__benchmark_hits"
    return (with_hits(docs, benchmark, text_col=text_col, hits_col=hits)
            .where(F.size(f"{hits}.spans") == 0).drop(hits))
