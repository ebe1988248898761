"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

A document's set of word shingles becomes a signature of small MinHash values. Documents whose
signatures differ in few positions must agree in some chunk of positions but for one error at
most (pigeonhole), so each document is filed under every chunk with every one position left
out. Of the documents that meet under a key, those whose signatures are close are candidates.
Candidates that hang together are then compared by their full sets, in blocks of bounded size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tidemill.llm.components import connected_components
from tidemill.llm.words import keep_rows, spaced_words
from tidemill.session import run_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85

# 32 positions of 16 bits in 8 chunks of 4. With one error allowed in a chunk, all pairs that
# differ in 15 positions or fewer meet, and most of those that differ in a few more.
POSITIONS, CHUNK = 32, 4
# Texts that meet are candidates if they differ in this many positions at most. At a similarity of
# 0.85 one pair in ten million differs in more, at 0.8 seven in a million. Texts that merely share
# a passage, with a similarity of 0.3, are this close in 3 % of cases.
DISTANCE = 17
# Text compared within one task, per block; a task holds two blocks at most. Short texts count as
# SHORT_BYTES, so that a block has a bounded number of them.
BLOCK_BYTES, SHORT_BYTES = 4 << 20, 1 << 10
# Signatures compared within one task, per block.
BLOCK_SIGNATURES = 2048

_ODD = np.random.default_rng(20).integers(1 << 62, size=POSITIONS, dtype=np.uint64) * 2 + 1


class Sketch(NamedTuple):
    node: bytes | None  # 128-bit hash of the set; None for a text without words
    n_shingles: int
    signature: bytes | None
    keys: np.ndarray


def shingles(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's distinct runs of five words; a shorter text is one run."""
    words = spaced_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(runs)]
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(runs ^ (runs >> np.uint64(32)))


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash values of a set that isn't empty, reduced to 16 bits each."""
    low = np.fromiter(((found * odd).min() for odd in _ODD), np.uint64, POSITIONS)
    return (low * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)


def index_keys(values: np.ndarray) -> np.ndarray:
    """One key for each position left out of its chunk: that position and the chunk's others."""
    keys = []
    for out in range(POSITIONS):
        start = out - out % CHUNK
        key = out
        for k in range(start, start + CHUNK):
            if k != out:
                key = key << 16 | int(values[k])
        keys.append(key)
    return np.array(keys, np.int64)


def sketch(text: str | None) -> Sketch:
    found = shingles(text)
    if not len(found):
        return Sketch(None, 0, None, np.zeros(0, np.int64))
    values = signature(found)
    return Sketch(xxh3_128_digest(found), len(found), values.astype(np.uint16).tobytes(),
                  index_keys(values))


def sketched(text: Column) -> Column:
    @F.pandas_udf("node binary, n_shingles long, signature binary, keys array<long>")
    def work(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sketch(t) for t in texts], columns=Sketch._fields)

    return work(text)


def positions(signatures: pd.Series) -> np.ndarray:
    """Signatures as one row of 16-bit values each."""
    return np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, POSITIONS)


def close(a: Column, b: Column) -> Column:
    """Whether two signatures differ in few enough positions."""
    @F.pandas_udf("boolean")
    def work(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series((positions(a) != positions(b)).sum(axis=1) <= DISTANCE)

    return work(a, b)


def close_links(nodes: np.ndarray, values: np.ndarray) -> list[tuple[bytes, bytes]]:
    """Links that connect all nodes with close signatures, at most one fewer than nodes."""
    group, links = np.arange(len(nodes)), []
    for i in range(len(nodes) - 1):
        for j in np.flatnonzero((values[i + 1:] != values[i]).sum(axis=1) <= DISTANCE) + i + 1:
            if group[i] != group[j]:
                links.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return links


def block_pairs(rows: DataFrame, blocks: Column) -> DataFrame:
    """``rows`` dealt to ``blocks`` blocks by their ``node``, and repeated for every pair of blocks
    ``i, j`` that theirs is part of, so that any two rows meet in some pair."""
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (rows.withColumn("own", F.pmod(F.hash("node"), blocks)).withColumn("other", other)
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("own", "other"))


def candidate_links(nodes: DataFrame, block_size: int = BLOCK_SIGNATURES) -> DataFrame:
    """Links ``a, b`` that connect all nodes that share a key and have close signatures.

    ``nodes`` has ``node, signature, keys``. All nodes under a key are first compared with the
    smallest one there. Only under keys where some of several others are not close to it can a
    link be missing: there, every two nodes are compared, in tasks of bounded size.
    """
    spark = nodes.sparkSession
    path = run_dir(spark, "near-candidates")
    filed = nodes.select("node", F.explode("keys").alias("key"))
    shared = (filed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("z"),
                                       F.count(F.lit(1)).alias("size")).where("a != z"))
    filed.join(shared.drop("z"), "key").write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")

    signatures = nodes.select("node", "signature")
    pairs = met.where("a != node").select("a", "node").distinct()
    (pairs.join(signatures, "node")
     .join(signatures.toDF("a", "first_signature"), "a")
     .select("a", F.col("node").alias("b"), close(F.col("first_signature"), F.col("signature")).alias("close"))
     .write.parquet(f"{path}/pairs"))
    compared = spark.read.parquet(f"{path}/pairs")

    far = compared.where("not close").select("a", F.col("b").alias("node"))
    mixed = met.where("size > 2").join(far, ["a", "node"], "left_semi").select("key").distinct()
    blocks = F.ceil(F.col("size") / block_size).cast("int")
    rest = met.join(mixed, "key", "left_semi").join(signatures, "node")
    # Small keys share tasks, about as many rows in each as a pair of blocks has.
    tasks = max(1, met.count() // block_size)
    task = F.when(blocks == 1, F.pmod(F.xxhash64("key"), F.lit(tasks))).otherwise(F.col("key"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links = set()
        for _, same in group.groupby("key"):
            links.update(close_links(same["node"].to_numpy(), positions(same["signature"])))
        return pd.DataFrame(list(links), columns=["a", "b"])

    more = (block_pairs(rest, blocks).withColumn("task", task).withColumn("alone", blocks == 1)
            .select("task", "alone", "i", "j", "key", "node", "signature")
            .groupBy("task", "alone", "i", "j").applyInPandas(compare, "a binary, b binary"))
    return compared.where("close").select("a", "b").unionAll(more)


def linked(nodes: list[bytes], texts: list[str], percent: int) -> list[tuple[bytes, bytes]]:
    """Links that connect all texts similar enough, at most one fewer than there are texts."""
    sets = dict(zip(nodes, map(shingles, texts)))
    nodes, found = list(sets), list(sets.values())
    sizes = np.array([len(s) for s in found])
    order = np.argsort(sizes, kind="stable")
    nodes, found, sizes = [nodes[i] for i in order], [found[i] for i in order], sizes[order]
    _, every = np.unique(np.concatenate(found), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    own = np.zeros(every.max() + 1, np.int32)
    group, links = np.arange(len(nodes)), []
    for i in range(len(nodes)):
        # Larger sets that are not too large to be similar.
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        if last <= i + 1:
            continue
        mine = every[starts[i]:starts[i + 1]]
        own[mine] = 1
        shared = np.add.reduceat(own[every[starts[i + 1]:starts[last]]],
                                 starts[i + 1:last] - starts[i + 1])
        own[mine] = 0
        union = sizes[i] + sizes[i + 1:last] - shared
        for j in np.flatnonzero(100 * shared >= percent * union) + i + 1:
            if group[i] != group[j]:
                links.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return links


def verified_links(texts: DataFrame, percent: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Links between the texts of each candidate group, confirmed on full sets.

    ``texts`` has ``node, root, text``. A group larger than a block is dealt to several, and
    every two blocks meet in a task of their own, so that no group is too large for a task.
    """
    size = F.greatest(F.octet_length("text"), F.lit(SHORT_BYTES))
    sizes = texts.groupBy("root").agg(F.ceil(F.sum(size) / block_bytes).cast("int").alias("blocks"))
    tasks = (block_pairs(texts.join(sizes, "root"), F.col("blocks"))
             .select("root", "i", "j", "node", "text"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(linked(list(group["node"]), list(group["text"]), percent),
                            columns=["a", "b"])

    return tasks.groupBy("root", "i", "j").applyInPandas(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row with its component of near-duplicates.

    Two texts are linked when the shingles they share are at least ``percent`` of those that
    either has. Equal sets are one node of the graph, however many rows have them. Null texts,
    empty ones and those of white space only have no shingles and no links: each is its own
    component. Null ids never name a component unless it has no other, other columns are ignored,
    and an empty table gives an empty result.

    Returns ``doc_id, n_shingles, component_id, kept, text_hash``; ``component_id`` is the
    component's smallest id and ``kept`` marks the row that has it. Of different texts of a
    component that share this id, one is kept; rows equal in id and text are marked alike.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "near-dedup")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_hash"))
    (texts.withColumn("sketch", sketched(F.col("text")))
     .select("doc_id", "text_hash", "sketch.*").write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")

    (rows.where("node is not null").groupBy("node")
     .agg(F.min(F.struct("doc_id", "text_hash")).alias("example"),
          F.first("signature").alias("signature"), F.first("keys").alias("keys"))
     .write.parquet(f"{path}/nodes"))
    nodes = spark.read.parquet(f"{path}/nodes")
    groups = connected_components(candidate_links(nodes))
    members = groups.unionAll(groups.select(F.col("root").alias("node"), "root").distinct())

    wanted = members.join(nodes.select("node", "example.*"), "node")
    same_row = (texts["doc_id"].eqNullSafe(wanted["doc_id"])
                & (texts["text_hash"] == wanted["text_hash"]))
    full = texts.join(wanted, same_row).select("node", "root", "text").dropDuplicates(["node"])
    components = connected_components(verified_links(full, percent))

    placed = rows.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    names = placed.where("root is not null").groupBy("root").agg(F.min(order).alias("first"))
    named = placed.join(names, "root", "left")
    alone = F.col("root").isNull()
    return named.select(
        "doc_id", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (F.col("first.doc_id").eqNullSafe(F.col("doc_id"))
                  & (F.col("first.text_hash") == F.col("text_hash")))).alias("kept"), "text_hash")


def distinct_documents(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` (``doc_id, text`` and any other columns) with one row of each component of
    near-duplicates, that of the smallest id. ``percent`` is as in ``near_duplicates``."""
    text_hash = "__text_hash"
    kept = near_duplicates(docs, percent).where("kept").withColumnRenamed("text_hash", text_hash)
    return keep_rows(docs.withColumn(text_hash, F.xxhash64("text")), kept,
                     "doc_id", text_hash).drop(text_hash)
