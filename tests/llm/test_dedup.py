"""Exact and near deduplication against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_rows
from tidemill.llm import near_dedup
from tidemill.llm.exact_dedup import EXACT_GROUPS_SQL, exact_groups, unique_documents
from tidemill.llm.components import connected_components


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_groups_equal_the_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    assert_same(exact_groups(docs), duckdb_rows(EXACT_GROUPS_SQL, tables))


def test_colliding_hashes_keep_texts_apart(make_docs):
    docs = make_docs((1, "aa"), (2, "bb"), (3, "AA"), (4, None), (5, ""), (6, "É"), (7, "é"))
    got = exact_groups(docs, keep="smallest", digest=F.length).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {
        1: (1, 2), 2: (2, 1), 3: (1, 2), 4: (4, 2), 5: (4, 2), 6: (6, 1), 7: (7, 1)}


def test_unique_documents(make_docs):
    docs = make_docs((1, "a"), (2, "A"), (2, "A"), (3, None), (None, "b"), (None, "b"), (4, "c"))
    kept = unique_documents(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "b"), (2, "A"), (3, ""), (4, "c")]
    assert unique_documents(docs.limit(0)).count() == 0


def plain_components(docs, percent=85):
    sets = []
    for _, text in docs:
        words = (text or "").lower().split()
        n = min(5, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    names = {r: min(d for (d, _), x in zip(docs, root) if x == r) for r in root}
    return {d: (len(s), names[r]) for (d, _), s, r in zip(docs, sets, root)}


def near_copies(rng, groups=12, each=8):
    """Invented texts with copies whose words were changed here and there."""
    docs = []
    for g in range(groups):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice((4, 30, 200)))]
        for _ in range(each):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(500)}"
            docs.append((len(docs) * 3 % 1000, " ".join(copy)))
    return docs


def test_near_duplicates_equal_brute_force(make_docs, monkeypatch):
    docs = near_copies(random.Random(1)) + [(2001, None), (2002, ""), (2003, " \n"), (2004, "A b"),
                                            (2005, "a B")]
    want = plain_components(docs)
    got = near_dedup.near_duplicates(make_docs(*docs)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    kept = near_dedup.distinct_documents(make_docs(*docs))
    assert {r.doc_id for r in kept.collect()} == {c for _, c in want.values()}
    assert near_dedup.near_duplicates(make_docs((1, "a")).limit(0)).count() == 0


def test_one_row_of_each_component_stays(make_docs):
    text = " ".join(f"w{i}" for i in range(60))
    docs = make_docs((1, text), (1, text + " x"), (1, text + " x"), (2, text + " y"),
                     (None, "one two"), (None, "One  two"), (None, None), (3, ""))
    kept = near_dedup.distinct_documents(docs).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower().split()[:1]) for r in kept) == [
        (0, []), (0, ["one"]), (1, ["w0"]), (3, [])]


@pytest.mark.parametrize("block_size", [3, 2048])
def test_candidates_are_the_close_pairs_that_share_a_key(spark, block_size):
    rng = random.Random(8)
    base = [rng.randrange(1 << 16) for _ in range(near_dedup.POSITIONS)]
    rows = []
    for i in range(60):
        # All share the first chunk; the rest comes from one of four signatures, with changes.
        values = base[:4] + [v ^ (i % 4) for v in base[4:]]
        for k in rng.sample(range(4, near_dedup.POSITIONS), rng.randrange(14)):
            values[k] = rng.randrange(1 << 16)
        rows.append((bytes([i]), np.array(values, np.uint16).tobytes(),
                     near_dedup.index_keys(np.array(values)).tolist()))
    nodes = spark.createDataFrame(rows, "node binary, signature binary, keys array<long>")
    root = {r[0]: r[0] for r in rows}
    for a, x, _ in rows:
        for b, y, _ in rows:
            if (np.frombuffer(x, np.uint16) != np.frombuffer(y, np.uint16)).sum() <= near_dedup.DISTANCE:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    found = connected_components(near_dedup.candidate_links(nodes, block_size)).collect()
    assert {bytes(r.node): bytes(r.root) for r in found} == {n: r for n, r in root.items() if n != r}
    assert len(set(root.values())) == 4


def test_groups_in_several_blocks_keep_all_links(spark):
    docs = near_copies(random.Random(2), groups=3, each=20)
    rows = [(str(i).encode(), str(i % 2).encode(), t) for i, t in docs]
    texts = spark.createDataFrame(rows, "node binary, root binary, text string")
    link = lambda size: {(r.node, r.root) for r in connected_components(
        near_dedup.verified_links(texts, 85, block_bytes=size)).collect()}
    assert link(2000) == link(1 << 22) != set()


def test_components_of_a_long_chain(spark):
    chain = list(range(60))
    random.Random(4).shuffle(chain)
    edges = spark.createDataFrame(list(zip(chain, chain[1:])) + [(100, 101), (5, 5)], "a int, b int")
    got = {(r.node, r.root) for r in connected_components(edges).collect()}
    assert got == {(i, 0) for i in range(1, 60)} | {(101, 100)}
    assert connected_components(edges.limit(0)).count() == 0


def test_signatures_within_the_distance_meet():
    rng = random.Random(6)
    for _ in range(300):
        a = [rng.randrange(1 << 16) for _ in range(near_dedup.POSITIONS)]
        b = list(a)
        for k in rng.sample(range(near_dedup.POSITIONS), 15):
            b[k] ^= 1
        assert set(near_dedup.index_keys(a)) & set(near_dedup.index_keys(b))
