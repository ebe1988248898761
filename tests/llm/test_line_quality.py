"""Quality rules against a plain count over made-up texts and the odd tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from tidemill.llm.line_quality import judge_quality
from tidemill.llm.queries import documents_line_quality


def plain_quality(docs, most_documents):
    """``doc_id -> quality`` for ``(doc_id, text, source)``."""
    key = lambda line: " ".join(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", line))
    pages = defaultdict(set)
    for _, text, host in docs:
        for line in (text or "").split("\n"):
            pages[host, key(line)].add(text)
    found = {}
    for doc_id, text, host in docs:
        text = text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times, hit = Counter(windows), set()
        for i, window in enumerate(windows):
            if times[window] > 1:
                hit |= set(range(i, i + 8))
        full = [line for line in lines if re.search(r"[^\x20\x09-\x0D]", line)]
        common = {key(line): 0 for line in lines
                  if key(line) and len(pages[host, key(line)]) > most_documents}
        removed = sum(len(line) for line in lines if key(line) in common)
        failed = len(words) < 20 or 100 * len(hit) > 30 * len(words)
        found[doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(full) - len(set(full)), len(hit), failed, removed,
                         not failed and 2 * removed <= len(text))
    return found


def test_made_up_texts_equal_a_plain_count(make_docs):
    rng = random.Random(3)
    common = ["Home | About us 1", "home|about us 2", "All rights reserved.", "é à ü", " ", "", "# 12"]
    docs = [(1, None, "a"), (2, "", "a"), (3, " \n\t\n", None), (4, "x " * 3000, "b")]
    for i in range(10, 150):
        lines = [" ".join(f"w{rng.randrange(rng.choice((3, 500)))}" for _ in range(rng.randrange(12)))
                 for _ in range(rng.randrange(1, 9))] + rng.sample(common, 3)
        rng.shuffle(lines)
        docs.append((i, "\n".join(lines), rng.choice(("a", "a", "b", None))))
    got = judge_quality(make_docs(*docs), most_documents=8).collect()
    assert {r.doc_id: tuple(r.quality) for r in got} == plain_quality(docs, 8)
    texts = {r.doc_id: r.text for r in got}
    assert texts[1] is None and texts[4] == docs[3][1]
    assert not any("All rights reserved." in (texts[i] or "") for i, _, host in docs if host == "a")


def test_repeated_rows_and_empty_tables(make_docs):
    rows = [(1, "one line of ten words that stands on every copy"), (None, None)] * 20
    got = judge_quality(make_docs(*rows), most_documents=5)
    assert got.columns == make_docs(*rows).columns + ["quality"]
    assert got.count() == 40 and not got.where("quality.boilerplate_chars > 0").count()
    assert judge_quality(make_docs((1, "a")).limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_equal_a_plain_count(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    want = plain_quality([tuple(r) for r in docs.select("doc_id", "text", "source").collect()], 50)
    got = documents_line_quality(spark, tables).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
