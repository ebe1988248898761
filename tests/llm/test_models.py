"""Toxicity and language-model scores on held-out texts, token counts and packing as round trips."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemill.llm.lm_score import fit_language_model, lm_scores
from tidemill.llm.packing import Packer, owed, pack_documents
from tidemill.llm.token_counts import Transducer, token_count
from tidemill.llm.tokenizers import WordIds, read_tokenizer
from tidemill.llm.toxicity import fit_toxicity, score, toxicity

PARTS = ["a", "Foo", " ", "  ", "\n", "'s", "'re", "1", "é", "\x1c", "\x85", "\u2003", "!", ".",
         "中", "\u0301", "Σ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>", "<|",
         "\x00"]


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet"))
                    for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    assert len(model.buckets) < 20_000
    tested = docs.join(labels.where(held_out), "doc_id").select(
        "toxic", (toxicity(F.col("text"), model) >= 0.5).alias("found")).collect()
    toxic = [r.found for r in tested if r.toxic == 1]
    clean = [r.found for r in tested if r.toxic == 0]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.01


def test_toxicity_without_labels_or_text(spark, make_docs):
    docs = make_docs((1, None), (2, "fine"))
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert score(None, fit_toxicity(docs, none)) == 0.5


def test_language_model_prefers_ordinary_order(spark, data_root, make_docs):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = fit_language_model(docs.where("doc_id % 4 != 0"))
    texts = [r.text for r in docs.where("doc_id % 4 = 0 and lang = 'en' and n_chars > 500").collect()]
    rng, rows = random.Random(1), []
    for i, text in enumerate(texts):
        words = text.split()
        rng.shuffle(words)
        rows += [(2 * i, text), (2 * i + 1, " ".join(words))]
    got = {r.doc_id: r for r in lm_scores(make_docs(*rows, (-1, None)), model).collect()}
    assert got[-1] == (-1, 0, 0.0)
    assert np.mean([got[2 * i].log_prob > got[2 * i + 1].log_prob for i in range(len(texts))]) > 0.8


def test_every_word_counts_in_its_class(make_docs):
    # Made up: 200 frequent words, and rare ones of one ending that were met 5 times and once.
    frequent = " ".join(f"w{i}" for i in range(200)) + " "
    docs = make_docs((1, frequent * 9 + "often " * 5 + "soften"))
    for common_in in (1, 1_000_000):  # joined by word, or known to every task
        model = fit_language_model(docs, common_in=common_in)
        if common_in > 1:
            assert len(model.vocabulary.words) == 202
        tested = make_docs((1, "w1 often w2"), (2, "w1 soften w2"), (2, "w1 soften w2"),
                           (3, "w1 unsoften w2"))
        got = sorted((r.doc_id, r.log_prob) for r in lm_scores(tested, model).collect())
        assert [i for i, _ in got] == [1, 2, 2, 3]
        assert np.allclose(np.diff([x for _, x in got]), [np.log(2 / 6), 0, np.log(1 / 2)], atol=1e-4)


def test_token_counts_equal_the_tokenizer(make_docs, tokenizer):
    path, rng = tokenizer("byte_bpe_50k.json"), random.Random(2)
    whole, count = Tokenizer.from_file(path), Transducer(read_tokenizer(path)).count
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        n = len(whole.encode(text, add_special_tokens=False).ids)
        assert n == count(text) == count(text, 1) == count(text, 3), text
    docs = make_docs((1, None), (2, ""), (3, "ab " * 50_000))
    got = docs.select(token_count(F.col("text"), path)).collect()
    assert [r[0] for r in got] == [0, 0, len(whole.encode("ab " * 50_000).ids)]


def test_word_ids_equal_the_tokenizer(tokenizer):
    path, rng = tokenizer("word_bpe_49k.json"), random.Random(3)
    whole, own = Tokenizer.from_file(path), WordIds(read_tokenizer(path))
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == want, text


def test_packing_is_a_round_trip(spark, make_docs, tokenizer):
    path, rng = tokenizer("word_bpe_49k.json"), random.Random(4)
    rows = [(i, "word " * rng.randrange(400), rng.choice(("big", "big", "small", None)))
            for i in range(300)] + [(1000, None, "big"), (1001, "", "new"), (1002, "b " * 9000, "x")]
    pieces = pack_documents(make_docs(*rows).repartition(3), path, length=512).collect()
    whole, ids = Tokenizer.from_file(path), {}
    for i, text, _ in rows:
        ids[i] = whole.encode(text or "", add_special_tokens=False).ids + [2]
    sequences, seen = {}, {i: 0 for i in ids}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == seen[p.doc_id] and p.doc_tokens == len(ids[p.doc_id]) and p.length > 0
        seen[p.doc_id] += p.length
        own = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4").tobytes()
        assert p.ids_crc32 == crc32(own)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert seen == {i: len(x) for i, x in ids.items()}
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 512 and at & (at - 1) == 0  # full, or a power of two
    assert pack_documents(make_docs((1, "a")).limit(0), path).count() == 0


def test_packing_ends_when_some_sources_have_run_dry():
    rng = random.Random(8)
    for _ in range(300):
        sources = rng.choice((3, 75))
        packer = Packer({s: 1 / sources for s in range(sources)}, 0, 64, last=False)
        added = 0
        for s in range(sources):
            for i in range(rng.randrange(9)):
                n = rng.choice((1, 1, 40))
                packer.add(i, s, 0, n, bytes(4 * n))
                added += n
        turns = 0
        for pieces in packer.drain(0):
            added -= sum(p[2] for p in pieces)
            turns += 1
            assert turns < 10_000
        assert added == 0


def test_what_sources_are_owed(spark):
    pieces = spark.createDataFrame([("a", 60), ("b", 20), ("rare", 5), (None, 15)],
                                   "source string, length long")
    shares = {"a": 0.5, "b": 0.3, None: 0.1, "\0other": 0.1}
    assert {s: round(n) for s, n in owed(pieces, shares).items()} == {
        "a": -10, "b": 10, None: -5, "\0other": 5}
    assert set(owed(pieces.limit(0), shares).values()) == {0}


def test_language_model_of_no_texts(make_docs):
    none = make_docs((1, "a")).limit(0)
    assert lm_scores(none, fit_language_model(none)).count() == 0
