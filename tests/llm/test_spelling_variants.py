"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
from collections import Counter

from tidemill.llm import spelling_variants as sv


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a != b and len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]


def plain_variants(counts):
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w)))
            for w, n in counts.items()}


def made_up_words(rng):
    """Words of few syllables, which share many grams, and misspellings of them."""
    counts = Counter()
    for _ in range(250):
        word = "".join(rng.choice(("tion", "ment", "er", "é", "a", "ing", "st")) for _ in range(5))
        for _ in range(rng.randrange(5)):
            counts[word] = 5 ** rng.randrange(1, 7)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(("", "e", "xa", "ÿ")) + word[at + 1:]
    return {w: n for w, n in counts.items() if len(w) >= 6}


def test_variants_equal_a_plain_comparison(spark, monkeypatch):
    counts = made_up_words(random.Random(5))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = plain_variants(counts)
    assert sum(w[1] is not None for w in want) > 50 and any(w[1] != w[2] for w in want if w[1])
    for frequent_in in (20_000, 50):  # nearly all grams frequent, and few of them
        monkeypatch.setattr(sv, "FREQUENT_IN", frequent_in)
        assert {tuple(r) for r in sv.spelling_variants(words).collect()} == want


def test_long_words(spark):
    long = "tion" * 2_000
    words = spark.createDataFrame([(long, 50), (long[1:], 10), (long + "s", 2)], "word string, n long")
    got = {r.word[-2:] + r.word[:2]: (r.n_near, len(r.root)) for r in sv.spelling_variants(words).collect()}
    assert got == {"onti": (2, 8_000), "onio": (1, 8_000), "nsti": (1, 8_000)}


def test_empty_table(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_word_counts(make_docs):
    rows = [(1, "Letters-letters LETTERS, ÉTUDES études2études"), (1, None), (None, ""), (2, "short " * 9),
            (3, "long" * 50_000)]
    got = sv.word_counts(make_docs(*rows, *rows), least_count=2).collect()
    assert {r.word: r.n for r in got} == {"letters": 6, "études": 4, "Études": 2, "long" * 50_000: 2}
