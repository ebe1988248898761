"""Spelling variants: every word's more frequent neighbour, one letter away, by an index of grams.

A dictionary holds all frequent grams of two to four letters. At each place of a word stands the
shortest gram that isn't frequent, or the longest allowed one, so that rare grams are short and
frequent ones tell more. Which gram stands at a place depends on a known stretch of letters, and
one changed letter affects only grams whose stretch covers it. So of two grams with stretches
apart, at least one stands unchanged in every word that is one letter away. For each word it is
enough to merge the lists of the two rarest such grams; all words on them are then verified.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.words import ascii_lower
from tidemill.session import run_dir

LEAST_LETTERS, LEAST_COUNT = 6, 5
# Letters of a gram. A word of the least length has room for two grams that lie apart.
SHORTEST, LONGEST = 2, LEAST_LETTERS - 2
# Both grams of a word are chosen from its first places, so longer words need no more lists.
PLACES = 64
# A gram is frequent if it takes more than one in so many places of all words. This bounds the
# dictionary: no more than so many grams of one length can be frequent.
FREQUENT_IN = 20_000
# A form occurs at least so many times as often as its variant.
RATIO = 5


class Gram(NamedTuple):
    letters: str
    place: int
    end: int  # of the stretch that decides which gram stands here; past the word if its end does


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: how often each word of enough letters occurs, if often enough.

    Words are the longest stretches of Latin letters (A-Z and U+00C0 to U+00FF), with only A-Z
    lower-cased. Null and empty texts have none; repeated rows count as often as they occur.
    """
    words = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit("([a-zÀ-ÿ]+)"))
    return (docs.select(F.explode(words).alias("word")).where(F.length("word") >= least_letters)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that take more than their share of all places, with the number of these."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(word[i:i + size] for word in batch["word"]
                            for size in range(SHORTEST, LONGEST + 1)
                            for i in range(len(word) - size + 1))
            yield pd.DataFrame(found.items(), columns=["gram", "n"])

    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    grams = (words.select("word").mapInPandas(count, "gram string, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")))
    return {r.gram: r.n for r in grams.where(F.col("n") > places / FREQUENT_IN).collect()}


def decompose(word: str, frequent: dict[str, int]) -> list[Gram]:
    """The gram at each place of a word, as far as grams of other words may be chosen there."""
    grams = []
    for place in range(min(len(word) - SHORTEST, PLACES) + 1):
        end = place + SHORTEST
        while end - place < LONGEST and end <= len(word) and word[place:end] in frequent:
            end += 1
        grams.append(Gram(word[place:end], place, end))
    return grams


def lists_to_merge(grams: list[Gram], frequent: dict[str, int]) -> tuple[Gram, Gram]:
    """The two rarest grams that no single changed letter affects both."""
    ended, rarest, best = defaultdict(list), None, None
    for gram in grams:
        ended[gram.end].append((frequent.get(gram.letters, 0), gram))
    for gram in grams:
        rarest = min([*ended[gram.place], *([rarest] if rarest else [])], default=None)
        if rarest:
            pair = (rarest[0] + frequent.get(gram.letters, 0), rarest[1], gram)
            best = min(best, pair) if best else pair
    return best[1:]


def filed(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """``words`` with the keys each is ``listed`` under and those of the lists to ``merge``.

    A key is a gram, its place and the length of the word it stands in. Words of one more letter
    have the first gram at the same place and the second one place further.
    """
    key = "array<struct<gram: string, place: int, length: int>>"

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            listed, merge = [], []
            for word in batch["word"]:
                grams, n = decompose(word, frequent), len(word)
                a, b = lists_to_merge(grams[:PLACES], frequent)
                listed.append([(g.letters, g.place, n) for g in grams])
                merge.append([(a.letters, a.place, n), (b.letters, b.place, n),
                              (a.letters, a.place, n + 1), (b.letters, b.place + 1, n + 1)])
            yield batch.assign(listed=listed, merge=merge)

    return words.mapInPandas(work, f"word string, n long, listed {key}, merge {key}")


def near_pairs(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    """``a, a_n, b, b_n``: all pairs of words that differ by one letter added, left out or replaced."""
    grams = filed(words, frequent)

    def entries(keys: str, name: str) -> DataFrame:
        return (grams.select("word", "n", F.explode(keys).alias("key"))
                .select(F.xxhash64("key").alias("key"), F.col("word").alias(name),
                        F.col("n").alias(f"{name}_n")))

    longer = F.length("b") > F.length("a")
    return (entries("merge", "a").join(entries("listed", "b"), "key")
            .where((longer | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
            .drop("key").distinct())


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for all words that have a form, following forms to the last.

    Each turn doubles the steps taken. Counts grow by ``RATIO`` with every step, so that even the
    longest chain ends after a few turns.
    """
    spark, path, turn = forms.sparkSession, run_dir(forms.sparkSession, "spelling-roots"), 0
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        steps.write.parquet(f"{path}/{turn}")
        steps = spark.read.parquet(f"{path}/{turn}")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not steps.join(further, "root", "left_semi").take(1):
            return steps
        steps = steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"))
        turn += 1


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each of ``words`` (``word, n``) with its neighbours, one letter away, and its form.

    The form is the most frequent neighbour, if it occurs at least ``ratio`` times as often; of
    equally frequent ones, the first in code-point order. The root is the form of the form and so
    on, or the word itself. Words are distinct and have six letters or more; an empty table gives
    an empty result.

    Returns ``word, form, root, n, n_near, form_n``; ``form`` and ``form_n`` are null without one.
    """
    spark, path = words.sparkSession, run_dir(words.sparkSession, "spelling")
    words.select("word", "n").write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    pairs = near_pairs(words, frequent_grams(words))
    # Each pair counts for both of its words.
    sides = F.explode(F.array(*(F.struct(F.col(x).alias("word"), F.struct(
        (-F.col(f"{y}_n")).alias("order"), F.col(y).alias("form")).alias("near"))
        for x, y in ("ab", "ba"))))
    near = (pairs.select(sides.alias("side")).select("side.*").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near")))
    likely = -F.col("near.order") >= ratio * F.col("n")
    (words.join(near, "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
             F.when(likely, F.col("near.form")).alias("form"),
             F.when(likely, -F.col("near.order")).alias("form_n"))
     .write.parquet(f"{path}/forms"))
    forms = spark.read.parquet(f"{path}/forms")
    return forms.join(roots(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
