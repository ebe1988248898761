"""Language-model scores: how well each word of a text follows from its neighbours.

A small network looks at the word before and the word after a masked position and predicts the
word between. A document's score is its pseudo-log-likelihood, the sum over all its words.
The network predicts a word's class: the most frequent words are classes of their own, all
others share a class with words of the same ending. How often each class stands between each two
others is counted over the whole corpus, and so is every single word. The probability of a word
is that of its class there times that of the word within its class.

Counts of common words go to every task; those of all others are joined to the texts by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.words import alnum_words
from tidemill.session import run_dir

CLASSES = 256
FREQUENT = 191  # words with a class of their own; class 0 is the edge of a text
ENDING_BYTES = 3
HIDDEN = 24
# A word is common if it is at least one in so many, which also bounds the number of common words.
COMMON_IN = 1_000_000


class Vocabulary(NamedTuple):
    words: dict[bytes, int]  # common words: number from 1 on, times CLASSES, plus the class
    log_counts: np.ndarray  # log(1 + count) by number; 0 for classes of one word
    log_totals: np.ndarray  # by class, the logarithm that normalises its words' counts


class Network(NamedTuple):
    left: np.ndarray  # CLASSES x HIDDEN
    right: np.ndarray
    out: np.ndarray  # HIDDEN + 1 x CLASSES, the last row for the bias


class LanguageModel(NamedTuple):
    vocabulary: Vocabulary
    net: Network
    counts: DataFrame  # word, n


def ending_class(word: bytes) -> int:
    return 1 + FREQUENT + crc32(word[-ENDING_BYTES:]) % (CLASSES - FREQUENT - 1)


class WordCodes(dict):
    """Code of each word as in ``Vocabulary.words``, with number 0 for words that aren't common;
    remembers words it has met up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        found = ending_class(word)
        if len(self) < 500_000:
            self[word] = found
        return found


def word_codes(words: list[bytes], codes: WordCodes) -> np.ndarray:
    """Codes of a text's words with an edge before and after."""
    found = np.zeros(len(words) + 2, np.int64)
    found[1:-1] = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    return found


def contexts(codes: np.ndarray) -> np.ndarray:
    """Number of (class before, class after, class) for every word between the edges."""
    found = codes % CLASSES
    return (found[:-2] * CLASSES + found[2:]) * CLASSES + found[1:-1]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` for every word of all ``texts``."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(w for t in batch["text"] for w in alnum_words(t))
            yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    path = run_dir(texts.sparkSession, "word-counts")
    (texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
     .write.parquet(path))
    return texts.sparkSession.read.parquet(path)


def build_vocabulary(counts: DataFrame, common_in: int = COMMON_IN) -> Vocabulary:
    """Common words, the most frequent first, and the totals of all words by class.

    Within a class, every word counts once more than it was met, and all words never met share
    one further count.
    """
    ending = F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % (CLASSES - FREQUENT - 1)
    totals = np.ones(CLASSES)
    for r in counts.groupBy(ending.alias("ending")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        totals[1 + FREQUENT + r["ending"]] += r["n"]
    n_words = counts.agg(F.sum("n")).first()[0] or 0
    common = sorted((-r["n"], bytes(r["word"]))
                    for r in counts.where(F.col("n") * common_in >= n_words).collect())
    words, log_counts = {}, np.zeros(len(common) + 1)
    for i, (n, word) in enumerate(common, 1):
        if i <= FREQUENT:
            totals[ending_class(word)] -= 1 - n
            words[word] = i * CLASSES + i
        else:
            log_counts[i] = np.log(1 - n)
            words[word] = i * CLASSES + ending_class(word)
    return Vocabulary(words, log_counts, np.log(totals))


def context_counts(texts: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """``context, n`` over all ``texts``: at most CLASSES ** 3 rows."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes(words)
        for batch in batches:
            found = [contexts(word_codes(alnum_words(t), codes)) for t in batch["text"]]
            context, n = np.unique(np.concatenate(found or [[]]).astype(np.int32),
                                   return_counts=True)
            yield pd.DataFrame({"context": context, "n": n})

    return texts.mapInPandas(count, "context int, n long").groupBy("context").agg(
        F.sum("n").alias("n"))


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def predict(net: Network, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and log-probabilities of every class between ``before`` and ``after``."""
    hidden = np.tanh(net.left[before] + net.right[after])
    return hidden, log_softmax(hidden @ net.out[:-1] + net.out[-1])


def train(context: np.ndarray, n: np.ndarray, epochs: int = 12, rate: float = 0.02,
          batch: int = 1024) -> Network:
    """Fit the network to context counts by Adam over groups of (before, after) pairs."""
    rng = np.random.default_rng(7)
    params = [rng.normal(0, 0.1, shape).astype(np.float32)
              for shape in ((CLASSES, HIDDEN), (CLASSES, HIDDEN), (HIDDEN + 1, CLASSES))]
    order = np.argsort(context, kind="stable")
    pair, middle, n = context[order] // CLASSES, context[order] % CLASSES, n[order]
    pairs, starts = np.unique(pair, return_index=True)
    starts = np.append(starts, len(pair))
    mean, var = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step, scale = 0, max(1.0, n.sum() / max(1, len(pairs)) * batch)
    for epoch in range(epochs):
        shuffled = rng.permutation(len(pairs))
        for i in range(0, len(pairs), batch):
            chosen = shuffled[i:i + batch]
            target = np.zeros((len(chosen), CLASSES), np.float32)
            for row, p in enumerate(chosen):
                part = slice(starts[p], starts[p + 1])
                target[row, middle[part]] = n[part]
            before, after = pairs[chosen] // CLASSES, pairs[chosen] % CLASSES
            hidden, logs = predict(Network(*params), before, after)
            wrong = (np.exp(logs) * target.sum(1, keepdims=True) - target) / scale
            back = (wrong @ params[2][:-1].T) * (1 - hidden * hidden)
            grads = [np.zeros_like(p) for p in params]
            np.add.at(grads[0], before, back)
            np.add.at(grads[1], after, back)
            grads[2][:-1], grads[2][-1] = hidden.T @ wrong, wrong.sum(0)
            step += 1
            for p, g, m, v in zip(params, grads, mean, var):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step))
                      / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return Network(*params)


def fit_network(texts: DataFrame, words: dict[bytes, int]) -> Network:
    """Count over all texts, then train in one task; only the network reaches the driver."""
    def fit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context, n = (np.concatenate(c) for c in zip(
            (np.zeros(0, np.int32), np.zeros(0, np.int64)),
            *((b["context"].to_numpy(), b["n"].to_numpy()) for b in batches)))
        net = train(context, n)
        yield pd.DataFrame({k: [getattr(net, k).ravel()] for k in ("left", "right", "out")})

    got = (context_counts(texts, words).repartition(1)
           .mapInPandas(fit, "left array<float>, right array<float>, out array<float>").first())
    if got is None:  # no texts
        return Network(np.zeros((CLASSES, HIDDEN), np.float32), np.zeros((CLASSES, HIDDEN), np.float32),
                       np.zeros((HIDDEN + 1, CLASSES), np.float32))
    return Network(*(np.array(got[k], np.float32).reshape(-1, width) for k, width in
                     (("left", HIDDEN), ("right", HIDDEN), ("out", CLASSES))))


def fit_language_model(docs: DataFrame, text_col: str = "text",
                       common_in: int = COMMON_IN) -> LanguageModel:
    """Count the words of all texts and train the network on their classes."""
    texts = docs.select(F.col(text_col).alias("text"))
    counts = word_counts(texts)
    vocabulary = build_vocabulary(counts, common_in)
    return LanguageModel(vocabulary, fit_network(texts, vocabulary.words), counts)


def all_predictions(net: Network) -> np.ndarray:
    """Log-probability of every context, so that scoring a word is one look-up."""
    table = np.empty((CLASSES * CLASSES, CLASSES), np.float32)
    after = np.arange(CLASSES)
    for before in range(CLASSES):
        table[before * CLASSES:(before + 1) * CLASSES] = predict(
            net, np.full(CLASSES, before), after)[1]
    return table.ravel()


def common_score(text: Column, vocabulary: Vocabulary, net: Network) -> Column:
    """``n_words``, ``log_prob`` without the counts of words that aren't common, and those words."""
    @F.pandas_udf("n_words long, log_prob double, others array<binary>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codes, table = WordCodes(vocabulary.words), all_predictions(net)
        table.reshape(-1, CLASSES)[:, FREQUENT + 1:] -= vocabulary.log_totals[FREQUENT + 1:]

        def score(text: str | None) -> tuple[int, float, list[bytes]]:
            words = alnum_words(text)
            found = word_codes(words, codes)
            numbers = found[1:-1] // CLASSES
            log_prob = (table[contexts(found)].sum(dtype=np.float64)
                        + vocabulary.log_counts[numbers].sum())
            return len(words), float(log_prob), [words[i] for i in np.flatnonzero(numbers == 0)]

        for texts in batches:
            yield pd.DataFrame([score(t) for t in texts], columns=["n_words", "log_prob", "others"])

    return scored(text)


def lm_scores(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words`` and ``log_prob``, the sum of the words'
    conditional log-probabilities.

    A text without words, null included, has a sum of 0. Rows that repeat are scored each, other
    columns are ignored, and an empty table gives an empty result.
    """
    # Written once, so that the numbers of the rows stay the same.
    path = run_dir(docs.sparkSession, "lm-score")
    (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                 common_score(F.col(text_col), model.vocabulary, model.net).alias("score"))
     .select("row", "doc_id", "score.*").write.parquet(path))
    rows = docs.sparkSession.read.parquet(path)
    others = (rows.select("row", F.explode("others").alias("word")).join(model.counts, "word")
              .groupBy("row").agg(F.sum(F.log1p("n")).alias("more")))
    return rows.join(others, "row", "left").select(
        "doc_id", "n_words", (F.col("log_prob") + F.coalesce("more", F.lit(0.0))).alias("log_prob"))
