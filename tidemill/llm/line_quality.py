"""Quality rules: texts that are short, repeat themselves or consist of lines found everywhere.

Navigation, notices and other boilerplate stand on many documents of a host. Lines are normalised
and hashed, and for each line and host the distinct documents are counted. Lines on more
documents than the limit are removed, and a document of which too little is left is rejected.

Everything is made of Spark's own functions. Lines are reduced to hashes and combined before they
are shuffled; texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.words import row_key
from tidemill.session import run_dir

LEAST_WORDS = 20
# Words in windows of this size that occur again in the text, and the most there may be of them.
WINDOW, REPEATED_PERCENT = 8, 30
# A line on more documents of one host than this is boilerplate.
MOST_DOCUMENTS = 50
# A document is depleted if boilerplate makes up more of its characters than this.
BOILERPLATE_PERCENT = 50

# Tasks that share the documents of one line.
SPREAD = 16

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_lines(lines: Column) -> Column:
    """How many lines with a word are equal to an earlier one."""
    return bound(F.filter(lines, lambda line: line.rlike("[^\\x20\\x09-\\x0D]")),
                 lambda found: F.size(found) - F.size(F.array_distinct(found)))


def window_hashes(words: Column) -> Column:
    """A hash of each window of eight words, by its first word.

    Hashes of single words are joined with their neighbours, pairs with the pairs two words on, and
    fours with the fours four words on.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for ahead in (1, 2, 4):
        hashes = bound(hashes, paired(ahead))
    return F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def paired(ahead: int) -> Callable[[Column], Column]:
    """Joins each hash with the one so many places on."""
    return lambda hashes: F.zip_with(
        hashes, F.slice(hashes, ahead + 1, F.greatest(F.size(hashes), F.lit(1))),
        lambda a, b: F.xxhash64(a, b))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in windows that occur more than once; the first occurrence counts too."""
    def places(found: Column) -> Column:
        twin = lambda x, i: ((F.get(found, i + 1)["hash"] == x["hash"])
                             | (F.get(found, i - 1)["hash"] == x["hash"]))
        return F.array_sort(F.transform(F.filter(found, twin), lambda x: x["place"]))

    def covered(starts: Column) -> Column:
        after = F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1)))
        new = F.zip_with(starts, after, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)),
                                                             F.lit(WINDOW)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(repeats, bound(bound(F.array_sort(placed), places), covered)).otherwise(0)


def text_rules(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with a struct ``name`` of what the text alone tells."""
    text, words, windows = F.coalesce(F.col(text_col), F.lit("")), "__words", "__windows"
    docs = (docs.withColumn(words, F.array_remove(F.split(text, SPACE), ""))
            .withColumn(windows, window_hashes(F.col(words))))
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": repeated_lines(F.split(text, "\n")),
        "n_repeat_words": repeated_words(F.col(windows)),
    }
    rules = F.struct(*(n.cast("long").alias(name) for name, n in found.items()))
    return docs.withColumn(name, rules).drop(words, windows)


def line_key(host: Column, line: Column) -> Column:
    """A hash of host and line, of the line only its letters; null if it has none."""
    letters = F.regexp_replace(line, "[\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+", " ")
    return F.when(~letters.isin("", " "), F.xxhash64(host, F.trim(letters)))


def boilerplate(docs: DataFrame, most_documents: int, host_col: str, text_col: str) -> DataFrame:
    """``copy, lines, n_chars`` for every text with boilerplate: the keys of such lines and how many
    characters they have. ``copy`` is the ``row_key`` of host and text."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "lines")
    (docs.select(row_key(host_col, text_col).alias("copy"), F.col(host_col).alias("host"),
                 F.posexplode(F.split(text_col, "\n")).alias("place", "line"))
     .select("copy", "place", line_key(F.col("host"), F.col("line")).alias("key"),
             F.length("line").alias("n_chars"))
     .where("key is not null").write.parquet(path))
    lines = spark.read.parquet(path)
    # Rows equal in host and text are one document: copies don't make a line boilerplate.
    common = (lines.select("key", "copy").distinct().groupBy("key")
              .agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > most_documents))
    # One line may stand on most documents, so its rows are spread over several tasks.
    part = F.pmod(F.hash("copy"), F.lit(SPREAD)).alias("part")
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    return (lines.select("*", part).join(common.select("key", parts), ["key", "part"])
            .dropDuplicates(["copy", "place"])
            .groupBy("copy").agg(F.collect_set("key").alias("lines"), F.sum("n_chars").alias("n_chars")))


def judge_quality(docs: DataFrame, most_documents: int = MOST_DOCUMENTS, host_col: str = "source",
                  text_col: str = "text") -> DataFrame:
    """``docs`` without boilerplate lines in their texts, and with a struct ``quality`` of ``n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, boilerplate_chars, kept``.

    A line is boilerplate if its letters stand on more than ``most_documents`` different documents
    of its host. Numbers are those of the whole text; words are parted by ASCII white space. A
    document fails with fewer than 20 words or with more than 30 % of its words in repeated
    windows of eight. It is kept unless it fails or boilerplate makes up most of its characters.

    Null texts count as empty and stay null; rows without a host are those of one more host.
    Repeated rows and null ids are judged like all others, further columns stay as they are but
    for an earlier ``quality``, and an empty table gives an empty result.
    """
    copy, lines, n_chars = "__copy", "__lines", "__n_chars"
    common = boilerplate(docs, most_documents, host_col, text_col).toDF(copy, lines, n_chars)
    rows = (text_rules(docs, text_col, "quality").withColumn(copy, row_key(host_col, text_col))
            .withColumn("__length", F.length(text_col)).join(common, copy, "left"))
    failed = (F.col("quality.n_words") < LEAST_WORDS) | (
        100 * F.col("quality.n_repeat_words") > REPEATED_PERCENT * F.col("quality.n_words"))
    removed = F.coalesce(F.col(n_chars), F.lit(0)).cast("long")
    depleted = 100 * removed > BOILERPLATE_PERCENT * F.coalesce("__length", F.lit(0))
    left = F.filter(F.split(text_col, "\n"), lambda line: ~F.coalesce(
        F.array_contains(lines, line_key(F.col(host_col), line)), F.lit(False)))
    return rows.withColumns({
        "quality": F.struct("quality.*", failed.alias("base_failed"),
                            removed.alias("boilerplate_chars"), (~failed & ~depleted).alias("kept")),
        text_col: F.when(F.col(lines).isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n")),
    }).select(*docs.drop("quality").columns, "quality")
