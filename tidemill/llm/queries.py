"""Ready-made jobs over the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.

Each takes ``(spark, tables_dir)`` and returns one flat result row per input row (per piece for
packing), derived from what the operators report.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.decontamination import with_hits
from tidemill.llm.exact_dedup import exact_groups
from tidemill.llm.license_scan import PHRASES, license_notices
from tidemill.llm.line_quality import judge_quality
from tidemill.llm.lm_score import fit_language_model, lm_scores
from tidemill.llm.near_dedup import near_duplicates
from tidemill.llm.packing import pack_documents
from tidemill.llm.personal_data import BASE_KINDS, KINDS, personal_data
from tidemill.llm.token_counts import token_count
from tidemill.llm.toxicity import fit_toxicity, toxicity
from tidemill.llm.url_filter import fit_url_model, judge_urls, labelled_urls
from tidemill.sources.tables import read_table

TOKEN_LIMIT = 512


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _rendered(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, all spans, and a digest of the base kinds'."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts[:len(BASE_KINDS)],
                        F.sha2(_rendered(base), 256).alias("base_sha256"),
                        _rendered(F.col("found")).alias("spans"),
                        *counts[len(BASE_KINDS):],
                        F.transform("found", lambda s: s["score"]).alias("scores"))


def pages_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, judged by their URLs."""
    return judge_urls(read_table(spark, tables_dir, "pages"), fit_url_model(labelled_urls(spark)))


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def documents_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays, the newest."""
    return exact_groups(read_table(spark, tables_dir, "documents"), keep="largest")


def documents_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences, each source in its share."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          tokenizer_file("word_bpe_49k.json"))


def documents_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document and how surely it is under a license."""
    places = F.col("scan.places")
    labels = F.transform(places, lambda p: p["label"])
    more = F.transform("scan.notices", lambda n: n["label"])
    strongest = F.array_max(F.transform("scan.notices", lambda n: n["priority"]))
    named = F.exists(labels, lambda x: x != PHRASES["all rights reserved"])
    score = F.greatest(F.least(F.coalesce(strongest, F.lit(0)) / 45, F.lit(1.0)),
                       F.when(named, 0.8).when(F.size(places) > 0, 0.4).otherwise(0.0))

    def joined(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(found)), ",")

    return license_notices(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "scan.n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(F.transform(places, lambda p: p["word"])).alias("first_word"),
        F.array_max(F.transform(places, lambda p: p["word"])).alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.concat(labels, more)).alias("labels"),
        score.alias("score"))


def documents_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items they repeat."""
    docs = with_hits(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                     read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"),
                        lambda n, s: n + s["end"] - s["start"])
    return docs.select("doc_id", "hits.n_words", n_hit.alias("n_hit"),
                       F.size("hits.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"))


def documents_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicate documents and the one of each that stays, the oldest."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_hash")


def documents_lm_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the words of every document follow from their neighbours, whole and per word."""
    docs = read_table(spark, tables_dir, "documents")
    return lm_scores(docs, fit_language_model(docs)).withColumn(
        "log_prob_per_word", F.col("log_prob") / F.greatest("n_words", F.lit(1)))


def documents_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep by the quality of their lines and words."""
    return judge_quality(read_table(spark, tables_dir, "documents")).select("doc_id", "quality.*")
