"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, with the columns of
``docs`` as they were; the last returns the pieces of the packed sequences. Stages are written
as Parquet in the shared folder before the next one reads them, so a lost executor costs the
work of one stage at most.

Rows are judged by their own text, so nulls in any column, repeated rows and further columns
pass through. Documents without text are never toxic, near-duplicates or contaminated; exact
deduplication leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.decontamination import clean_documents
from tidemill.llm.exact_dedup import unique_documents
from tidemill.llm.near_dedup import distinct_documents
from tidemill.llm.packing import pack_documents
from tidemill.llm.queries import tokenizer_file
from tidemill.llm.toxicity import fit_toxicity, toxicity
from tidemill.session import run_dir
from tidemill.sources.tables import read_table

TOXIC = 0.5
# Documents that share this part of their word shingles are near copies.
NEAR_COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below one half, learned from all labelled ones."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return unique_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each component of near-duplicates."""
    return distinct_documents(docs, NEAR_COPY_PERCENT)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of the remaining documents, each source in its share."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
