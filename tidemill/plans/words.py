"""Word-count jobs over received free-text lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.time import utc_hour_start
from tidemill.operators import text as ops
from tidemill.operators.sketches import distinct_estimate, heavy_hitters
from tidemill.sources.tables import text_lines


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tokenize(text_lines(spark, tables_dir))


def word_count_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_counts(ops.tokenize(text_lines(spark, tables_dir)))


def hourly_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = text_lines(spark, tables_dir).withColumn("hour", utc_hour_start(F.col("arrived_at")))
    return ops.tokenize(lines, keep=("seq", "hour"))


def hourly_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_counts(hourly_tokens(spark, tables_dir), group=("hour",))


def running_word_count(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    tokens = ops.tokenize(text_lines(spark, tables_dir))
    return ops.running_word_counts(tokens, **kwargs).select("seq", "pos", "word", "n")


def approx_distinct_words_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_estimate(hourly_tokens(spark, tables_dir), ["hour"], "word")


def approx_heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitters(ops.tokenize(text_lines(spark, tables_dir)))


def trending_words(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Words whose share of all words rose most from one hour of arrival to the next."""
    return ops.trending_words(hourly_tokens(spark, tables_dir), top)
