"""Approximate aggregates with stated error bounds.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), a mergeable sketch
  with a map-side partial step.
* Quantiles use Spark's ``percentile_approx`` (Greenwald-Khanna), also mergeable.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``): a task passes on a sketch
  of bounded size instead of every distinct word, and sketches are merged in two steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups in which the tasks' sketches are merged before the last merge.
MERGE_GROUPS = 256


def heavy_hitters(tokens: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Words whose count is at least ``share * N`` with estimated counts.

    Every word at or above ``share * N`` is returned, no word below ``(share - slack) * N`` is,
    and each estimate is within ``slack * N`` of the exact count (``N`` = number of tokens).
    """
    # The sketch errs by at most 3.5 * N / tracked; a quarter of the slack leaves a margin.
    tracked = int(14 / slack)
    group = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("group")
    sketches = tokens.select("word", group).groupBy("group").agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k_accumulate", "word", F.lit(tracked)).alias("sketch"))
    # Grouped, so that no tokens give no row: there are no sketches to merge then.
    whole = sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("n"),
        F.call_function("approx_top_k_combine", "sketch", F.lit(tracked)).alias("sketch"))
    most = int(1 / (share - slack)) + 1  # no more words than this can be frequent enough
    found = whole.select(
        "n", F.inline(F.call_function("approx_top_k_estimate", "sketch", F.lit(most))))
    return found.where(F.col("count") >= (share - slack / 2) * F.col("n")).select(
        F.col("item").alias("word"), F.col("count").alias("est_count"))


def distinct_estimate(df: DataFrame, group: list[str], col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per group, as a double."""
    return df.groupBy(*group).agg(
        F.approx_count_distinct(col, rsd=rsd).cast("double").alias("distinct_words"))


def quantiles(df: DataFrame, group: list[str], col: str, probs: list[float],
              names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col`` per group plus the exact group size ``windows``."""
    q = F.percentile_approx(col, probs, accuracy)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("windows"), q.alias("_q"))
    return agg.select(*group, "windows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
