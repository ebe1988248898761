"""Connected components of a graph given by its edges, as a table of members and roots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) but the roots themselves.

    The root is a component's smallest node. Large-star and small-star steps alternate until
    every edge points to a root (Kiveris et al., 2014): each moves edges closer to the smallest
    neighbour and combines them before the shuffle, so no task holds a component. Every round is
    written to the shared folder, which also cuts the lineage.
    """
    spark = edges.sparkSession
    path, turn, before = run_dir(spark, "components"), 0, None
    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        down.distinct().write.parquet(f"{path}/{turn}")
        now = spark.read.parquet(f"{path}/{turn}")
        state = now.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = state, turn + 1
        # Larger neighbours of every node move to its smallest neighbour, or stay with it.
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"),
                                                           F.col("low").alias("b")))
        # Then every node and its smaller neighbours move to the smallest of these.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        down = (large.join(low, "a").where("b != low").select(F.col("b").alias("a"),
                                                              F.col("low").alias("b"))
                .unionAll(low.select("a", F.col("low").alias("b"))))
