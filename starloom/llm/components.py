"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import scratch_path


def _attach_to_least(links: DataFrame) -> DataFrame:
    """Link every node's neighbours to the least node of its neighbourhood."""
    least = links.groupBy("src").agg(F.min("dst").alias("low")) \
        .select("src", F.least("src", "low").alias("low"))
    return links.join(least, "src")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst: long).

    ``component`` is the smallest node that can be reached.  Each round first
    hangs every node's larger neighbours on the least node around it, then its
    smaller ones, until only stars around the least nodes are left; that takes
    a number of rounds logarithmic in the size of the graph.  Rounds are stored
    in the shared folder.  Links of a node to itself and repeated links are
    harmless; nodes without links do not appear.
    """
    path = scratch_path(spark, "links")
    links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .where("src != dst").distinct().write.parquet(path)
    before = None
    while True:
        stars = spark.read.parquet(path)
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("src").alias("node"), F.col("dst").alias("component")) \
                .union(stars.select("dst", "dst").distinct())
        before = state
        both = stars.union(stars.select("dst", "src"))
        larger = _attach_to_least(both).where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        downward = larger.distinct()
        smaller = _attach_to_least(downward)
        path = scratch_path(spark, "links")
        smaller.select(F.col("dst").alias("src"), F.col("low").alias("dst")) \
            .union(smaller.select("src", "low")).where("src != dst").distinct().write.parquet(path)
