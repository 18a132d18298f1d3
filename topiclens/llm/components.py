"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.session import work_dir


def _save(df: DataFrame, spark: SparkSession) -> DataFrame:
    path = work_dir(spark, "component-links")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """For every node ``u`` the smallest id among itself and its neighbours ``v``."""
    return links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Group the nodes of undirected ``links`` (long columns ``a`` and ``b``).

    Returns ``node, component``: every node that has a link to another one,
    with the smallest node id that it can reach. Links with a NULL end or from
    a node to itself say nothing and are left out.

    Each round first hangs every larger neighbour of a node below the node's
    smallest neighbour, then does the same for the smaller neighbours, until
    every component is a star around its smallest node. The number of rounds
    grows with the logarithm of the longest chain. A node with very many links
    is only ever aggregated or joined, never gathered.
    """
    spark = links.sparkSession
    edges = _save(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), spark)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # The row of a node's own smallest neighbour keeps it attached.
        large = (both.join(_smallest_neighbour(both), "u").where("v > u or v = least")
                 .select(F.greatest("u", "v").alias("u"), F.col("least").alias("v")).distinct())
        small = (large.join(_smallest_neighbour(large), "u")
                 .select(F.when(F.col("v") == F.col("least"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("least").alias("v")).distinct())
        edges = _save(small, spark)
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
