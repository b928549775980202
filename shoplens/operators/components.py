"""Groups of ids that are linked to each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import fresh_work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node of each node's component: ``node``, ``root``.

    Repeatedly links the larger neighbours of every node, then its smaller
    ones, to the smallest node around it, until only stars are left. A step
    keeps at most as many edges as there were, and the number of steps grows
    with the logarithm of the graph. Nodes and edges stay in tables; nodes with
    no edge to another node are left out.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")) \
        .filter("u <> v").distinct()
    links = written(links, "links")
    while not _only_stars(links):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # The larger neighbours of a node now point to the smallest node around it.
        large = links.select(F.col("u").alias("w"), F.col("v").alias("u")).join(least, "u") \
            .select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()
        # So do a node and its smaller neighbours.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.union(lowest.select("u", F.col("m").alias("v")))
        links = written(small.filter("u <> v").distinct(), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _only_stars(links: DataFrame) -> bool:
    """Whether every node points to one root and no root points anywhere."""
    ends = links.select("u", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("v", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.filter("up > 1 OR up > 0 AND down > 0").limit(1).count()
