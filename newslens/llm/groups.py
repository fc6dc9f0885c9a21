"""Connected groups of a graph that is kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.session import work_root


def connected_groups(links: DataFrame) -> DataFrame:
    """node and group, the same for all nodes that links (a, b) connect directly or through others.

    Each round merges every node into the smallest of itself and its neighbours, and goes on with the
    links between merged nodes. With node ids in random order, like hashes, that leaves a fraction
    of the nodes, so rounds grow with the logarithm of their number. Null ends are ignored.
    """
    work_root(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    groups = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        merged = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group")).withColumn("group", F.least("node", "group")).checkpoint()
        if groups is None:
            groups = merged
        else:
            step = merged.select(F.col("node").alias("group"), F.col("group").alias("_next"))
            groups = groups.join(step, "group", "left").select("node", F.coalesce("_next", "group").alias("group"))
        ends = [merged.select(F.col("node").alias(end), F.col("group").alias(f"_{end}")) for end in ("a", "b")]
        moved = links.join(ends[0], "a").join(ends[1], "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
        links = moved.where("a <> b").distinct().checkpoint()
    return groups if groups is not None else links.select(F.col("a").alias("node"), F.col("b").alias("group"))
