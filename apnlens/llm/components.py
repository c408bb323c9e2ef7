"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apnlens.llm.storage import written


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that a link joins to another one.

    ``component`` is the smallest node that can be reached. Links may repeat, point either way
    or join a node to itself; those with a null end are ignored. Each round hangs the neighbours
    of a node on its smallest neighbour, first the larger ones, then the smaller ones, until
    every component is a star around its smallest node. The number of rounds follows the
    logarithm of the component size, each node's neighbours are only ever reduced to their
    minimum, and every round is written to the shared folder.
    """
    a, b = F.col(left), F.col(right)
    edges = written(links.where(a.isNotNull() & b.isNotNull() & (a != b))
                    .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
                    .distinct(), "links")
    while not _is_stars(edges):
        edges = written(_hang_smaller(_hang_larger(edges)), "links")
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")) \
        .unionByName(roots.distinct())


def _is_stars(edges: DataFrame) -> bool:
    """Whether every child has one parent and no parent is a child."""
    roles = edges.select(F.explode(F.array(
        F.struct(F.col("child").alias("node"), F.lit(1).alias("as_child")),
        F.struct(F.col("parent").alias("node"), F.lit(0).alias("as_child")))).alias("role"))
    return roles.groupBy("role.node").agg(
        F.sum("role.as_child").alias("parents"), F.min("role.as_child").alias("least")) \
        .where((F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("least") == 0))).isEmpty()


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, hung on the smallest of the node and its neighbours."""
    both = edges.select(F.explode(F.array(
        F.struct(F.col("child").alias("node"), F.col("parent").alias("other")),
        F.struct(F.col("parent").alias("node"), F.col("child").alias("other")))).alias("e")) \
        .select("e.node", "e.other")
    least = both.groupBy("node").agg(F.min("other").alias("least")) \
        .select("node", F.least("node", "least").alias("least"))
    return both.where(F.col("other") > F.col("node")).join(least, "node") \
        .select(F.col("other").alias("child"), F.col("least").alias("parent")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, hung on the smallest of them."""
    least = edges.groupBy("child").agg(F.min("parent").alias("least"))
    moved = edges.join(least, "child").where(F.col("parent") != F.col("least")) \
        .select(F.col("parent").alias("child"), F.col("least").alias("parent"))
    return moved.unionByName(least.select("child", F.col("least").alias("parent"))).distinct()
