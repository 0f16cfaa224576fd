"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import work_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one around it.

    The large star moves the larger neighbours, the small star the smaller ones
    and the node itself.  Minima are combined before the shuffle, so a node with
    very many neighbours sends few rows.
    """
    links = edges.union(edges.select("b", "a")) if large else edges
    # In ``edges`` a > b; ``node`` is looked at from each of its neighbours.
    links = links.toDF("node", "other")
    lowest = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
    moved = links.join(lowest, "node")
    if large:
        return moved.where("other > node").select(F.col("other").alias("a"), F.col("lowest").alias("b")).distinct()
    own = lowest.select(F.col("node").alias("a"), F.col("lowest").alias("b"))
    moved = moved.where("other > lowest").select(F.col("other").alias("a"), F.col("lowest").alias("b"))
    return own.union(moved).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the edges ``(a, b)``; the component is its smallest node.

    Alternates large and small stars until nothing changes.  Each round is
    written to the session's shared folder, which survives lost executors.
    Edges from a node to itself and repeated edges change nothing.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, turn = None, 0
    while True:
        path = f"{folder}/{turn}"
        current.write.parquet(path)
        current = spark.read.schema(current.schema).parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        current = _star(_star(current, large=True), large=False)
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.toDF("node", "component").union(roots)
