"""Connected components of a graph given as a table of edges.

Two steps alternate. The large star connects each node's larger neighbours
to the smallest node it knows, the small star does so for its smaller
neighbours. Paths shrink by half or better each time, so a chain of a
thousand nodes takes a few rounds. Each step is a partially aggregated
minimum and a join, so a node with very many neighbours is no burden to one
task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from leadflow.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, "components", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step over edges (a, b) with a > b."""
    known = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = known.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = known.join(least, "a")
    if large:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node that has an edge to another.

    Nulls, loops and repeated edges are ignored.
    """
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = written(pairs.where(pairs[2] & (F.col("a") > F.col("b"))).select("a", "b").distinct(), "edges")
    state = None
    while True:
        pairs = written(_star(_star(pairs, large=True), large=False), "edges")
        now = tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % (1 << 20))).first())
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
