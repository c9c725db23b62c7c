"""Distributed ranking of a whole table.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the table is range-partitioned and sorted by the ranking keys (a
distributed sort), materialized with ``checkpoint`` so the partitioning is
fixed, and each row's rank is its position inside its partition plus the
row count of all earlier partitions. Only one row per partition (its
count) is gathered and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadflow.session import shared_dir


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1..n in the total order ``order`` (which must be unique)."""
    shared_dir(df.sparkSession)
    placed = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = counts.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
            .drop("_part", "_row", "_first", "_offset"))
