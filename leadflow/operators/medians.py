"""Exact medians of very many values, without gathering them in one task.

The middle is narrowed down in steps: values are counted by hour, then those
of the middle hour by second, then those of the middle second one by one.
Each step sorts counts only, of which there are at most as many as hours
between the extremes, seconds in an hour or microseconds in a second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadflow.functions.time import MICROS_PER_HOUR
from leadflow.session import shared_dir

WIDTHS = (MICROS_PER_HOUR, 1_000_000, 1)


def exact_medians(df: DataFrame, durations: dict[str, Column]) -> DataFrame:
    """One row: per duration (whole microseconds), ``<name>_count`` of its values and ``<name>_median``.

    NULLs don't count. An even number of values gives the mean of the two
    in the middle, no values give NULL.
    """
    col = F.col
    long = df.select(F.explode(F.array(*(F.struct(F.lit(n).alias("name"), v.alias("v")) for n, v in durations.items()))).alias("d"))
    values = long.where("d.v is not null").groupBy("d.name", "d.v").agg(F.count(F.lit(1)).alias("n"))
    shared_dir(df.sparkSession)
    values = values.checkpoint()  # read several times below
    total = values.groupBy("name").agg(F.sum("n").alias("total"))
    # The two middle places; the same one twice if the number is odd.
    wanted = total.select("name", F.posexplode(F.array(F.ceil(col("total") / 2), F.floor(col("total") / 2) + 1)).alias("side", "place"))
    inside = values
    for width in WIDTHS:
        keys = [c for c in ("name", "side") if c in inside.columns]
        bins = inside.groupBy(*keys, F.floor(col("v") / width).alias("bin")).agg(F.sum("n").alias("n"))
        upto = bins.withColumn("upto", F.sum("n").over(Window.partitionBy(*keys).orderBy("bin")))
        wanted = (upto.join(wanted, keys).where((col("place") <= col("upto")) & (col("place") > col("upto") - col("n")))
                  .select("name", "side", "bin", (col("place") - col("upto") + col("n")).alias("place")))
        middle = wanted.select(col("name").alias("_name"), col("side").alias("_side"), "bin")
        inside = values.join(middle, (col("name") == col("_name")) & (F.floor(col("v") / width) == col("bin"))).select(
            "name", col("_side").alias("side"), "v", "n")
        wanted = wanted.drop("bin") if width > 1 else wanted
    found = total.join(wanted.groupBy("name").agg(F.avg("bin").alias("median")), "name")
    return found.agg(*(x for n in durations for x in (
        F.coalesce(F.max(F.when(col("name") == n, col("total"))), F.lit(0)).alias(f"{n}_count"),
        F.max(F.when(col("name") == n, col("median"))).alias(f"{n}_median"))))
