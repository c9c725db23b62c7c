"""Runs and predecessors in lead-id order within each partner, without a
window over a whole partner.

A partner can hold a large share of all leads, and a window partitioned by
partner runs in one task. Instead, ids are cut into fixed buckets of the id
number; windows run per (partner, bucket), and only the few rows that touch
a bucket edge are stitched together in a second, much smaller window over
per-bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from leadflow.functions.contacts import lead_number

DEFAULT_BUCKET = 1 << 16


def _numbered(df: DataFrame, bucket_size: int) -> DataFrame:
    n = lead_number(F.col("lead_id"))
    return (df.withColumn("_n", n).where(F.col("_n").isNotNull())
            .withColumn("_b", F.struct("_n.places", "_n.high", F.floor(F.col("_n.low") / bucket_size).alias("low"))))


def id_runs(df: DataFrame, flag: str, min_leads: int = 3,
            bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Maximal runs of consecutive leads (by id number, within ``source``)
    whose boolean column ``flag`` is true, of at least ``min_leads`` leads.

    ``df`` has ``source``, ``lead_id`` and ``flag``. Returns source,
    first_lead_id, last_lead_id, leads.
    """
    col = F.col
    rows = _numbered(df.select("source", "lead_id", F.coalesce(col(flag), F.lit(False)).alias("_f")),
                     bucket_size)
    in_bucket = Window.partitionBy("source", "_b").orderBy("_n", "lead_id")
    by_flag = Window.partitionBy("source", "_b", "_f").orderBy("_n", "lead_id")
    bucket_all = Window.partitionBy("source", "_b")
    ranked = rows.select(
        "*", F.row_number().over(in_bucket).alias("_r"),
        F.count(F.lit(1)).over(bucket_all).alias("_size"),
        (F.row_number().over(in_bucket) - F.row_number().over(by_flag)).alias("_g"))
    order_key = F.struct("_n", "lead_id")
    islands = (ranked.where("_f").groupBy("source", "_b", "_g", "_size").agg(
        F.min(order_key).alias("_first"), F.max(order_key).alias("_last"),
        F.count(F.lit(1)).alias("leads"), F.min("_r").alias("_r0"), F.max("_r").alias("_r1")))
    at_start = col("_r0") == 1
    at_end = col("_r1") == col("_size")
    interior = islands.where(~at_start & ~at_end)

    # Edge pieces: 'full' (whole bucket flagged), 'start' and 'end' pieces.
    kind = (F.when(at_start & at_end, F.lit(1)).when(at_start, F.lit(0)).otherwise(F.lit(2)))
    pieces = islands.where(at_start | at_end).withColumn("_kind", kind)
    buckets = rows.select("source", "_b").distinct().withColumn(
        "_k", F.dense_rank().over(Window.partitionBy("source").orderBy("_b")))
    seq = Window.partitionBy("source").orderBy("_k", "_kind")
    pieces = pieces.join(buckets, ["source", "_b"])
    linked = ((F.lag("_kind").over(seq).isin(1, 2)) & col("_kind").isin(0, 1)
              & (F.lag("_k").over(seq) == col("_k") - 1))
    chains = (pieces.withColumn("_new", F.when(F.coalesce(linked, F.lit(False)), 0).otherwise(1))
              .withColumn("_chain", F.sum("_new").over(seq.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("source", "_chain").agg(F.min("_first").alias("_first"),
                                              F.max("_last").alias("_last"),
                                              F.sum("leads").alias("leads")))
    merged = interior.select("source", "_first", "_last", "leads").unionByName(
        chains.select("source", "_first", "_last", "leads"))
    return merged.where(col("leads") >= min_leads).select(
        "source", col("_first.lead_id").alias("first_lead_id"),
        col("_last.lead_id").alias("last_lead_id"), col("leads").cast("bigint").alias("leads"))


def id_time_inversions(df: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Per source: leads, and leads received strictly earlier than the
    previous lead in id order. ``df`` has source, lead_id, received_at."""
    col = F.col
    rows = _numbered(df.select("source", "lead_id", "received_at"), bucket_size)
    in_bucket = Window.partitionBy("source", "_b").orderBy("_n", "lead_id")
    ranked = rows.select("*", F.row_number().over(in_bucket).alias("_r"),
                         F.lag("received_at").over(in_bucket).alias("_prev"))
    tails = (rows.groupBy("source", "_b")
             .agg(F.max_by("received_at", F.struct("_n", "lead_id")).alias("_tail"))
             .withColumn("_prev_tail", F.lag("_tail").over(Window.partitionBy("source").orderBy("_b")))
             .select("source", "_b", "_prev_tail"))
    firsts = (ranked.where(col("_r") == 1).join(tails, ["source", "_b"])
              .select("source", (col("received_at") < col("_prev_tail")).alias("_inv")))
    rest = ranked.where(col("_r") > 1).select("source", (col("received_at") < col("_prev")).alias("_inv"))
    both = firsts.unionByName(rest)
    return both.groupBy("source").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.coalesce(col("_inv"), F.lit(False))).alias("inversions"),
    ).withColumn("inversion_share", F.try_divide(col("inversions"), col("leads")))
