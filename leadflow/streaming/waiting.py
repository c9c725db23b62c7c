"""Leads that still wait for their first attempt, kept current from the event stream.

Each micro-batch is summed up to one row per lead it touches: the lead's
latest payload and its earliest attempt. These rows merge by maximum and
minimum, so copies, late events, any order of arrival and a repeated batch
give the same table, and no batch reads what earlier ones wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow.functions.time import MICROS_PER_HOUR, minutes_between, rounded
from leadflow.policy import DEFAULT_POLICY, Policy
from leadflow.streaming.events import read_event_stream, wall_time

WAITING = "waiting_leads"
_SCHEMA = ("lead_id string, lead struct<event_time:timestamp,event_id:string,source:string,received_at:timestamp_ntz>, "
           "first_attempt_at timestamp_ntz, clock timestamp, batch bigint")


def batch_summary(events: DataFrame) -> DataFrame:
    """Per lead of ``events`` its latest payload and earliest attempt; heartbeats only move the clock."""
    col = F.col
    is_lead, is_attempt = col("kind") == "lead", col("kind") == "attempt"
    return events.groupBy(F.when(is_lead, col("lead.lead_id")).when(is_attempt, col("attempt.lead_id")).alias("lead_id")).agg(
        F.max(F.when(is_lead & col("lead").isNotNull(), F.struct("event_time", "event_id", "lead.source", "lead.received_at"))).alias("lead"),
        F.min(F.when(is_attempt, col("attempt.attempted_at"))).alias("first_attempt_at"), F.max("event_time").alias("clock"))


def start_waiting_stream(spark: SparkSession, source_folder: str, root: str, available_now: bool = True,
                         files_per_trigger: int | None = None):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch_summary(batch).write.mode("overwrite").parquet(f"{root}/{WAITING}/batch={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (read_event_stream(spark, source_folder, files_per_trigger=files_per_trigger).writeStream
            .option("checkpointLocation", f"{root}/_checkpoints/{WAITING}").foreachBatch(process).trigger(**trigger).start())


def waiting_leads(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per partner and hour of receipt: leads, those still waiting, and the longest wait in minutes."""
    col = F.col
    parts = spark.read.schema(_SCHEMA).parquet(f"{root}/{WAITING}")
    clock = wall_time(parts.agg(F.max("clock")).scalar(), policy.log_timezone)
    leads = (parts.where(col("lead_id").isNotNull()).groupBy("lead_id")
             .agg(F.max("lead").alias("lead"), F.min("first_attempt_at").alias("first_attempt_at"))
             .where(col("lead.received_at").isNotNull()).select("lead.source", "lead.received_at", "first_attempt_at"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    into_hour = F.pmod(F.timestamp_diff("MICROSECOND", epoch, col("received_at")), F.lit(MICROS_PER_HOUR))
    waits = col("first_attempt_at").isNull()
    wait = rounded(minutes_between(col("received_at"), F.coalesce(col("first_attempt_at"), clock)), "bigint")
    return leads.withColumn("wait", wait).groupBy(
        "source", F.timestamp_add("MICROSECOND", -into_hour, col("received_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(waits).alias("waiting"),
        F.count_if(col("wait") > policy.sla_minutes).alias("past_sla"), F.max("wait").alias("longest_wait_minutes"),
        F.min(F.when(waits, col("received_at"))).alias("oldest_waiting_at"))
