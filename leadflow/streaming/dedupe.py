"""Idempotent events: each event id passes exactly once.

A stateful ``dropDuplicates('event_id')`` stream (state kept in the
checkpoint, so a restart never re-emits an id) writes the append-only
deduplicated table through the file sink, whose commit log makes output
exactly-once. Every id is remembered for good, so the state lies on the
executors' disks, not in their heap, and a micro-batch adds only its changes
to the checkpoint. A second stream records, per micro-batch, how many copies of
each id arrived and the earliest arrival; it writes one folder per batch
id, so a retried batch overwrites rather than duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow.sources.publish import exists
from leadflow.streaming.events import read_event_stream

DEDUPED = "deduped_events"
ARRIVALS = "arrivals"
_STATE = "spark.sql.streaming.stateStore"
_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk; others of the session are not affected."""
    usual = {key: spark.conf.get(key, None) for key in _ON_DISK}
    try:
        for key, value in _ON_DISK.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in usual.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_dedupe(spark: SparkSession, source_folder: str, root: str,
                 files_per_trigger: int | None = None, available_now: bool = True):
    """Start both streams; returns the two running queries."""
    events = read_event_stream(spark, source_folder, files_per_trigger=files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    with state_on_disk(spark):
        dedupe = (events.dropDuplicates(["event_id"])
                  .writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{root}/_checkpoints/{DEDUPED}")
                  .trigger(**trigger).start(f"{root}/{DEDUPED}"))

    def write_arrivals(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies"),
                                       F.min("arrived_at").alias("first_arrived_at"))
         .write.mode("overwrite").parquet(f"{root}/{ARRIVALS}/batch={batch_id}"))

    arrivals = (events.select("event_id", "arrived_at").writeStream
                .option("checkpointLocation", f"{root}/_checkpoints/{ARRIVALS}")
                .foreachBatch(write_arrivals).trigger(**trigger).start())
    return dedupe, arrivals


def deduped_events(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{DEDUPED}")


def event_dedupe_result(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct event id with its earliest arrival and copy count."""
    events = deduped_events(spark, root)
    arrivals = spark.createDataFrame([], "event_id string, copies bigint, first_arrived_at timestamp")
    if exists(spark, f"{root}/{ARRIVALS}"):
        arrivals = spark.read.parquet(f"{root}/{ARRIVALS}")
    counts = arrivals.groupBy("event_id").agg(F.sum("copies").cast("bigint").alias("copies"),
                                              F.min("first_arrived_at").alias("first_arrived_at"))
    kind = F.col("kind")
    return events.join(counts, "event_id", "left").select(
        "event_id", "kind", "event_time", "first_arrived_at",
        F.when(kind == "lead", F.col("lead.lead_id")).when(kind == "attempt", F.col("attempt.lead_id"))
        .alias("lead_id"),
        F.when(kind == "attempt", F.col("attempt.attempt_id")).alias("attempt_id"),
        F.coalesce(F.col("copies"), F.lit(1)).cast("bigint").alias("copies"))


STREAM_EVENT_DEDUPE_SQL = r"""
SELECT event_id, first(kind) AS kind, first(event_time) AS event_time, min(arrived_at) AS first_arrived_at,
  first(CASE WHEN kind = 'lead' THEN lead.lead_id WHEN kind = 'attempt' THEN attempt.lead_id END) AS lead_id,
  first(CASE WHEN kind = 'attempt' THEN attempt.attempt_id END) AS attempt_id,
  CAST(count(*) AS BIGINT) AS copies
FROM lead_events GROUP BY event_id"""
