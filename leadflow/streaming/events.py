"""The event stream: explicit schema, payload columns, and the clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from leadflow import schemas
from leadflow.schemas import ATTEMPT_COLUMNS, LEAD_COLUMNS


def read_event_stream(spark: SparkSession, folder: str, name: str = "lead_events",
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream the events ``<name>*.parquet`` of ``folder``, single files or folders of part files, in arrival order of files."""
    reader = spark.readStream.schema(schemas.LEAD_EVENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def wall_time(instant: Column, zone: str = "America/Chicago") -> Column:
    """A UTC instant as wall time in ``zone``, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def lead_payloads(events: DataFrame) -> DataFrame:
    """Current lead rows: per lead_id the payload with the latest event_time,
    then greatest event_id, as a single partially aggregated max."""
    leads = events.where((F.col("kind") == "lead") & F.col("lead").isNotNull())
    latest = leads.groupBy(F.col("lead.lead_id").alias("_id")).agg(
        F.max(F.struct("event_time", "event_id", "lead")).alias("_m"))
    return latest.select(*[F.col(f"_m.lead.{c}").alias(c) for c in LEAD_COLUMNS])


def attempt_payloads(events: DataFrame) -> DataFrame:
    return (events.where((F.col("kind") == "attempt") & F.col("attempt").isNotNull())
            .select(*[F.col(f"attempt.{c}").alias(c) for c in ATTEMPT_COLUMNS]))
