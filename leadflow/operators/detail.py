"""Attempt-level dataset: one row per attempt of a known lead, in sequence.

Attempts meet their lead in one shuffle join on ``lead_id``. The sequence
number, the previous attempt and the lead's first connect come from
``ordered_within``. A lead with a huge share of the log is cut into attempt
hours there, and so spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from leadflow.functions.attempts import (is_connect, outside_hours, should_have_triggered,
                                         what_it_meant)
from leadflow.functions.contacts import lead_timezone
from leadflow.functions.time import minutes_between, rounded
from leadflow.operators.rollup import distinct_attempts, distinct_leads
from leadflow.operators.sequence import LARGE_GROUP, hour_slice, large_groups, ordered_within
from leadflow.operators.zones import shifted_hour, with_zone_offsets
from leadflow.policy import DEFAULT_POLICY, Policy

DETAIL_COLUMNS = [
    "attempt_id", "lead_id", "channel", "attempted_at", "status", "agent_id", "attempt_number",
    "minutes_since_received", "minutes_since_prev_attempt", "what_it_meant",
    "should_have_triggered", "lead_local_hour", "outside_quiet_hours", "sms_without_consent",
    "after_connect", "is_outside_ops_hours",
]
LEAD_CONTEXT = ["received_at", "consent_sms", "consent_call", "property_zip"]


def enriched_attempts(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Distinct attempts of known leads with the lead fields the rules read."""
    lead_side = distinct_leads(leads).select("lead_id", *LEAD_CONTEXT)
    return distinct_attempts(attempts).join(lead_side, "lead_id", "inner")


def attempt_detail(leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY,
                   keep_context: bool = False, many_attempts: int = LARGE_GROUP) -> DataFrame:
    """Leads with more than ``many_attempts`` are spread over several tasks, the others are not."""
    col = F.col
    ts, status = col("attempted_at"), col("status")
    local_hour = F.lit(None).cast("int")
    for z in policy.lead_zones():
        local_hour = F.when(col("_zone") == z, shifted_hour("attempted_at", policy.log_timezone, z)).otherwise(local_hour)
    enriched = with_zone_offsets(enriched_attempts(leads, attempts), "attempted_at",
                                 [(policy.log_timezone, z) for z in policy.lead_zones()])

    def in_order(rows: DataFrame, slice_of: Column | None) -> DataFrame:
        return ordered_within(rows, ["lead_id"], ["attempted_at", "attempt_id"], slice_of, rank="_rank", previous=["attempted_at"],
                              group_min={"_first_connect": F.when(is_connect(status, policy.connect_statuses), ts)})

    busy = large_groups(attempts, "lead_id", many_attempts)
    if busy:
        is_busy = col("lead_id").isin(busy)
        seq = in_order(enriched.where(~is_busy), None).unionByName(in_order(enriched.where(is_busy), hour_slice("attempted_at")))
    else:
        seq = in_order(enriched, None)
    df = seq.withColumn("_zone", lead_timezone(col("property_zip"), policy)).select(
        "*",
        col("_rank").cast("int").alias("attempt_number"),
        rounded(minutes_between(col("received_at"), ts)).alias("minutes_since_received"),
        rounded(minutes_between(col("previous_attempted_at"), ts)).alias("minutes_since_prev_attempt"),
        what_it_meant(status).alias("what_it_meant"),
        should_have_triggered(status).alias("should_have_triggered"),
        local_hour.cast("int").alias("lead_local_hour"),
        F.coalesce(ts > col("_first_connect"), F.lit(False)).alias("after_connect"),
    )
    hour_bit = F.call_function("shiftleft", F.lit(1), col("lead_local_hour"))
    log_bit = F.call_function("shiftleft", F.lit(1), F.hour(ts))
    df = df.select(
        "*",
        outside_hours(hour_bit, policy.quiet_start, policy.quiet_end).alias("outside_quiet_hours"),
        ((col("channel") == "sms") & ~col("consent_sms").eqNullSafe(True)).alias("sms_without_consent"),
        outside_hours(log_bit, policy.ops_start, policy.ops_end).alias("is_outside_ops_hours"),
    )
    return df.select(*DETAIL_COLUMNS, *(LEAD_CONTEXT if keep_context else []))
