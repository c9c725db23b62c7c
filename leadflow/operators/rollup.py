"""Per-lead attempt facts: one aggregation over the telecom log.

The log is the largest table, so it is aggregated *before* it meets the
leads: copies are removed on ``attempt_id``, then a single ``groupBy``
with partial (map-side) aggregation produces one row per lead. Hot leads
are collapsed by the partial aggregate before the shuffle.

Local-hour checks need the lead's time zone, which lives on the lead. To
avoid joining every attempt to its lead, the aggregate ORs together a
24-bit mask of the attempt hours for *each* zone a lead can be in (a short,
fixed list from the policy); the ledger picks the lead's mask after the
per-lead join. Zone offsets come from a small quarter-hour dimension
(:mod:`leadflow.operators.zones`), not from per-row conversions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from leadflow.functions.attempts import (NO_ATTEMPT_JOURNEY, JOURNEY_SEPARATOR, hour_bit,
                                         is_connect, is_failed, is_terminal_sms_error,
                                         step_label)
from leadflow.operators.zones import shifted_hour, with_zone_offsets
from leadflow.policy import DEFAULT_POLICY, Policy

COUNT_COLUMNS = ["attempts", "reachable_attempts", "calls", "texts", "failed_attempts", "agents",
                 "terminal_sms_errors", "log_hours"]
TIME_COLUMNS = ["first_attempt_at", "first_touch_at", "first_connect_at", "last_attempt_at"]


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per ``attempt_id``; rows sharing an id are identical copies."""
    return attempts.dropDuplicates(["attempt_id"])


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per ``lead_id``; rows sharing an id are identical copies."""
    return leads.dropDuplicates(["lead_id"])


def mask_name(log_zone: str, lead_zone: str) -> str:
    clean = lambda z: z.replace("/", "_").replace("-", "_")
    return f"hours__{clean(log_zone)}__{clean(lead_zone)}"


def attempt_facts(attempts: DataFrame, policy: Policy = DEFAULT_POLICY,
                  log_zones: list[str] | None = None) -> DataFrame:
    """One row per ``lead_id`` of the log (orphans included) with counts, times,
    first agent, the ordered journey and local-hour masks."""
    log_zones = log_zones or [policy.log_timezone]
    pairs = [(lz, z) for lz in log_zones for z in policy.lead_zones()]
    a = with_zone_offsets(distinct_attempts(attempts), "attempted_at", pairs)
    ts, status, channel = F.col("attempted_at"), F.col("status"), F.col("channel")
    failed = is_failed(status)
    order = F.struct(ts.alias("t"), F.col("attempt_id").alias("id"))
    steps = F.array_sort(F.collect_list(F.struct(
        ts.alias("t"), F.col("attempt_id").alias("id"), step_label(channel, status).alias("label"))))
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~failed).alias("reachable_attempts"),
        F.count_if(channel == "call").alias("calls"),
        F.count_if(channel == "sms").alias("texts"),
        F.count_if(failed).alias("failed_attempts"),
        F.size(F.collect_set("agent_id")).cast("bigint").alias("agents"),
        F.min_by("agent_id", order).alias("agent_id"),
        F.min(ts).alias("first_attempt_at"),
        F.min(F.when(~failed, ts)).alias("first_touch_at"),
        F.min(F.when(is_connect(status, policy.connect_statuses), ts)).alias("first_connect_at"),
        F.max(ts).alias("last_attempt_at"),
        F.array_join(F.transform(steps, lambda s: s["label"]), JOURNEY_SEPARATOR).alias("what_happened"),
        F.count_if(is_terminal_sms_error(status)).alias("terminal_sms_errors"),
        F.bit_or(hour_bit(F.hour(ts))).alias("log_hours"),
    ]
    for log_zone, lead_zone in pairs:
        local_hour = shifted_hour("attempted_at", log_zone, lead_zone)
        aggs.append(F.bit_or(hour_bit(local_hour)).alias(mask_name(log_zone, lead_zone)))
    return a.groupBy("lead_id").agg(*aggs)


def fill_untouched(df: DataFrame) -> DataFrame:
    """After a left join to the leads: zero counts and the empty journey."""
    return df.fillna(0, subset=COUNT_COLUMNS).fillna(NO_ATTEMPT_JOURNEY, subset=["what_happened"])


def lead_hour_mask(zone: Column, log_zone: str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Pick, per lead, the hour mask of its own zone (0 without attempts)."""
    expr = F.lit(0)
    for lead_zone in policy.lead_zones():
        expr = F.when(zone == lead_zone, F.col(mask_name(log_zone, lead_zone))).otherwise(expr)
    return F.coalesce(expr, F.lit(0))


def mask_columns(policy: Policy = DEFAULT_POLICY, log_zones: list[str] | None = None) -> list[str]:
    return [mask_name(lz, z) for lz in (log_zones or [policy.log_timezone]) for z in policy.lead_zones()]
