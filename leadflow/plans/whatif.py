"""What-if: the ledger outcomes under each stored policy scenario.

The per-lead facts are computed once, with local-hour masks for every log
time zone the scenarios use. The scenario table is crossed with the facts,
and the classification rules read the thresholds from the scenario columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadflow.functions import classify as C
from leadflow.functions.attempts import outside_hours
from leadflow.functions.contacts import lead_timezone
from leadflow.operators.rollup import lead_hour_mask
from leadflow.plans.ledger import lead_facts, log_clock
from leadflow.policy import DEFAULT_POLICY, Policy


def policy_sensitivity(leads: DataFrame, attempts: DataFrame, scenarios: DataFrame,
                       policy: Policy = DEFAULT_POLICY, baseline: str = "default") -> DataFrame:
    """One row per scenario. Without a ``baseline`` row, ``policy`` is what leads are compared with."""
    zones = sorted(r[0] for r in scenarios.select("log_timezone").distinct().collect())
    facts = lead_facts(leads, attempts, policy, log_zones=zones or [policy.log_timezone])
    as_of = log_clock(attempts)
    col = F.col
    is_base = col("scenario") == baseline
    base = scenarios.agg(
        F.coalesce(F.max(F.when(is_base, col("touches_with_sms"))), F.lit(policy.touches_with_sms)).alias("_b_with"),
        F.coalesce(F.max(F.when(is_base, col("touches_without_sms"))), F.lit(policy.touches_without_sms)).alias("_b_without"))
    s = scenarios.crossJoin(base)
    zone = lead_timezone(col("property_zip"), policy)
    mask = F.lit(0)
    for lz in zones:
        mask = F.when(col("log_timezone") == lz, lead_hour_mask(zone, lz, policy)).otherwise(mask)
    consent = col("consent_sms")
    touches = C.expected_touches(consent, col("touches_with_sms"), col("touches_without_sms"))
    base_touches = C.expected_touches(consent, col("_b_with"), col("_b_without"))
    x = facts.crossJoin(s).select(
        "scenario", "attempts", "reachable_attempts", "first_connect_at", "texts", "consent_sms",
        "received_at", "first_attempt_at", "last_attempt_at", "first_touch_at",
        "sla_minutes", "sms_due_minutes", "call2_due_minutes", "dead_end_due_minutes",
        touches.alias("expected_touches"),
        C.primary_outcome(col("attempts"), col("reachable_attempts"), col("first_connect_at"),
                          base_touches).alias("_baseline_outcome"),
        outside_hours(mask, col("quiet_start"), col("quiet_end")).alias("quiet"))
    x = x.withColumn("primary_outcome", C.primary_outcome(
        col("attempts"), col("reachable_attempts"), col("first_connect_at"), col("expected_touches")))
    minutes = C.minutes_to_first_touch(col("received_at"), col("first_touch_at"))
    sla = C.sla_status(minutes, col("sla_minutes"))
    due = C.next_action_due_at(
        {k: col(k) for k in ["attempts", "reachable_attempts", "first_connect_at", "texts",
                             "consent_sms", "received_at", "first_attempt_at", "last_attempt_at",
                             "expected_touches", "primary_outcome"]},
        {k: col(k) for k in ["sla_minutes", "dead_end_due_minutes", "sms_due_minutes",
                             "call2_due_minutes"]})
    x = x.select("*", sla.alias("sla_status"), due.alias("due"))
    o = col("primary_outcome")
    total = F.count(F.lit(1))
    outcomes = x.groupBy("scenario").agg(
        total.alias("leads"),
        *[F.count_if(o == lab).alias(name) for name, lab in
          zip(["untouched", "dead_end", "abandoned", "exhausted", "connected"], C.OUTCOMES)],
        F.try_divide(F.count_if(C.handling_success(col("sla_status"), o)), total).alias("handling_success_rate"),
        F.try_divide(F.count_if(C.outcome_group(o) == C.GROUP_FAILURE), total).alias("process_failure_rate"),
        F.try_divide(F.count_if(col("sla_status") == "Met"), total).alias("sla_attainment"),
        F.count_if(col("quiet")).alias("quiet_hours_leads"),
        F.count_if(C.next_action_status(col("due"), as_of).startswith("Overdue")).alias("overdue_leads"),
        F.count_if(o != col("_baseline_outcome")).alias("reclassified"))
    counts = [c for c, t in outcomes.dtypes if t == "bigint"]
    return scenarios.select("scenario").join(outcomes, "scenario", "left").fillna(0, subset=counts)
