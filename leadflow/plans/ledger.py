"""The lead ledger: one row per lead saying what should have happened, what
did, what is late or non-compliant, and what comes next.

Plan shape (see ``explain``): attempts are de-duplicated on ``attempt_id``
and aggregated per lead with partial aggregation; leads are de-duplicated
on ``lead_id``; the two meet in one left join on ``lead_id`` (both sides
already hash-partitioned on it, so no extra exchange); the per-person
aggregate joins on ``phone_e164``; the clock is one scalar subquery (a
single-column max over the log). Every rule after that is a projection
in the same codegen stage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from leadflow.functions import classify as C
from leadflow.functions.attempts import outside_hours
from leadflow.functions.contacts import lead_timezone, normalize_phone, unusable_contact
from leadflow.operators.people import leads_with_person, person_rollup
from leadflow.operators.rollup import attempt_facts, fill_untouched, lead_hour_mask
from leadflow.policy import DEFAULT_POLICY, Policy

LEDGER_COLUMNS = [
    "lead_id", "source", "received_at", "received_date", "lead_type", "property_zip",
    "crm_status_today", "sms_consent", "attempts", "reachable_attempts", "calls", "texts",
    "failed_attempts", "agents", "agent_id", "first_attempt_at", "first_touch_at",
    "first_connect_at", "last_attempt_at", "what_happened", "expected_touches",
    "expected_cadence", "minutes_to_first_touch", "lead_age_hours", "flag_consent_violation",
    "flag_contact_after_connect", "flag_quiet_hours_risk", "flag_duplicate_journey",
    "flag_repeat_lead", "flag_unusable_contact", "as_of", "sla_minutes", "current_stage",
    "primary_outcome", "sla_status", "first_touch_bucket", "next_action_due_at",
    "outcome_group", "handling_success", "cadence_eligible", "cadence_complete",
    "flag_late_first_touch", "next_expected_action", "next_action_status", "hours_overdue",
    "critical_exception", "is_critical_exception", "likely_investigation_area",
    "lifecycle_status_should_be",
]


def log_clock(attempts: DataFrame, as_of: datetime | None = None) -> Column:
    """The ledger clock: an explicit ``as_of``, else the latest attempt in the
    whole log (orphans included), as a scalar subquery evaluated once."""
    if as_of is not None:
        return F.lit(as_of).cast("timestamp_ntz")
    return attempts.agg(F.max("attempted_at")).scalar()


def lead_facts(leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY,
               log_zones: list[str] | None = None) -> DataFrame:
    """Leads joined to their attempt facts and person counts: everything the
    rules need that requires a shuffle."""
    people = leads_with_person(leads)
    facts = attempt_facts(attempts, policy, log_zones)
    persons = person_rollup(people)
    return fill_untouched(people.join(facts, "lead_id", "left")).join(persons, "phone_e164")


def classify(df: DataFrame, as_of: Column, policy: Policy = DEFAULT_POLICY,
             keep: list[str] | None = None) -> DataFrame:
    """Apply every ledger rule to ``lead_facts`` output; returns the 49 columns
    followed by any fact columns named in ``keep``."""
    col = F.col
    consent = col("consent_sms")
    touches = C.expected_touches(consent, policy.touches_with_sms, policy.touches_without_sms)
    # Steps of their own keep values that several rules read from being worked out for each of them.
    mask = lead_hour_mask(col("_zone"), policy.log_timezone, policy)
    step1 = df.withColumn("_zone", lead_timezone(col("property_zip"), policy)).select(
        "*",
        as_of.alias("as_of"),
        touches.alias("expected_touches"),
        C.minutes_to_first_touch(col("received_at"), col("first_touch_at")).alias("minutes_to_first_touch"),
        ((col("texts") > 0) & ~consent.eqNullSafe(True)).alias("flag_consent_violation"),
        F.coalesce(col("last_attempt_at") > col("first_connect_at"), F.lit(False))
        .alias("flag_contact_after_connect"),
        outside_hours(mask, policy.quiet_start, policy.quiet_end).alias("flag_quiet_hours_risk"),
        (col("leads_for_person") >= 2).alias("flag_duplicate_journey"),
        ((col("leads_for_person") >= 2) & (col("received_at") > col("first_seen")))
        .alias("flag_repeat_lead"),
    )
    step2 = step1.select(
        "*",
        C.sla_status(col("minutes_to_first_touch"), policy.sla_minutes).alias("sla_status"),
        C.primary_outcome(col("attempts"), col("reachable_attempts"), col("first_connect_at"),
                          col("expected_touches")).alias("primary_outcome"),
    )
    due = C.next_action_due_at(
        {k: col(k) for k in ["attempts", "reachable_attempts", "first_connect_at", "texts",
                             "consent_sms", "received_at", "first_attempt_at", "last_attempt_at",
                             "expected_touches", "primary_outcome"]},
        {k: F.lit(getattr(policy, k)) for k in ["sla_minutes", "dead_end_due_minutes",
                                                "sms_due_minutes", "call2_due_minutes"]})
    outcome = col("primary_outcome")
    flags = (col("flag_consent_violation"), col("flag_contact_after_connect"),
             col("flag_duplicate_journey"))
    step3 = step2.withColumns({"next_action_due_at": due, "critical_exception": C.critical_exception(outcome, *flags)})
    return step3.select(
        "lead_id", "source", "received_at",
        F.to_date("received_at").alias("received_date"),
        "lead_type", "property_zip",
        col("status").alias("crm_status_today"),
        C.consent_label(consent).alias("sms_consent"),
        "attempts", "reachable_attempts", "calls", "texts", "failed_attempts", "agents",
        "agent_id", "first_attempt_at", "first_touch_at", "first_connect_at", "last_attempt_at",
        "what_happened", "expected_touches",
        C.expected_cadence(consent).alias("expected_cadence"),
        "minutes_to_first_touch",
        C.lead_age_hours(col("received_at"), col("as_of")).alias("lead_age_hours"),
        "flag_consent_violation", "flag_contact_after_connect", "flag_quiet_hours_risk",
        "flag_duplicate_journey", "flag_repeat_lead",
        unusable_contact(col("email"), col("phone")).alias("flag_unusable_contact"),
        "as_of",
        F.lit(policy.sla_minutes).cast("int").alias("sla_minutes"),
        C.current_stage(col("attempts"), col("reachable_attempts"), col("first_connect_at"))
        .alias("current_stage"),
        "primary_outcome", "sla_status",
        C.first_touch_bucket(col("minutes_to_first_touch")).alias("first_touch_bucket"),
        "next_action_due_at",
        C.outcome_group(outcome).alias("outcome_group"),
        C.handling_success(col("sla_status"), outcome).alias("handling_success"),
        C.cadence_eligible(col("reachable_attempts"), col("first_connect_at")).alias("cadence_eligible"),
        C.cadence_complete(col("reachable_attempts"), col("first_connect_at"),
                           col("expected_touches")).alias("cadence_complete"),
        (col("sla_status") == "Late").alias("flag_late_first_touch"),
        C.next_expected_action(outcome, col("texts"), consent, *flags).alias("next_expected_action"),
        C.next_action_status(col("next_action_due_at"), col("as_of")).alias("next_action_status"),
        C.hours_overdue(col("next_action_due_at"), col("as_of")).alias("hours_overdue"),
        "critical_exception", (col("critical_exception") != "None").alias("is_critical_exception"),
        C.likely_investigation_area(outcome).alias("likely_investigation_area"),
        C.lifecycle_status_should_be(outcome, col("flag_repeat_lead"))
        .alias("lifecycle_status_should_be"),
        *(keep or []),
    )


def build_ledger(leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY,
                 as_of: datetime | None = None, keep: list[str] | None = None) -> DataFrame:
    """The 49-column ledger over raw ``leads`` and ``outreach_attempts`` frames.

    ``as_of`` replaces the log clock when given. Filter the *result*, never
    the inputs: the clock and the duplicate flags span all rows.
    """
    return classify(lead_facts(leads, attempts, policy), log_clock(attempts, as_of), policy, keep)


def ledger_of_lead(leads: DataFrame, attempts: DataFrame, lead_id: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ledger row of one lead, without building the others.

    It takes the lead's own attempts, the leads that share its phone and the
    clock of the whole log. The filter on ``lead_id`` reaches the files.
    """
    own = F.col("lead_id") == lead_id
    phone = normalize_phone(F.col("phone"))
    person = leads.where(phone == leads.where(own).agg(F.min(phone)).scalar())
    return classify(lead_facts(person, attempts.where(own), policy), log_clock(attempts), policy).where(own)


# Column subsets served as their own views of the ledger.
ROLLUP_COLUMNS = ["lead_id", "attempts", "reachable_attempts", "calls", "texts",
                  "failed_attempts", "agents", "agent_id", "first_attempt_at", "first_touch_at",
                  "first_connect_at", "last_attempt_at", "what_happened"]
RISK_FLAG_COLUMNS = ["lead_id", "flag_consent_violation", "flag_contact_after_connect",
                     "flag_quiet_hours_risk", "flag_duplicate_journey", "flag_repeat_lead",
                     "flag_unusable_contact"]
SLA_COLUMNS = ["lead_id", "received_date", "sms_consent", "expected_touches",
               "expected_cadence", "minutes_to_first_touch", "lead_age_hours", "as_of",
               "sla_minutes", "sla_status", "first_touch_bucket", "flag_late_first_touch"]
OUTCOME_COLUMNS = ["lead_id", "current_stage", "primary_outcome", "outcome_group",
                   "handling_success", "cadence_eligible", "cadence_complete"]
NEXT_ACTION_COLUMNS = ["lead_id", "next_action_due_at", "next_action_status", "hours_overdue"]
ADVICE_COLUMNS = ["lead_id", "next_expected_action"]
EXCEPTION_COLUMNS = ["lead_id", "critical_exception", "is_critical_exception",
                     "likely_investigation_area", "lifecycle_status_should_be"]
