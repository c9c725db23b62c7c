"""Ledger classification rules as column expressions.

Every rule reads columns of the per-lead fact row. Thresholds arrive as
``Column`` values, so the same rules serve the default ledger (literals,
folded by Catalyst) and what-if runs where each scenario row carries its
own thresholds. Lists are first-match-wins; labels are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from leadflow.functions.time import add_minutes, hours_between, minutes_between, rounded

# Consent labels for TRUE / FALSE / NULL SMS consent.
CONSENT_YES, CONSENT_NO, CONSENT_UNKNOWN = "Yes", "No", "Not captured"
CADENCE_WITH_SMS, CADENCE_WITHOUT_SMS = "call > text > call", "call > call"

STAGES = ("1. Received", "2. Routed", "3. First touch", "4. Follow-up", "5. Outcome")
OUTCOMES = ("1. Untouched", "2. Dead-end", "3. Abandoned", "4. Exhausted", "5. Connected")
UNTOUCHED, DEAD_END, ABANDONED, EXHAUSTED, CONNECTED = OUTCOMES
SLA_STATUSES = ("Met", "Late", "No touch")
# First-touch buckets: label and inclusive upper bound in minutes.
TOUCH_BUCKETS = (("1. Under 5 min", 5), ("2. 5-15 min", 15), ("3. 15-60 min", 60),
                 ("4. 1-4 hrs", 240), ("5. Over 4 hrs", None))
NO_TOUCH_BUCKET = "6. No touch"
BUCKETS = tuple(b for b, _ in TOUCH_BUCKETS) + (NO_TOUCH_BUCKET,)
GROUP_FAILURE, GROUP_NO_RESPONSE, GROUP_CONNECTED = (
    "Process failure", "Completed, no response", "Connected")
ACTION_STATUSES = ("Complete", "Not yet due", "Overdue", "Overdue 1h+", "Overdue 24h+")

ACTIONS = (
    "Route and place the first call",
    "Call instead: the SMS path is unusable",
    "Send the follow-up text",
    "Place the follow-up call",
    "Stop texting: review consent capture",
    "Close out: already connected",
    "Suppress duplicate outreach, keep both opportunities",
    "None: cadence complete, no response",
    "None: connected",
)
EXCEPTIONS = ("No outreach", "Consent violation", "Unrecoverable contact path",
              "Duplicate / over-contact", "None")
INVESTIGATION_AREAS = {
    UNTOUCHED: "Ingestion / routing",
    DEAD_END: "Channel selection",
    ABANDONED: "Follow-up scheduling",
    EXHAUSTED: "Lead quality / contactability",
    CONNECTED: "None",
}
LIFECYCLE_STATUSES = ("connected", "nurture", "merged", "needs_attention")
OUTCOME_OWNERS = {
    UNTOUCHED: "Engineering (ingestion)",
    DEAD_END: "Engineering (telecom) + Ops",
    ABANDONED: "Ops + Engineering (sequencer)",
    EXHAUSTED: "Partner mgmt / Marketing",
    CONNECTED: "Sales",
}


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _lookup(key: Column, mapping: dict[str, str]) -> Column:
    return F.try_element_at(F.create_map(*(F.lit(x) for pair in mapping.items() for x in pair)), key)


def consent_label(consent_sms: Column) -> Column:
    return (F.when(consent_sms, F.lit(CONSENT_YES))
            .when(~consent_sms, F.lit(CONSENT_NO))
            .otherwise(F.lit(CONSENT_UNKNOWN)))


def expected_touches(consent_sms: Column, with_sms=3, without_sms=2) -> Column:
    return F.when(consent_sms.eqNullSafe(True), _lit(with_sms)).otherwise(_lit(without_sms)).cast("int")


def expected_cadence(consent_sms: Column) -> Column:
    return F.when(consent_sms.eqNullSafe(True), F.lit(CADENCE_WITH_SMS)).otherwise(
        F.lit(CADENCE_WITHOUT_SMS))


def minutes_to_first_touch(received_at: Column, first_touch_at: Column) -> Column:
    return rounded(minutes_between(received_at, first_touch_at))


def lead_age_hours(received_at: Column, as_of: Column) -> Column:
    return rounded(hours_between(received_at, as_of))


def current_stage(attempts: Column, reachable: Column, first_connect_at: Column) -> Column:
    return (F.when(attempts == 0, F.lit(STAGES[0]))
            .when(reachable == 0, F.lit(STAGES[1]))
            .when(first_connect_at.isNotNull(), F.lit(STAGES[4]))
            .when(reachable == 1, F.lit(STAGES[2]))
            .otherwise(F.lit(STAGES[3])))


def primary_outcome(attempts: Column, reachable: Column, first_connect_at: Column,
                    touches: Column) -> Column:
    return (F.when(attempts == 0, F.lit(UNTOUCHED))
            .when(reachable == 0, F.lit(DEAD_END))
            .when(first_connect_at.isNotNull(), F.lit(CONNECTED))
            .when(reachable < touches, F.lit(ABANDONED))
            .otherwise(F.lit(EXHAUSTED)))


def sla_status(minutes: Column, sla_minutes) -> Column:
    return (F.when(minutes.isNull(), F.lit("No touch"))
            .when(minutes <= _lit(sla_minutes), F.lit("Met"))
            .otherwise(F.lit("Late")))


def first_touch_bucket(minutes: Column) -> Column:
    expr = F.when(minutes.isNull(), F.lit(NO_TOUCH_BUCKET))
    for label, upper in TOUCH_BUCKETS:
        expr = expr.when(minutes <= upper, F.lit(label)) if upper is not None else expr.otherwise(F.lit(label))
    return expr


def text_owed(outcome: Column, texts: Column, consent_sms: Column) -> Column:
    """An abandoned lead with SMS consent whose follow-up text was never sent."""
    return (outcome == ABANDONED) & (texts == 0) & consent_sms.eqNullSafe(True)


def next_action_due_at(c: dict[str, Column], policy: dict[str, Column]) -> Column:
    """When the next expected action falls due; NULL when nothing is owed.

    ``c`` holds attempts, reachable_attempts, first_connect_at, texts,
    consent_sms, received_at, first_attempt_at, last_attempt_at,
    expected_touches and primary_outcome.
    """
    return (F.when(c["attempts"] == 0, add_minutes(c["received_at"], policy["sla_minutes"]))
            .when(c["reachable_attempts"] == 0,
                  add_minutes(c["last_attempt_at"], policy["dead_end_due_minutes"]))
            .when(c["first_connect_at"].isNotNull(), F.lit(None).cast("timestamp_ntz"))
            .when(text_owed(c["primary_outcome"], c["texts"], c["consent_sms"]),
                  add_minutes(c["first_attempt_at"], policy["sms_due_minutes"]))
            .when(c["reachable_attempts"] < c["expected_touches"],
                  add_minutes(c["received_at"], policy["call2_due_minutes"])))


def next_action_status(due: Column, as_of: Column) -> Column:
    return (F.when(due.isNull(), F.lit("Complete"))
            .when(as_of > F.timestamp_add("HOUR", F.lit(24), due), F.lit("Overdue 24h+"))
            .when(as_of > F.timestamp_add("HOUR", F.lit(1), due), F.lit("Overdue 1h+"))
            .when(as_of > due, F.lit("Overdue"))
            .otherwise(F.lit("Not yet due")))


def hours_overdue(due: Column, as_of: Column) -> Column:
    return F.when(as_of > due, rounded(hours_between(due, as_of)))


def outcome_group(outcome: Column) -> Column:
    return (F.when(outcome.isin(UNTOUCHED, DEAD_END, ABANDONED), F.lit(GROUP_FAILURE))
            .when(outcome == EXHAUSTED, F.lit(GROUP_NO_RESPONSE))
            .otherwise(F.lit(GROUP_CONNECTED)))


def handling_success(sla: Column, outcome: Column) -> Column:
    return (sla == "Met") & outcome.isin(EXHAUSTED, CONNECTED)


def cadence_eligible(reachable: Column, first_connect_at: Column) -> Column:
    return (reachable > 0) & first_connect_at.isNull()


def cadence_complete(reachable: Column, first_connect_at: Column, touches: Column) -> Column:
    return cadence_eligible(reachable, first_connect_at) & (reachable >= touches)


def next_expected_action(outcome: Column, texts: Column, consent_sms: Column,
                         consent_flag: Column, after_connect_flag: Column,
                         duplicate_flag: Column) -> Column:
    return (F.when(outcome == UNTOUCHED, F.lit(ACTIONS[0]))
            .when(outcome == DEAD_END, F.lit(ACTIONS[1]))
            .when(text_owed(outcome, texts, consent_sms), F.lit(ACTIONS[2]))
            .when(outcome == ABANDONED, F.lit(ACTIONS[3]))
            .when(consent_flag, F.lit(ACTIONS[4]))
            .when(after_connect_flag, F.lit(ACTIONS[5]))
            .when(duplicate_flag, F.lit(ACTIONS[6]))
            .when(outcome == EXHAUSTED, F.lit(ACTIONS[7]))
            .otherwise(F.lit(ACTIONS[8])))


def critical_exception(outcome: Column, consent_flag: Column, after_connect_flag: Column,
                       duplicate_flag: Column) -> Column:
    return (F.when(outcome == UNTOUCHED, F.lit(EXCEPTIONS[0]))
            .when(consent_flag, F.lit(EXCEPTIONS[1]))
            .when(outcome == DEAD_END, F.lit(EXCEPTIONS[2]))
            .when(duplicate_flag | after_connect_flag, F.lit(EXCEPTIONS[3]))
            .otherwise(F.lit(EXCEPTIONS[4])))


def likely_investigation_area(outcome: Column) -> Column:
    return _lookup(outcome, INVESTIGATION_AREAS)


def lifecycle_status_should_be(outcome: Column, repeat_flag: Column) -> Column:
    return (F.when(outcome == CONNECTED, F.lit("connected"))
            .when(outcome == EXHAUSTED, F.lit("nurture"))
            .when(repeat_flag, F.lit("merged"))
            .otherwise(F.lit("needs_attention")))


def outcome_owner(outcome: Column) -> Column:
    return _lookup(outcome, OUTCOME_OWNERS)
