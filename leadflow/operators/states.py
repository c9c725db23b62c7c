"""The state of every lead after each of its attempts.

For a lead with attempts a1..an (time order), state k covers the time from
a(k) to a(k+1); state 0 begins with the lead's receipt. Running totals over
each lead's attempts (``ordered_within``) give all n+1 states in one pass; for
leads with very many attempts they run in attempt-hour slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from leadflow.functions import classify as C
from leadflow.functions.attempts import is_connect, is_failed
from leadflow.operators.rollup import distinct_attempts
from leadflow.operators.sequence import gathered, hour_slice, ordered_within
from leadflow.policy import DEFAULT_POLICY, Policy


#: The order of a lead's rows in ``lead_states`` of few attempts: the lead itself, then its attempts.
ORDER = ["is_attempt", "attempted_at", "attempt_id"]


def _totals(policy: Policy) -> dict[str, dict[str, Column]]:
    ts, status = F.col("attempted_at"), F.col("status")
    return {"running_sum": {"reachable_attempts": F.when(~is_failed(status), 1).otherwise(0).cast("bigint"),
                            "texts": F.when(F.col("channel") == "sms", 1).otherwise(0).cast("bigint")},
            "running_min": {"first_attempt_at": ts,
                            "first_connect_at": F.when(is_connect(status, policy.connect_statuses), ts)}}


def _spread_states(lead_side: DataFrame, attempts: DataFrame, policy: Policy) -> DataFrame:
    """Totals per state, with each lead's attempts spread over many tasks."""
    col = F.col
    a = distinct_attempts(attempts).join(lead_side.select("lead_id"), "lead_id", "left_semi")
    ts = col("attempted_at")
    seq = ordered_within(a, ["lead_id"], ["attempted_at", "attempt_id"], hour_slice("attempted_at"), rank="k",
                         following=["attempted_at"], group_min={"_first": ts}, **_totals(policy))
    own = F.struct("k", "reachable_attempts", "texts", "first_attempt_at", ts.alias("last_attempt_at"), "first_connect_at",
                   col("next_attempted_at").alias("next_at"))
    none = F.lit(None).cast("timestamp_ntz")
    zero = F.struct(F.lit(0).cast("bigint").alias("k"), F.lit(0).cast("bigint").alias("reachable_attempts"),
                    F.lit(0).cast("bigint").alias("texts"), none.alias("first_attempt_at"), none.alias("last_attempt_at"),
                    none.alias("first_connect_at"), col("_first").alias("next_at"))
    # The first attempt, or none at all, also tells of the state before it.
    here = F.when(col("k").isNull(), F.array(zero)).when(col("k") == 1, F.array(zero, own)).otherwise(F.array(own))
    return (lead_side.where(col("lead_id").isNotNull()).join(seq, "lead_id", "left")
            .select(*lead_side.columns, F.inline(here)))


def _gathered_states(leads: DataFrame, attempts: DataFrame, policy: Policy) -> DataFrame:
    """Totals per state, from leads and attempts that are dealt out and sorted together once.

    A lead comes before its attempts and stands for the state without any.
    Copies lie side by side, so they are dropped on the way.
    """
    col = F.col
    rows = leads.withColumn("is_attempt", F.lit(False)).unionByName(attempts.select(
        "lead_id", "attempt_id", "attempted_at", "status", "channel", F.lit(True).alias("is_attempt")), allowMissingColumns=True)
    rows = gathered(rows.where(col("lead_id").isNotNull()), "lead_id", leads.count() + attempts.count())
    rows = ordered_within(rows, ["lead_id"], ORDER, None, previous=["is_attempt", "attempt_id"]).where(
        ~(col("previous_is_attempt").eqNullSafe(col("is_attempt")) & col("previous_attempt_id").eqNullSafe(col("attempt_id"))))
    totals = _totals(policy)
    known = {f"_{c}": F.when(~col("is_attempt"), col(c)) for c in leads.columns if c != "lead_id"} | {"_orphan": col("is_attempt")}
    seq = ordered_within(rows, ["lead_id"], ORDER, None, rank="_row", following=["attempted_at"],
                         running_sum={n: F.when(col("is_attempt"), e).otherwise(0) for n, e in totals["running_sum"].items()},
                         running_min=totals["running_min"] | known)
    return seq.where(~col("_orphan")).select(
        "lead_id", *(col(f"_{c}").alias(c) for c in leads.columns if c != "lead_id"), *ORDER, (col("_row") - 1).alias("k"),
        "reachable_attempts", "texts", "first_attempt_at", col("attempted_at").alias("last_attempt_at"), "first_connect_at",
        col("next_attempted_at").alias("next_at"))


def lead_states(leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY,
                few_attempts: bool = False, keep: list[str] = ()) -> DataFrame:
    """One row per lead and ``k`` (attempts so far) with the totals up to then,
    ``primary_outcome``, ``next_action_due_at`` and ``next_at``, the following
    attempt (NULL for the last state), and the lead's columns ``keep``.

    ``few_attempts`` tells that one task can hold all attempts of any lead;
    rows then also have the columns ``ORDER``, by which they lie sorted within
    their lead, and ``leads`` may hold copies. Else it has one row per lead."""
    col = F.col
    lead_side = leads.select("lead_id", "received_at", "consent_sms", *keep)
    s = (_gathered_states if few_attempts else _spread_states)(lead_side, attempts, policy)
    touches = C.expected_touches(col("consent_sms"), policy.touches_with_sms, policy.touches_without_sms)
    s = s.select("*", col("k").cast("bigint").alias("attempts"), touches.alias("expected_touches"))
    s = s.withColumn("primary_outcome", C.primary_outcome(
        col("attempts"), col("reachable_attempts"), col("first_connect_at"), col("expected_touches")))
    return s.withColumn("next_action_due_at", C.next_action_due_at(
        {k: col(k) for k in ["attempts", "reachable_attempts", "first_connect_at", "texts", "consent_sms",
                             "received_at", "first_attempt_at", "last_attempt_at", "expected_touches",
                             "primary_outcome"]},
        {k: F.lit(getattr(policy, k)) for k in ["sla_minutes", "dead_end_due_minutes", "sms_due_minutes",
                                                "call2_due_minutes"]}))
