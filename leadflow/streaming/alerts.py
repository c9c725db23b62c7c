"""Deadline alerts: every deadline a lead missed, and when it was resolved.

The state of a lead after k attempts has a next-action deadline. It is
missed when the next attempt comes strictly after it, or, for the last
state, when the clock passes it. A connect leaves no deadline, which
cancels any pending alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from leadflow.functions import classify as C
from leadflow.functions.time import minutes_between, rounded
from leadflow.operators.states import lead_states
from leadflow.policy import DEFAULT_POLICY, Policy


def deadline_states(leads: DataFrame, attempts: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every state of every lead that has a deadline: lead_id, k (attempts so
    far), due_at, expected_action and next_at (the following attempt, NULL
    for the last state). Independent of the clock."""
    col = F.col
    f = F.lit(False)
    action = C.next_expected_action(col("primary_outcome"), col("texts"), col("consent_sms"), f, f, f)
    return (lead_states(leads, attempts, policy).where(col("next_action_due_at").isNotNull())
            .select("lead_id", "k", "next_at", col("next_action_due_at").alias("due_at"), action.alias("expected_action")))


def missed_deadlines(states: DataFrame, clock: Column) -> DataFrame:
    """The states whose deadline was missed: the next attempt came strictly
    later, or, for the last state, the clock has passed the deadline."""
    col = F.col
    missed = F.when(col("next_at").isNotNull(), col("next_at") > col("due_at")).otherwise(clock > col("due_at"))
    end = F.coalesce(col("next_at"), clock)
    return states.where(F.coalesce(missed, F.lit(False))).select(
        "lead_id", col("k").cast("int").alias("attempts_before"), "due_at", "expected_action",
        col("next_at").alias("resolved_at"),
        rounded(minutes_between(col("due_at"), end), "bigint").alias("waiting_minutes"))


def deadline_alerts(leads: DataFrame, attempts: DataFrame, clock: Column,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return missed_deadlines(deadline_states(leads, attempts, policy), clock)
