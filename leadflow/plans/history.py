"""The ledger through time: every state a lead went through, and the backlog at each midnight."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadflow.functions import classify as C
from leadflow.operators.rollup import distinct_leads
from leadflow.operators.sequence import LARGE_GROUP, hour_slice, large_groups, ordered_within
from leadflow.operators.states import ORDER, lead_states
from leadflow.policy import DEFAULT_POLICY, Policy

STATE = ["current_stage", "primary_outcome", "next_action_due_at"]


def lead_state_history(leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY,
                       many_attempts: int = LARGE_GROUP) -> DataFrame:
    """One row per lead and state, valid from ``valid_from`` until ``valid_to`` (NULL: still).

    A state begins with the receipt or a later attempt that changes the
    stage, the outcome or the next deadline. Attempts at one instant act
    together, and those before the receipt count from the receipt on.

    Leads are followed whole, each in one task, but for the few that have
    more than ``many_attempts``.
    """
    return _all_histories(leads, attempts, policy, many_attempts)


def _all_histories(leads: DataFrame, attempts: DataFrame, policy: Policy, many_attempts: int = LARGE_GROUP, keep: list[str] = ()) -> DataFrame:
    """The history of every lead, which may also ``keep`` columns of the lead."""
    busy = large_groups(attempts, "lead_id", many_attempts)
    if not busy:
        return _history(leads, attempts, policy, True, keep)
    is_busy = F.coalesce(F.col("lead_id").isin(busy), F.lit(False))
    return _history(leads.where(~is_busy), attempts.where(~is_busy), policy, True, keep).unionByName(
        _history(leads.where(is_busy), attempts.where(is_busy), policy, False, keep))


def _history(leads: DataFrame, attempts: DataFrame, policy: Policy, few_attempts: bool, keep: list[str]) -> DataFrame:
    col = F.col
    moment = F.greatest("received_at", "last_attempt_at")
    # The states of few attempts come in order, so the windows below need not sort them again.
    order = (["lead_id"], ORDER, None) if few_attempts else (["lead_id"], ["valid_from"], hour_slice("valid_from"))
    place = ORDER if few_attempts else []
    states = (lead_states(leads if few_attempts else distinct_leads(leads), attempts, policy, few_attempts, keep)
              .withColumn("valid_from", moment)
              .where(col("next_at").isNull() | (col("next_at") > col("valid_from")))
              .select("lead_id", *keep, *place, "valid_from", F.struct(
                  C.current_stage(col("attempts"), col("reachable_attempts"), col("first_connect_at")).alias("current_stage"),
                  "primary_outcome", "next_action_due_at").alias("state")))
    changes = (ordered_within(states, *order, previous=["state"])
               .where(~col("state").eqNullSafe(col("previous_state"))).select("lead_id", *keep, *place, "valid_from", "state"))
    return ordered_within(changes, *order, rank="state_number", following=["valid_from"]).select(
        "lead_id", *keep, col("state_number").cast("int").alias("state_number"), *(f"state.{c}" for c in STATE),
        "valid_from", col("next_valid_from").alias("valid_to"))


def backlog_history(leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per midnight and partner, leads by outcome and lateness as the ledger would have shown them then.

    States are first counted by partner, outcome and the days on which they
    begin, end and fall due; only these counts, whose number does not depend
    on the number of leads, are spread over the midnights that they cover.
    """
    col = F.col
    clock = attempts.agg(F.max("attempted_at")).scalar()
    midnights = (leads.select(F.date_add(F.to_date("received_at"), 1).alias("day")).distinct()
                 .where(col("day").cast("timestamp_ntz") <= clock))
    due = F.to_date("next_action_due_at")
    spans = (_all_histories(leads, attempts, policy, keep=["source"])
             .select("source", "primary_outcome", "next_action_due_at", F.date_add(F.to_date("valid_from"), 1).alias("first"),
                     F.least(F.to_date("valid_to"), F.to_date(clock)).alias("last"),
                     F.date_add(due, 1).alias("late"), F.date_add(due, 2).alias("very_late"))
             .where(col("first") <= col("last"))
             .groupBy("source", "primary_outcome", "first", "last", "late", "very_late")
             .agg(F.count(F.lit(1)).alias("n"), F.min("next_action_due_at").alias("due_at")))
    days = spans.select("*", F.explode(F.sequence("first", "last")).alias("day")).join(midnights, "day")
    overdue = col("late") <= col("day")

    def total(condition=None):
        return F.coalesce(F.sum("n" if condition is None else F.when(condition, col("n"))), F.lit(0))

    names = dict(zip(["untouched", "dead_end", "abandoned", "exhausted", "connected"],
                     [C.UNTOUCHED, C.DEAD_END, C.ABANDONED, C.EXHAUSTED, C.CONNECTED], strict=True))
    return days.groupBy(col("day").cast("timestamp_ntz").alias("as_of"), "source").agg(
        total().alias("leads"), *(total(col("primary_outcome") == label).alias(name) for name, label in names.items()),
        total(col("late") > col("day")).alias("not_yet_due"), total(overdue).alias("overdue"),
        total(col("very_late") <= col("day")).alias("overdue_24h"), F.min(F.when(overdue, col("due_at"))).alias("oldest_due_at"))
