"""The dispatch list: whom to contact next, how, when and by which agent."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadflow.functions.classify import ACTIONS
from leadflow.functions.contacts import lead_timezone, normalize_phone, valid_phone
from leadflow.operators.ordering import rank_rows
from leadflow.plans.controls import within_local_hours
from leadflow.plans.reports import send_eligibility
from leadflow.policy import DEFAULT_POLICY, Policy
from leadflow.session import shared_dir

SEND_TEXT = ACTIONS[2]
#: Fact columns that the ledger must keep for this plan.
NEEDS = ["phone", "consent_sms", "consent_call", "terminal_sms_errors"]


def outreach_plan(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per lead with an action open: channel, time, agent and place in the agent's list, or why it is skipped.

    ``ledger`` keeps the columns ``NEEDS``. Overdue actions are planned for
    now, all others for their deadline, always within the lead's local
    hours. A person is contacted once, however many leads they have, and
    not at all if one of them is connected. A lead without an agent goes to
    the agent of the person's earliest lead that has one, else to the
    fallback queue (no agent). Positions come from one distributed sort, so
    an agent or the fallback queue may hold any share of the leads.
    """
    col = F.col
    shared_dir(ledger.sparkSession)
    # Persons, permissions and open actions all come from the ledger, which is built once.
    people = ledger.select("lead_id", "received_at", "agent_id", "first_connect_at", "property_zip", "next_expected_action",
                           "next_action_due_at", "as_of", *(c for c in NEEDS if c != "phone"),
                           F.when(valid_phone(col("phone")), normalize_phone(col("phone"))).alias("person")).checkpoint()
    allowed = send_eligibility(people).groupBy("lead_id").agg(*(
        F.max(F.when(col("channel") == c, F.coalesce("skip_reason", F.lit("")))).alias(f"{c}_reason") for c in ("sms", "call")))
    persons = people.where(col("person").isNotNull()).groupBy("person").agg(
        F.bool_or(col("first_connect_at").isNotNull()).alias("person_connected"),
        F.min_by("agent_id", F.when(col("agent_id").isNotNull(), F.struct("received_at", "lead_id"))).alias("person_agent"))
    by_text = (col("next_expected_action") == SEND_TEXT) & (col("sms_reason") == "")
    planned = within_local_hours(F.greatest("next_action_due_at", "as_of"), lead_timezone(col("property_zip"), policy), policy)
    open_leads = (people.where(col("next_action_due_at").isNotNull()).join(allowed, "lead_id").join(persons, "person", "left")
                  .select("lead_id", "next_expected_action", "next_action_due_at", "person",
                          F.when(by_text, "sms").otherwise("call").alias("channel"), planned.alias("planned_at"),
                          F.coalesce("agent_id", "person_agent").alias("agent_id"),
                          F.when(col("person").isNull(), "invalid_phone")
                          .when(~by_text & (col("call_reason") != ""), col("call_reason"))
                          .when(col("person_connected"), "person_connected").alias("skip_reason")))
    # The sort key of the whole list decides which of a person's leads is first.
    order = ["planned_at", "next_action_due_at", "lead_id"]
    first = (open_leads.where(col("skip_reason").isNull()).groupBy("person")
             .agg(F.min(F.struct(*order)).alias("first")).select("person", col("first.lead_id").alias("first_lead")))
    reason = F.coalesce("skip_reason", F.when(col("lead_id") != col("first_lead"), "duplicate_person"))
    plan = open_leads.join(first, "person", "left").withColumn("skip_reason", reason)
    keys = [col("skip_reason").isNotNull(), col("agent_id"), *map(col, order)]
    ranked = rank_rows(plan, keys, "_place")
    starts = (ranked.where(col("skip_reason").isNull()).groupBy("agent_id").agg(F.min("_place").alias("_start"))
              .withColumnRenamed("agent_id", "_agent"))
    return (ranked.join(starts, col("agent_id").eqNullSafe(col("_agent")), "left").orderBy(*order)
            .select("lead_id", "next_expected_action", "channel", "planned_at", "agent_id",
                    F.when(col("skip_reason").isNull(), col("_place") - col("_start") + 1).alias("position"), "skip_reason"))
