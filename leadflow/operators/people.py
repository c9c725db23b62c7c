"""Person-level operators. A person is a normalized phone; names and emails are not keys.

The digit-less phone ``+1`` gathers every junk number into one very hot
person. Per-person counts are therefore computed as a partially aggregated
``groupBy`` and joined back (AQE splits the skewed join partition), and
per-person order is computed in time slices, never as a window over the
phone, whose partitions AQE cannot split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadflow.functions.contacts import normalize_phone
from leadflow.operators.sequence import hour_slice, ordered_within
from leadflow.functions.time import days_between, hours_between
from leadflow.operators.rollup import distinct_leads


def leads_with_person(leads: DataFrame) -> DataFrame:
    """Distinct leads with their ``phone_e164`` person key."""
    return distinct_leads(leads).withColumn("phone_e164", normalize_phone(F.col("phone")))


def person_rollup(people: DataFrame) -> DataFrame:
    """One row per person: number of leads and first receipt."""
    return people.groupBy("phone_e164").agg(
        F.count(F.lit(1)).alias("leads_for_person"),
        F.min("received_at").alias("first_seen"))


def with_previous_lead(people: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each lead with its rank among the person's leads (by receipt, then id)
    and the same person's previous lead.

    Ordered per person in receipt-hour slices (see ``ordered_within``), so
    the junk person ``+1`` is spread over many tasks.
    """
    cols = ["lead_id", "received_at", *(extra or [])]
    return ordered_within(people, ["phone_e164"], ["received_at", "lead_id"],
                          hour_slice("received_at"), rank="person_lead_rank", previous=cols)


def person_rank(people: DataFrame) -> DataFrame:
    counts = person_rollup(people).select("phone_e164", "leads_for_person")
    return (with_previous_lead(people).join(counts, "phone_e164")
            .select("lead_id", F.col("phone_e164").alias("person_key"),
                    F.col("leads_for_person").alias("person_lead_count"), "person_lead_rank"))


def repeat_within_window(people: DataFrame, dedupe_days: int = 30) -> DataFrame:
    prev = with_previous_lead(people)
    days = days_between(F.col("previous_received_at"), F.col("received_at"))
    return prev.select(
        "lead_id", F.col("phone_e164").alias("person_key"),
        F.col("previous_lead_id"), days.alias("days_since_previous"),
        F.coalesce(F.col("previous_lead_id").isNotNull() & (days <= dedupe_days), F.lit(False))
        .alias("is_repeat_lead"))


def duplicate_pairs(ledger_people: DataFrame) -> DataFrame:
    """Consecutive leads of one person; ``ledger_people`` has phone_e164,
    source, property_zip, agent_id and first_connect_at per lead."""
    prev = with_previous_lead(ledger_people, ["source", "property_zip", "agent_id", "first_connect_at"])
    return prev.where(F.col("previous_lead_id").isNotNull()).select(
        "phone_e164",
        F.col("previous_lead_id").alias("earlier_lead_id"),
        F.col("lead_id").alias("later_lead_id"),
        hours_between(F.col("previous_received_at"), F.col("received_at")).alias("hours_apart"),
        (F.col("previous_source") != F.col("source")).alias("different_source"),
        (F.col("previous_agent_id") != F.col("agent_id")).alias("different_agent"),
        (F.col("previous_property_zip") != F.col("property_zip")).alias("different_zip"),
        (F.col("previous_first_connect_at").isNotNull() & F.col("first_connect_at").isNotNull())
        .alias("both_connected"))


# The same results as DuckDB SQL over table ``leads``, for tests.
_PEOPLE_SQL = r"""
WITH l AS (SELECT DISTINCT ON (lead_id) * FROM leads ORDER BY lead_id),
p AS (SELECT l.*, '+1' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone_e164 FROM l)
"""

PERSON_ROLLUP_SQL = _PEOPLE_SQL + r"""
SELECT phone_e164, CAST(count(*) AS BIGINT) AS leads_for_person, min(received_at) AS first_seen
FROM p GROUP BY phone_e164"""

PERSON_RANK_SQL = _PEOPLE_SQL + r"""
SELECT lead_id, phone_e164 AS person_key,
  CAST(count(*) OVER (PARTITION BY phone_e164) AS BIGINT) AS person_lead_count,
  CAST(row_number() OVER (PARTITION BY phone_e164 ORDER BY received_at, lead_id) AS BIGINT) AS person_lead_rank
FROM p"""

REPEAT_WITHIN_WINDOW_SQL = _PEOPLE_SQL + r""",
q AS (
  SELECT lead_id, phone_e164, received_at,
    lag(lead_id) OVER w AS previous_lead_id, lag(received_at) OVER w AS prev_at
  FROM p WINDOW w AS (PARTITION BY phone_e164 ORDER BY received_at, lead_id))
SELECT lead_id, phone_e164 AS person_key, previous_lead_id,
  date_diff('microsecond', prev_at, received_at) / 86400000000.0 AS days_since_previous,
  coalesce(previous_lead_id IS NOT NULL
           AND date_diff('microsecond', prev_at, received_at) / 86400000000.0 <= 30, false) AS is_repeat_lead
FROM q"""
