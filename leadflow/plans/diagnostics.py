"""Diagnostics: where the process breaks, per partner, agent, person and attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from leadflow.functions.attempts import is_connect
from leadflow.functions.contacts import clean_email, phone_format, valid_phone
from leadflow.functions.time import MICROS_PER_MINUTE
from leadflow.operators.medians import exact_medians
from leadflow.operators.people import leads_with_person
from leadflow.operators.sequence import hour_slice, ordered_within
from leadflow.policy import DEFAULT_POLICY, Policy
from leadflow.schemas import ATTEMPT_COLUMNS, LEAD_COLUMNS


def phone_formats(leads: DataFrame) -> DataFrame:
    from leadflow.operators.rollup import distinct_leads
    return (distinct_leads(leads).groupBy("source", phone_format(F.col("phone")).alias("format"))
            .agg(F.count(F.lit(1)).alias("leads")))


def identity_match_gain(leads: DataFrame) -> DataFrame:
    """Duplicate people found by each identity key. The three keys are
    unpivoted into one (key, value) column so a single two-level aggregate
    serves them all."""
    people = leads_with_person(leads)
    keyed = people.select(
        "lead_id",
        F.explode(F.array(
            F.struct(F.lit("raw_phone").alias("k"), F.col("phone").alias("v")),
            F.struct(F.lit("phone_e164").alias("k"), F.col("phone_e164").alias("v")),
            F.struct(F.lit("email").alias("k"), clean_email(F.col("email")).alias("v")))).alias("e"))
    per_value = (keyed.where(F.col("e.v").isNotNull())
                 .groupBy(F.col("e.k").alias("match_key"), F.col("e.v").alias("v"))
                 .agg(F.count(F.lit(1)).alias("n")))
    per_key = per_value.groupBy("match_key").agg(
        F.count(F.lit(1)).alias("people"), F.count_if(F.col("n") >= 2).alias("duplicate_people"),
        F.sum(F.when(F.col("n") >= 2, F.col("n"))).alias("leads_in_duplicates"))
    # A key without values still gets its row. The values are counted before, so that no task gathers those of one key.
    keys = leads.sparkSession.createDataFrame([("raw_phone",), ("phone_e164",), ("email",)], "match_key string")
    return keys.join(per_key, "match_key", "left").fillna(0, ["people", "duplicate_people", "leads_in_duplicates"])


def on_the_hour_receipts(leads: DataFrame) -> DataFrame:
    from leadflow.operators.rollup import distinct_leads
    ts = F.col("received_at")
    exact = ts == F.date_trunc("hour", ts)
    return distinct_leads(leads).groupBy("source").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(exact).alias("on_the_hour"),
        F.try_divide(F.count_if(exact), F.count(F.lit(1))).alias("on_the_hour_share"))


def cadence_timing(enriched: DataFrame) -> DataFrame:
    """Median first-call-to-first-text and receipt-to-second-call minutes.
    ``enriched`` has the attempts of known leads with ``received_at``."""
    col = F.col
    nth = ordered_within(enriched.where(col("channel").isin("call", "sms"))
                         .select("lead_id", "channel", "attempt_id", "attempted_at", "received_at"),
                         ["lead_id", "channel"], ["attempted_at", "attempt_id"],
                         hour_slice("attempted_at"), rank="n")
    per_lead = nth.where(col("n") <= 2).groupBy("lead_id").agg(
        F.min(F.when((col("channel") == "call") & (col("n") == 1), col("attempted_at"))).alias("c1"),
        F.min(F.when((col("channel") == "call") & (col("n") == 2), col("attempted_at"))).alias("c2"),
        F.min(F.when((col("channel") == "sms") & (col("n") == 1), col("attempted_at"))).alias("s1"),
        F.min("received_at").alias("received_at"))
    medians = exact_medians(per_lead, {"text": F.timestamp_diff("MICROSECOND", col("c1"), col("s1")),
                                       "call": F.timestamp_diff("MICROSECOND", col("received_at"), col("c2"))})
    return medians.select(
        col("text_count").alias("call_text_leads"),
        (col("text_median") / MICROS_PER_MINUTE).alias("median_call_to_text_minutes"),
        col("call_count").alias("second_call_leads"),
        (col("call_median") / MICROS_PER_MINUTE).alias("median_receipt_to_second_call_minutes"))


def terminal_retries(detail_ctx: DataFrame) -> DataFrame:
    """Per lead with a terminal SMS error: texts wasted after it and whether a
    call followed. The first error per lead is a partial aggregate joined
    back on lead_id (AQE splits a skewed join partition), not a window."""
    from leadflow.functions.attempts import is_terminal_sms_error
    col = F.col
    key = F.struct("attempted_at", "attempt_id")
    first = (detail_ctx.where(is_terminal_sms_error(col("status"))).groupBy("lead_id")
             .agg(F.min(key).alias("_first")))
    df = detail_ctx.join(first, "lead_id")
    after = key > col("_first")
    return df.groupBy("lead_id").agg(
        F.count_if(is_terminal_sms_error(col("status"))).alias("terminal_errors"),
        F.count_if(col("channel") == "sms").alias("texts"),
        F.count_if((col("channel") == "sms") & after).alias("retries_after_terminal"),
        F.first("consent_call").alias("call_permitted"),
        F.coalesce(F.bool_or((col("channel") == "call") & after), F.lit(False)).alias("call_after_terminal"))


def _count_with_leads(detail: DataFrame, flags: dict[str, F.Column]) -> DataFrame:
    """Attempts and distinct leads per flag, via a per-lead pre-aggregate
    (the detail is already partitioned by lead) instead of distinct counts."""
    per_lead = detail.groupBy("lead_id").agg(*[F.count_if(c).alias(n) for n, c in flags.items()])
    out = []
    for name in flags:
        out += [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(f"{name}_attempts"),
                F.count_if(F.col(name) > 0).alias(f"{name}_leads")]
    return per_lead.agg(*out)


def off_hours_attempts(detail: DataFrame) -> DataFrame:
    col = F.col
    df = _count_with_leads(detail, {"quiet": col("outside_quiet_hours"),
                                    "night": col("lead_local_hour") < 6,
                                    "ops": col("is_outside_ops_hours")})
    return df.select(*[col(f"{n}_{s}").alias(f"{n}_{s}") for n in ("quiet", "night", "ops")
                       for s in ("attempts", "leads")])


def compliance_violations(detail: DataFrame) -> DataFrame:
    col = F.col
    df = _count_with_leads(detail, {"sms": col("sms_without_consent"),
                                    "quiet": col("outside_quiet_hours")})
    return df.select(col("sms_attempts").alias("texts_without_consent"),
                     col("sms_leads").alias("leads_texted_without_consent"),
                     col("quiet_attempts").alias("quiet_hours_attempts"),
                     col("quiet_leads").alias("quiet_hours_leads"))


def agent_workload(enriched: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per agent: attempts, distinct leads worked, leads first owned, and
    connected leads worked, from the attempts of known leads alone.

    Attempts are first counted per (agent, lead), which collapses the hot
    auto-dialer before the shuffle; the first agent and any connect of a
    lead come from these counts, so the log is read and grouped once.
    """
    col = F.col
    pairs = enriched.groupBy("agent_id", "lead_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("attempted_at", "attempt_id")).alias("first"),
        F.coalesce(F.bool_or(is_connect(col("status"), policy.connect_statuses)), F.lit(False)).alias("connects"))
    leads = pairs.groupBy("lead_id").agg(F.min("first").alias("lead_first"), F.bool_or("connects").alias("connected"))
    return pairs.join(leads, "lead_id").groupBy("agent_id").agg(
        F.sum("n").alias("attempts"), F.count(F.lit(1)).alias("leads_worked"),
        F.count_if((col("first") == col("lead_first")) & col("agent_id").isNotNull()).alias("first_owner_leads"),
        F.count_if("connected").alias("connected_leads"))


def _profile_long(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    def as_text(c):
        return F.col(c).cast("string")
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value"))
                                for c in columns]))
    return df.select(F.lit(table).alias("table_name"), pairs.alias("p")).select(
        "table_name", "p.column_name", "p.value")


def column_profile(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct values of every source column. Values
    are counted per (column, value) with map-side combining first, so the
    shuffle carries distinct values, not rows."""
    longs = _profile_long(leads, "leads", LEAD_COLUMNS).unionByName(
        _profile_long(attempts, "outreach_attempts", ATTEMPT_COLUMNS))
    per_value = longs.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"))
    # Columns of an empty table still get their rows. The values are counted before, so that no task gathers those of one column.
    columns = leads.sparkSession.createDataFrame(
        [("leads", c) for c in LEAD_COLUMNS] + [("outreach_attempts", c) for c in ATTEMPT_COLUMNS],
        "table_name string, column_name string")
    return columns.join(per_column, ["table_name", "column_name"], "left").fillna(0, ["rows", "null_count", "distinct_count"])


VALUE_COUNT_COLUMNS = {
    "leads": ["source", "consent_sms", "consent_call", "lead_type", "status"],
    "outreach_attempts": ["channel", "status"],
}


def value_counts(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    longs = _profile_long(leads, "leads", VALUE_COUNT_COLUMNS["leads"]).unionByName(
        _profile_long(attempts, "outreach_attempts", VALUE_COUNT_COLUMNS["outreach_attempts"]))
    return longs.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


PHONE_FORMATS_SQL = """
WITH l AS (SELECT DISTINCT ON (lead_id) * FROM leads ORDER BY lead_id)
SELECT source, CASE
    WHEN regexp_full_match(phone, '[0-9]{10}') THEN 'digits only'
    WHEN regexp_full_match(phone, '\\+1[0-9]{10}') THEN 'E.164'
    WHEN regexp_full_match(phone, '[0-9]{3}-[0-9]{3}-[0-9]{4}') THEN 'dashed'
    WHEN regexp_full_match(phone, '[0-9]{3}\\.[0-9]{3}\\.[0-9]{4}') THEN 'dotted'
    WHEN regexp_full_match(phone, '\\([0-9]{3}\\) [0-9]{3}-[0-9]{4}') THEN 'parenthesized'
    ELSE 'other' END AS format, CAST(count(*) AS BIGINT) AS leads
FROM l GROUP BY ALL"""

ON_THE_HOUR_RECEIPTS_SQL = """
WITH l AS (SELECT DISTINCT ON (lead_id) * FROM leads ORDER BY lead_id)
SELECT source, CAST(count(*) AS BIGINT) AS leads,
  CAST(count_if(received_at = date_trunc('hour', received_at)) AS BIGINT) AS on_the_hour,
  count_if(received_at = date_trunc('hour', received_at)) / count(*) AS on_the_hour_share
FROM l GROUP BY source"""

COLUMN_PROFILE_SQL = """
WITH v AS (
  SELECT 'leads' AS table_name, column_name, value FROM (
    SELECT lead_id, source, CAST(received_at AS VARCHAR) AS received_at, first_name, last_name,
      phone, email, CAST(consent_sms AS VARCHAR) AS consent_sms,
      CAST(consent_call AS VARCHAR) AS consent_call, property_zip, lead_type, status FROM leads)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (lead_id, source, received_at, first_name,
    last_name, phone, email, consent_sms, consent_call, property_zip, lead_type, status))
  UNION ALL
  SELECT 'outreach_attempts', column_name, value FROM (
    SELECT attempt_id, lead_id, channel, CAST(attempted_at AS VARCHAR) AS attempted_at, status,
      agent_id FROM outreach_attempts)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (attempt_id, lead_id, channel, attempted_at,
    status, agent_id)))
SELECT table_name, column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(value) AS BIGINT) AS null_count,
  CAST(count(DISTINCT value) AS BIGINT) AS distinct_count
FROM v GROUP BY table_name, column_name"""

VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'leads' AS table_name, column_name, value FROM (
    SELECT source, CAST(consent_sms AS VARCHAR) AS consent_sms,
      CAST(consent_call AS VARCHAR) AS consent_call, lead_type, status FROM leads)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (source, consent_sms, consent_call, lead_type, status))
  UNION ALL
  SELECT 'outreach_attempts', column_name, value FROM (SELECT channel, status FROM outreach_attempts)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (channel, status)))
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS rows
FROM v GROUP BY ALL"""

IDENTITY_MATCH_GAIN_SQL = """
WITH l AS (SELECT DISTINCT ON (lead_id) * FROM leads ORDER BY lead_id),
k AS (
  SELECT 'raw_phone' AS match_key, phone AS v FROM l
  UNION ALL SELECT 'phone_e164', '+1' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM l
  UNION ALL SELECT 'email', nullif(lower(trim(email)), '') FROM l),
c AS (SELECT match_key, v, count(*) AS n FROM k WHERE v IS NOT NULL GROUP BY ALL)
SELECT match_key, CAST(count(*) AS BIGINT) AS people, CAST(count_if(n >= 2) AS BIGINT) AS duplicate_people,
  CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT) AS leads_in_duplicates
FROM c GROUP BY match_key"""


ID_TIME_INVERSIONS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (lead_id) * FROM leads ORDER BY lead_id),
n AS (SELECT source, lead_id, received_at, CAST(substr(lead_id, 3) AS HUGEINT) AS num
      FROM l WHERE regexp_full_match(lead_id, 'L-[0-9]+')),
o AS (SELECT source, coalesce(received_at < lag(received_at) OVER (PARTITION BY source ORDER BY num, lead_id), false) AS inv
      FROM n)
SELECT source, CAST(count(*) AS BIGINT) AS leads, CAST(count_if(inv) AS BIGINT) AS inversions,
  count_if(inv) / count(*) AS inversion_share
FROM o GROUP BY source"""
