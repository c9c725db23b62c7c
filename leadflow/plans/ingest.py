"""Loading and validating the inputs.

* Typed source tables (leads, telecom log): load rules, key checks, orphans.
* Raw partner files (every field text): coercion, findings, quarantine,
  retry collapse, manifests and provenance.

Every split is total: accepted plus held rows equal the distinct input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadflow.functions.coerce import flag_invalid, parse_flag, parse_stamp, stamp_invalid
from leadflow.functions.contacts import normalize_phone
from leadflow.functions.time import hours_between, minutes_between, rounded
from leadflow.schemas import ATTEMPT_COLUMNS, LEAD_COLUMNS, LEADS_NOT_NULL

LINE_KEY = ["batch_id", "line_no"]
LINE_ORDER = ["landed_at", "batch_id", "line_no"]
QUARANTINE_ORDER = ([f"not_null:{c}" for c in LEADS_NOT_NULL]
                    + ["bad_timestamp:received_at", "bad_boolean:consent_sms",
                       "bad_boolean:consent_call", "lead_type", "zip_length"])


def distinct_lines(deliveries: DataFrame, key: list[str] = LINE_KEY) -> DataFrame:
    """One row per (batch_id, line_no); re-sent identical lines count once."""
    return deliveries.dropDuplicates(key)


def coerce_lead_fields(deliveries: DataFrame, keep_raw: bool = False, key: list[str] = LINE_KEY) -> DataFrame:
    col = F.col
    lines = distinct_lines(deliveries, key)
    typed = [parse_stamp(col("received_at")).alias("received_at"),
             parse_flag(col("consent_sms")).alias("consent_sms"),
             parse_flag(col("consent_call")).alias("consent_call"),
             stamp_invalid(col("received_at")).alias("received_at_invalid"),
             flag_invalid(col("consent_sms")).alias("consent_sms_invalid"),
             flag_invalid(col("consent_call")).alias("consent_call_invalid")]
    if keep_raw:
        raw = [col(c).alias(f"raw_{c}") for c in ("received_at", "consent_sms", "consent_call")]
        rest = [c for c in lines.columns if c not in ("received_at", "consent_sms", "consent_call")]
        return lines.select(*rest, *raw, *typed)
    return lines.select(*LINE_KEY, *typed)


def _findings(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules, in rule order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def _lead_rules(null_of) -> list[tuple[str, Column]]:
    col = F.col
    return ([(f"not_null:{c}", null_of(c)) for c in LEADS_NOT_NULL]
            + [("lead_type", col("lead_type").isNotNull() & ~col("lead_type").isin("buyer", "seller")),
               ("zip_length", F.coalesce(F.length("property_zip") > 5, F.lit(False)))])


def lead_findings(leads: DataFrame) -> DataFrame:
    return leads.withColumn("_rules", _findings(_lead_rules(lambda c: F.col(c).isNull())))


def line_findings(deliveries: DataFrame, key: list[str] = LINE_KEY) -> DataFrame:
    """Coerced lines with the ordered list of broken rules."""
    col = F.col
    lines = coerce_lead_fields(deliveries, keep_raw=True, key=key)

    def null_of(c):
        if c == "received_at":
            return col("received_at").isNull() & ~col("received_at_invalid")
        if c == "consent_call":
            return col("consent_call").isNull() & ~col("consent_call_invalid")
        return col(c).isNull()
    rules = _lead_rules(null_of)
    rules = rules[:-2] + [("bad_timestamp:received_at", col("received_at_invalid")),
                          ("bad_boolean:consent_sms", col("consent_sms_invalid")),
                          ("bad_boolean:consent_call", col("consent_call_invalid"))] + rules[-2:]
    return lines.withColumn("_rules", _findings(rules))


def attempt_findings(attempts: DataFrame) -> DataFrame:
    col = F.col
    rules = ([(f"not_null:{c}", col(c).isNull()) for c in ATTEMPT_COLUMNS]
             + [("channel", col("channel").isNotNull() & ~col("channel").isin("call", "sms"))])
    return attempts.withColumn("_rules", _findings(rules))


def constraint_violations(leads: DataFrame, deliveries: DataFrame, attempts: DataFrame) -> DataFrame:
    def explode(df, table, key):
        return df.select(F.lit(table).alias("table_name"), key.alias("record_key"),
                         F.explode("_rules").alias("rule"))
    line_key = F.concat_ws(":", F.col("batch_id"), F.col("line_no").cast("string"))
    line_key = F.when(F.col("batch_id").isNotNull() & F.col("line_no").isNotNull(), line_key)
    return (explode(lead_findings(leads), "leads", F.col("lead_id"))
            .unionByName(explode(line_findings(deliveries), "lead_deliveries", line_key))
            .unionByName(explode(attempt_findings(attempts), "outreach_attempts", F.col("attempt_id")))
            .distinct())


def duplicate_keys(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Keys on two or more rows. Whole rows are counted first (map-side), then
    rolled up per key, so no key's rows are ever gathered together."""
    def per_table(df, table, key):
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return (rows.groupBy(F.col(key).alias("key_value"))
                .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                .where(F.col("rows") >= 2)
                .select(F.lit(table).alias("table_name"), "key_value", "rows", "distinct_rows"))
    return per_table(leads, "leads", "lead_id").unionByName(
        per_table(attempts, "outreach_attempts", "attempt_id"))


def orphan_attempts(attempts: DataFrame, leads: DataFrame) -> DataFrame:
    known = leads.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()
    return attempts.dropDuplicates(["attempt_id"]).join(known, "lead_id", "left_anti").select(*ATTEMPT_COLUMNS)


def _distinct(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` without copies, dealt by ``key``, so that what follows per key need not deal them again."""
    return rows.repartition(key).distinct()


def _key_conflict(key: str) -> Column:
    """True for distinct rows that share their key with another."""
    return F.when(F.col(key).isNotNull() & (F.count(F.lit(1)).over(Window.partitionBy(key)) > 1), F.lit(True))


def split_leads(leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted leads with phone_e164, rejected rows with ``reason``)."""
    col = F.col
    rows = lead_findings(_distinct(leads, "lead_id"))
    marked = rows.withColumn("_conflict", _key_conflict("lead_id"))
    bad = (F.size("_rules") > 0) | col("_conflict").isNotNull()
    accepted = marked.where(~bad).select(
        *LEAD_COLUMNS[:6], normalize_phone(col("phone")).alias("phone_e164"), *LEAD_COLUMNS[6:])
    rejected = marked.where(bad).select(
        *LEAD_COLUMNS, F.coalesce(F.try_element_at("_rules", F.lit(1)), F.lit("duplicate_key")).alias("reason"))
    return accepted, rejected


def load_leads(leads: DataFrame) -> DataFrame:
    return split_leads(leads)[0]


def split_attempts(attempts: DataFrame, known_leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted attempts, held rows with ``reason``); an attempt whose only
    fault is its missing lead is held as ``orphan`` for a later run."""
    col = F.col
    rows = attempt_findings(_distinct(attempts, "attempt_id"))
    known = known_leads.select("lead_id").where(col("lead_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    marked = (rows.withColumn("_conflict", _key_conflict("attempt_id"))
              .join(known, "lead_id", "left"))
    rule = F.coalesce(F.try_element_at("_rules", F.lit(1)),
                      F.when(col("_conflict").isNotNull(), F.lit("duplicate_key")),
                      F.when(col("_known").isNull(), F.lit("orphan")))
    accepted = marked.where(rule.isNull()).select(*ATTEMPT_COLUMNS)
    held = marked.where(rule.isNotNull()).select(*ATTEMPT_COLUMNS, rule.alias("reason"))
    return accepted, held


def load_outreach_attempts(attempts: DataFrame, leads: DataFrame) -> DataFrame:
    return split_attempts(attempts, leads)[0]


def load_counts(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    def one(df, table, key, loaded):
        read = df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_distinct(key).alias("distinct_keys"))
        n = loaded.agg(F.count(F.lit(1)).alias("rows_loaded"))
        return read.crossJoin(n).select(F.lit(table).alias("table_name"), "rows_read", "rows_loaded",
                                        "distinct_keys")
    return one(leads, "leads", "lead_id", load_leads(leads)).unionByName(
        one(attempts, "outreach_attempts", "attempt_id", load_outreach_attempts(attempts, leads)))


def quarantine_lead_deliveries(deliveries: DataFrame) -> DataFrame:
    """Lines with at least one finding, with the first as ``reason`` and all
    raw fields kept, so nothing is dropped silently."""
    f = line_findings(deliveries).where(F.size("_rules") > 0)
    return f.select(*LINE_KEY, "source", "partner_lead_id", "landed_at",
                    F.try_element_at("_rules", F.lit(1)).alias("reason"),
                    F.size("_rules").cast("int").alias("rule_count"))


def quarantine_with_raw(deliveries: DataFrame) -> DataFrame:
    f = line_findings(deliveries).where(F.size("_rules") > 0)
    raw = [c for c in deliveries.columns]
    return f.select(*[F.col(f"raw_{c}").alias(c) if c in ("received_at", "consent_sms", "consent_call")
                      else F.col(c) for c in raw],
                    F.try_element_at("_rules", F.lit(1)).alias("reason"),
                    F.size("_rules").cast("int").alias("rule_count"))


INGESTED_COLUMNS = ["lead_id", "source", "received_at", "first_name", "last_name", "phone",
                    "phone_e164", "email", "consent_sms", "consent_call", "property_zip", "lead_type",
                    "status", "partner_lead_id", "batch_id", "landed_at"]


def _first_per(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """The first row per key in (landed_at, batch_id, line_no) order, as one
    ``min`` over a struct: partially aggregated, safe for hot keys."""
    s = F.struct(*[F.col(c) for c in LINE_ORDER], *[F.col(c) for c in payload if c not in LINE_ORDER])
    return df.groupBy(*keys).agg(F.min(s).alias("_first")).select("_first.*")


def ingest_lead_deliveries(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed leads, lines quarantined as ``duplicate_lead_id``).

    Valid lines are collapsed per (source, partner_lead_id) to the first
    delivery; kept lines sharing a lead_id keep the first too.
    """
    col = F.col
    valid = line_findings(deliveries).where(F.size("_rules") == 0)
    payload = [c for c in valid.columns if c != "_rules"]
    kept = _first_per(valid, ["source", "partner_lead_id"], payload)
    winners = _first_per(kept, ["lead_id"], kept.columns)
    leads = winners.select(
        *[normalize_phone(col("phone")).alias("phone_e164") if c == "phone_e164" else col(c)
          for c in INGESTED_COLUMNS])
    losers = kept.join(winners.select(*LINE_KEY), LINE_KEY, "left_anti").select(
        *LINE_KEY, "source", "partner_lead_id", "landed_at",
        F.lit("duplicate_lead_id").alias("reason"), F.lit(1).alias("rule_count"))
    return leads, losers


def dedupe_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per (source, partner_lead_id): the delivery that counts and how
    often the partner sent it. Lines roll up per batch first, then per key."""
    col = F.col
    lines = distinct_lines(deliveries)
    first = F.struct(*[col(c) for c in LINE_ORDER], col("lead_id"))
    per_batch = lines.groupBy("source", "partner_lead_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(first).alias("f"),
        F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi"))
    return per_batch.groupBy("source", "partner_lead_id").agg(
        F.min("f").alias("f"), F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("batches"), F.min("lo").alias("first_landed_at"),
        F.max("hi").alias("last_landed_at")).select(
        "source", "partner_lead_id", col("f.lead_id").alias("kept_lead_id"), "deliveries", "batches",
        "first_landed_at", "last_landed_at")


def manifest_check(manifests: DataFrame, deliveries: DataFrame) -> DataFrame:
    col = F.col
    m = manifests.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("manifests"),
        F.max(F.struct("sent_at", "expected_rows", "source")).alias("_latest"))
    d = distinct_lines(deliveries).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.min("source").alias("_line_source"))
    j = m.join(d, "batch_id", "full_outer")
    expected = col("_latest.expected_rows")
    landed = F.coalesce(col("landed_rows"), F.lit(0)).cast("bigint")
    status = (F.when(col("manifests").isNull(), F.lit("no_manifest"))
              .when(landed == 0, F.lit("not_landed"))
              .when(landed < expected, F.lit("short"))
              .when(landed > expected, F.lit("over")).otherwise(F.lit("ok")))
    return j.select("batch_id", F.coalesce(col("_latest.source"), col("_line_source")).alias("source"),
                    F.coalesce(col("manifests"), F.lit(0)).cast("bigint").alias("manifests"),
                    expected.alias("expected_rows"), landed.alias("landed_rows"),
                    (expected - landed).alias("missing_rows"), status.alias("status"))


DELIVERED_FIELDS = ["lead_id", "source", "received_at", "first_name", "last_name", "phone", "email",
                    "consent_sms", "consent_call", "property_zip", "lead_type", "status"]
PARSED_FIELDS = {"received_at": "received_at_invalid", "consent_sms": "consent_sms_invalid",
                 "consent_call": "consent_call_invalid"}


def schema_drift_profile(deliveries: DataFrame) -> DataFrame:
    col = F.col
    lines = coerce_lead_fields(deliveries, keep_raw=True)

    def raw(c):
        return col(f"raw_{c}") if c in PARSED_FIELDS else col(c)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"),
                 F.coalesce(F.trim(raw(c)) == "", F.lit(True)).alias("missing"),
                 (col(PARSED_FIELDS[c]) if c in PARSED_FIELDS else F.lit(False)).alias("bad"))
        for c in DELIVERED_FIELDS]))
    return (lines.select("source", cells.alias("c"))
            .groupBy("source", col("c.field").alias("field")).agg(
                F.count(F.lit(1)).alias("lines"), F.count_if(col("c.missing")).alias("missing"),
                F.count_if(col("c.bad")).alias("unparseable"))
            .select("source", "field", "lines", "missing",
                    F.try_divide(col("missing"), col("lines")).alias("missing_rate"), "unparseable"))


def stamp_provenance(deliveries: DataFrame, ingested_at) -> DataFrame:
    col = F.col
    lines = coerce_lead_fields(deliveries, keep_raw=True)
    ing = F.lit(ingested_at).cast("timestamp_ntz")
    return lines.select(
        *LINE_KEY, "lead_id", "source", "received_at", "landed_at", ing.alias("ingested_at"),
        F.when(col("received_at").isNotNull(),
               rounded(minutes_between(col("received_at"), col("landed_at")), "bigint"))
        .alias("delivery_delay_minutes"),
        F.when(col("received_at").isNotNull(), rounded(minutes_between(col("landed_at"), ing), "bigint"))
        .alias("processing_delay_minutes"))


def partner_delivery_delay(provenance: DataFrame) -> DataFrame:
    d = F.col("delivery_delay_minutes")
    return provenance.where(d.isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"), F.median(d).cast("double").alias("median_delay_minutes"),
        F.max(d).alias("max_delay_minutes"),
        F.try_divide(F.count_if(d > 60), F.count(F.lit(1))).alias("over_60_share"))


def quarantine_depth(quarantine: DataFrame, now) -> DataFrame:
    now_c = F.lit(now).cast("timestamp_ntz")
    return quarantine.groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("oldest_landed_at")).select(
        "source", "reason", "lines", "oldest_landed_at",
        rounded(hours_between(F.col("oldest_landed_at"), now_c), "bigint").alias("age_hours"))


def crm_status_latest(updates: DataFrame) -> DataFrame:
    """Latest update per lead (ties: greatest status, then updater) and the
    number of distinct updates; copies are removed before counting."""
    rows = updates.distinct()
    return rows.groupBy("lead_id").agg(
        F.max(F.struct("updated_at", "crm_status", "updated_by")).alias("_l"),
        F.count(F.lit(1)).alias("updates")).select(
        "lead_id", F.col("_l.crm_status").alias("crm_status"), F.col("_l.updated_at").alias("updated_at"),
        F.col("_l.updated_by").alias("updated_by"), "updates")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """One row per corrected line with each field's latest correction; NULL where it was never changed."""
    fields = [c for c in DELIVERED_FIELDS if c in corrections.columns]
    latest = corrections.groupBy(*LINE_KEY).agg(*(
        F.max(F.when(F.col(c).isNotNull(), F.struct("corrected_at", c))).alias(c) for c in fields))
    return latest.select(*LINE_KEY, *(F.col(c)[c].alias(c) for c in fields))


def replay_quarantine(quarantined: DataFrame, corrections: DataFrame,
                      loaded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay corrected quarantined lines into the loaded leads, once each.

    ``quarantined`` holds raw lines (all text, as from ``quarantine_with_raw``);
    ``corrections`` has one row per line (see ``latest_corrections``) with any
    delivered field as corrected text (NULL keeps the original). Corrected
    lines are validated again and ingested like fresh ones. A retry of a
    partner lead that is loaded already adds nothing and is cleared; a line
    that claims the ``lead_id`` of another lead stays in the quarantine.
    Returns (leads after replay, leads added, lines still quarantined).
    """
    col = F.col
    fields = [c for c in DELIVERED_FIELDS if c in corrections.columns]
    fixed = quarantined.drop("reason", "rule_count").join(
        corrections.select(*LINE_KEY, *[col(c).alias(f"fix_{c}") for c in fields]), LINE_KEY, "inner")
    fixed = fixed.select(*[F.coalesce(col(f"fix_{c}"), col(c)).alias(c) if c in fields else col(c)
                           for c in quarantined.columns if c not in ("reason", "rule_count")])
    passing = fixed.join(line_findings(fixed).where(F.size("_rules") == 0).select(*LINE_KEY), LINE_KEY, "left_semi")
    fresh = passing.join(loaded.select("source", "partner_lead_id"), ["source", "partner_lead_id"], "left_anti")
    added, repeated_ids = ingest_lead_deliveries(fresh.join(loaded.select("lead_id"), "lead_id", "left_anti"))
    clashing = fresh.join(loaded.select("lead_id"), "lead_id", "left_semi").select(*LINE_KEY)
    cleared = (passing.select(*LINE_KEY).join(clashing, LINE_KEY, "left_anti")
               .join(repeated_ids.select(*LINE_KEY), LINE_KEY, "left_anti"))
    remaining = quarantined.join(cleared, LINE_KEY, "left_anti")
    return loaded.unionByName(added.select(*loaded.columns)), added, remaining


# DuckDB statements of the load and delivery checks, for tests.
CRM_STATUS_LATEST_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM crm_status_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY updated_at DESC, crm_status DESC, updated_by DESC) AS rn,
        count(*) OVER (PARTITION BY lead_id) AS n FROM u)
SELECT lead_id, crm_status, updated_at, updated_by, CAST(n AS BIGINT) AS updates FROM r WHERE rn = 1"""

ORPHAN_ATTEMPTS_SQL = r"""
SELECT attempt_id, lead_id, channel, attempted_at, status, agent_id
FROM (SELECT DISTINCT ON (attempt_id) * FROM outreach_attempts ORDER BY attempt_id) a
WHERE NOT EXISTS (SELECT 1 FROM leads WHERE leads.lead_id = a.lead_id)"""

DUPLICATE_KEYS_SQL = r"""
SELECT 'leads' AS table_name, lead_id AS key_value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (lead_id, source, received_at, first_name, last_name, phone, email, consent_sms,
                       consent_call, property_zip, lead_type, status)) AS BIGINT) AS distinct_rows
FROM leads GROUP BY lead_id HAVING count(*) >= 2
UNION ALL
SELECT 'outreach_attempts', attempt_id, CAST(count(*) AS BIGINT),
  CAST(count(DISTINCT (attempt_id, lead_id, channel, attempted_at, status, agent_id)) AS BIGINT)
FROM outreach_attempts GROUP BY attempt_id HAVING count(*) >= 2"""

DEDUPE_DELIVERIES_SQL = r"""
WITH d AS (SELECT DISTINCT ON (batch_id, line_no) * FROM lead_deliveries ORDER BY batch_id, line_no)
SELECT source, partner_lead_id, first(lead_id ORDER BY landed_at, batch_id, line_no) AS kept_lead_id,
  CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM d GROUP BY source, partner_lead_id"""

MANIFEST_CHECK_SQL = r"""
WITH m AS (
  SELECT batch_id, count(*) AS manifests,
    first(expected_rows ORDER BY sent_at DESC, expected_rows DESC, source DESC) AS e,
    first(source ORDER BY sent_at DESC, expected_rows DESC, source DESC) AS ms
  FROM delivery_manifests GROUP BY batch_id),
d AS (SELECT batch_id, count(DISTINCT line_no) AS landed, min(source) AS ls FROM lead_deliveries GROUP BY batch_id),
j AS (SELECT batch_id, coalesce(ms, ls) AS source, CAST(coalesce(manifests, 0) AS BIGINT) AS manifests,
        e AS expected_rows, CAST(coalesce(landed, 0) AS BIGINT) AS landed_rows
      FROM m FULL JOIN d USING (batch_id))
SELECT batch_id, source, manifests, expected_rows, landed_rows, expected_rows - landed_rows AS missing_rows,
  CASE WHEN manifests = 0 THEN 'no_manifest' WHEN landed_rows = 0 THEN 'not_landed'
       WHEN landed_rows < expected_rows THEN 'short' WHEN landed_rows > expected_rows THEN 'over'
       ELSE 'ok' END AS status
FROM j"""

# Raw partner lines, coerced, with their ordered findings (DuckDB).
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"
_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})[ T]([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"


def _stamp_sql(t: str) -> str:
    def build(p, y, m, d):
        def g(i):
            return f"CAST(regexp_extract({t}, '{p}', {i}) AS BIGINT)"
        sec = f"CAST(coalesce(nullif(regexp_extract({t}, '{p}', 7), ''), '0') AS BIGINT)"
        return (f"CASE WHEN {sec} < 60 THEN TRY(make_timestamp({g(y)}, {g(m)}, {g(d)}, {g(4)}, {g(5)}, "
                f"CAST({sec} AS DOUBLE))) END")
    return (f"CASE WHEN regexp_matches({t}, '{_ISO}') THEN {build(_ISO, 1, 2, 3)} "
            f"WHEN regexp_matches({t}, '{_US}') THEN {build(_US, 3, 1, 2)} END")


def _flag_sql(t: str) -> str:
    return (f"CASE WHEN {t} IN ('true', 't', 'yes', 'on', '1') THEN true "
            f"WHEN {t} IN ('false', 'f', 'no', 'off', '0') THEN false END")


LINES_SQL = r"""
dl AS (SELECT DISTINCT ON (batch_id, line_no) * FROM lead_deliveries ORDER BY batch_id, line_no),
t AS (SELECT dl.*, trim(received_at) AS rt, lower(trim(consent_sms)) AS cs, lower(trim(consent_call)) AS cc FROM dl),
c AS (
  SELECT t.*, """ + _stamp_sql("rt") + r""" AS p_received_at,
    """ + _flag_sql("cs") + r""" AS p_consent_sms, """ + _flag_sql("cc") + r""" AS p_consent_call
  FROM t),
v AS (
  SELECT c.*,
    coalesce(rt <> '' AND p_received_at IS NULL, false) AS received_at_invalid,
    coalesce(cs NOT IN ('true', 't', 'yes', 'on', '1', 'false', 'f', 'no', 'off', '0', '', 'null'), false) AS consent_sms_invalid,
    coalesce(cc NOT IN ('true', 't', 'yes', 'on', '1', 'false', 'f', 'no', 'off', '0', '', 'null'), false) AS consent_call_invalid
  FROM c),
lines AS (
  SELECT v.*, list_filter([
    CASE WHEN lead_id IS NULL THEN 'not_null:lead_id' END,
    CASE WHEN source IS NULL THEN 'not_null:source' END,
    CASE WHEN p_received_at IS NULL AND NOT received_at_invalid THEN 'not_null:received_at' END,
    CASE WHEN first_name IS NULL THEN 'not_null:first_name' END,
    CASE WHEN last_name IS NULL THEN 'not_null:last_name' END,
    CASE WHEN phone IS NULL THEN 'not_null:phone' END,
    CASE WHEN p_consent_call IS NULL AND NOT consent_call_invalid THEN 'not_null:consent_call' END,
    CASE WHEN property_zip IS NULL THEN 'not_null:property_zip' END,
    CASE WHEN lead_type IS NULL THEN 'not_null:lead_type' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN received_at_invalid THEN 'bad_timestamp:received_at' END,
    CASE WHEN consent_sms_invalid THEN 'bad_boolean:consent_sms' END,
    CASE WHEN consent_call_invalid THEN 'bad_boolean:consent_call' END,
    CASE WHEN lead_type NOT IN ('buyer', 'seller') THEN 'lead_type' END,
    CASE WHEN length(property_zip) > 5 THEN 'zip_length' END], lambda x: x IS NOT NULL) AS rules
  FROM v)"""

_LEAD_RULES = r"""list_filter([
    CASE WHEN lead_id IS NULL THEN 'not_null:lead_id' END,
    CASE WHEN source IS NULL THEN 'not_null:source' END,
    CASE WHEN received_at IS NULL THEN 'not_null:received_at' END,
    CASE WHEN first_name IS NULL THEN 'not_null:first_name' END,
    CASE WHEN last_name IS NULL THEN 'not_null:last_name' END,
    CASE WHEN phone IS NULL THEN 'not_null:phone' END,
    CASE WHEN consent_call IS NULL THEN 'not_null:consent_call' END,
    CASE WHEN property_zip IS NULL THEN 'not_null:property_zip' END,
    CASE WHEN lead_type IS NULL THEN 'not_null:lead_type' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN lead_type NOT IN ('buyer', 'seller') THEN 'lead_type' END,
    CASE WHEN length(property_zip) > 5 THEN 'zip_length' END], lambda x: x IS NOT NULL)"""

_ATTEMPT_RULES = r"""list_filter([
    CASE WHEN attempt_id IS NULL THEN 'not_null:attempt_id' END,
    CASE WHEN lead_id IS NULL THEN 'not_null:lead_id' END,
    CASE WHEN channel IS NULL THEN 'not_null:channel' END,
    CASE WHEN attempted_at IS NULL THEN 'not_null:attempted_at' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN agent_id IS NULL THEN 'not_null:agent_id' END,
    CASE WHEN channel NOT IN ('call', 'sms') THEN 'channel' END], lambda x: x IS NOT NULL)"""

COERCE_LEAD_FIELDS_SQL = "WITH " + LINES_SQL + r"""
SELECT batch_id, line_no, p_received_at AS received_at, p_consent_sms AS consent_sms,
  p_consent_call AS consent_call, received_at_invalid, consent_sms_invalid, consent_call_invalid
FROM lines"""

QUARANTINE_LEAD_DELIVERIES_SQL = "WITH " + LINES_SQL + r"""
SELECT batch_id, line_no, source, partner_lead_id, landed_at, rules[1] AS reason,
  CAST(len(rules) AS INTEGER) AS rule_count
FROM lines WHERE len(rules) > 0"""

CONSTRAINT_VIOLATIONS_SQL = "WITH " + LINES_SQL + r"""
SELECT DISTINCT table_name, record_key, rule FROM (
  SELECT 'leads' AS table_name, lead_id AS record_key, unnest(""" + _LEAD_RULES + r""") AS rule FROM leads
  UNION ALL
  SELECT 'lead_deliveries', CASE WHEN batch_id IS NOT NULL AND line_no IS NOT NULL
                                 THEN batch_id || ':' || CAST(line_no AS VARCHAR) END, unnest(rules) FROM lines
  UNION ALL
  SELECT 'outreach_attempts', attempt_id, unnest(""" + _ATTEMPT_RULES + r""") FROM outreach_attempts)"""

_LOADED_LEADS_SQL = r"""
ld AS (SELECT DISTINCT * FROM leads),
lr AS (SELECT ld.*, """ + _LEAD_RULES + r""" AS rules, count(*) OVER (PARTITION BY lead_id) AS variants FROM ld),
loaded_leads AS (SELECT * EXCLUDE (rules, variants) FROM lr WHERE len(rules) = 0 AND variants = 1)"""

_LOADED_ATTEMPTS_SQL = r"""
ad AS (SELECT DISTINCT * FROM outreach_attempts),
ar AS (SELECT ad.*, """ + _ATTEMPT_RULES + r""" AS rules, count(*) OVER (PARTITION BY attempt_id) AS variants,
         EXISTS (SELECT 1 FROM leads WHERE leads.lead_id = ad.lead_id) AS known FROM ad),
loaded_attempts AS (SELECT * EXCLUDE (rules, variants, known) FROM ar WHERE len(rules) = 0 AND variants = 1 AND known)"""

LOAD_LEADS_SQL = "WITH " + _LOADED_LEADS_SQL + r"""
SELECT lead_id, source, received_at, first_name, last_name, phone,
  '+1' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone_e164,
  email, consent_sms, consent_call, property_zip, lead_type, status
FROM loaded_leads"""

LOAD_OUTREACH_ATTEMPTS_SQL = "WITH " + _LOADED_ATTEMPTS_SQL + r"""
SELECT attempt_id, lead_id, channel, attempted_at, status, agent_id FROM loaded_attempts"""

LOAD_COUNTS_SQL = "WITH " + _LOADED_LEADS_SQL + ", " + _LOADED_ATTEMPTS_SQL + r"""
SELECT 'leads' AS table_name, CAST((SELECT count(*) FROM leads) AS BIGINT) AS rows_read,
  CAST((SELECT count(*) FROM loaded_leads) AS BIGINT) AS rows_loaded,
  CAST((SELECT count(DISTINCT lead_id) FROM leads) AS BIGINT) AS distinct_keys
UNION ALL
SELECT 'outreach_attempts', CAST((SELECT count(*) FROM outreach_attempts) AS BIGINT),
  CAST((SELECT count(*) FROM loaded_attempts) AS BIGINT),
  CAST((SELECT count(DISTINCT attempt_id) FROM outreach_attempts) AS BIGINT)"""

_FIELDS_SQL = ", ".join(DELIVERED_FIELDS)

SCHEMA_DRIFT_PROFILE_SQL = "WITH " + LINES_SQL + r""",
u AS (
  SELECT src AS source, field, value, CASE field WHEN 'received_at' THEN ri WHEN 'consent_sms' THEN si
      WHEN 'consent_call' THEN ci ELSE false END AS bad
  FROM (SELECT source AS src, received_at_invalid AS ri, consent_sms_invalid AS si,
          consent_call_invalid AS ci, """ + _FIELDS_SQL + r""" FROM lines)
  UNPIVOT INCLUDE NULLS (value FOR field IN (""" + _FIELDS_SQL + r""")))
SELECT source, field, CAST(count(*) AS BIGINT) AS lines,
  CAST(count_if(value IS NULL OR trim(value) = '') AS BIGINT) AS missing,
  count_if(value IS NULL OR trim(value) = '') / count(*) AS missing_rate,
  CAST(count_if(bad) AS BIGINT) AS unparseable
FROM u GROUP BY source, field"""

_RUN_CLOCK = "(SELECT max(landed_at) FROM lead_deliveries)"

STAMP_PROVENANCE_SQL = "WITH " + LINES_SQL + r"""
SELECT batch_id, line_no, lead_id, source, p_received_at AS received_at, landed_at,
  """ + _RUN_CLOCK + r""" AS ingested_at,
  CAST(round(date_diff('microsecond', p_received_at, landed_at) / 60000000.0) AS BIGINT) AS delivery_delay_minutes,
  CASE WHEN p_received_at IS NOT NULL THEN
    CAST(round(date_diff('microsecond', landed_at, """ + _RUN_CLOCK + r""") / 60000000.0) AS BIGINT) END
    AS processing_delay_minutes
FROM lines"""

PARTNER_DELIVERY_DELAY_SQL = "WITH p AS (" + STAMP_PROVENANCE_SQL + r""")
SELECT source, CAST(count(*) AS BIGINT) AS lines, CAST(median(delivery_delay_minutes) AS DOUBLE) AS median_delay_minutes,
  max(delivery_delay_minutes) AS max_delay_minutes,
  count_if(delivery_delay_minutes > 60) / count(*) AS over_60_share
FROM p WHERE delivery_delay_minutes IS NOT NULL GROUP BY source"""

QUARANTINE_DEPTH_SQL = "WITH q AS (" + QUARANTINE_LEAD_DELIVERIES_SQL + r""")
SELECT source, reason, CAST(count(*) AS BIGINT) AS lines, min(landed_at) AS oldest_landed_at,
  CAST(round(date_diff('microsecond', min(landed_at), """ + _RUN_CLOCK + r""") / 3600000000.0) AS BIGINT) AS age_hours
FROM q GROUP BY source, reason"""

INGEST_LEAD_DELIVERIES_SQL = "WITH " + LINES_SQL + r""",
valid AS (SELECT * FROM lines WHERE len(rules) = 0),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, partner_lead_id
                                   ORDER BY landed_at, batch_id, line_no) AS rn FROM valid) WHERE rn = 1),
won AS (SELECT * FROM (SELECT * EXCLUDE (rn), row_number() OVER (PARTITION BY lead_id
                                   ORDER BY landed_at, batch_id, line_no) AS rn FROM kept) WHERE rn = 1)
SELECT lead_id, source, p_received_at AS received_at, first_name, last_name, phone,
  '+1' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone_e164, email,
  p_consent_sms AS consent_sms, p_consent_call AS consent_call, property_zip, lead_type, status,
  partner_lead_id, batch_id, landed_at
FROM won"""
