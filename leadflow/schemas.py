"""Explicit schemas of every input table, in file column order.

Readers never infer: a file that does not match these types fails at read
time instead of producing silently different columns.
"""

from pyspark.sql import types as T

S, TS, NTZ, B, I, L = (T.StringType(), T.TimestampType(), T.TimestampNTZType(),
                       T.BooleanType(), T.IntegerType(), T.LongType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEAD_FIELDS = (
    ("lead_id", S), ("source", S), ("received_at", NTZ), ("first_name", S),
    ("last_name", S), ("phone", S), ("email", S), ("consent_sms", B),
    ("consent_call", B), ("property_zip", S), ("lead_type", S), ("status", S),
)
LEADS = _struct(*LEAD_FIELDS)
LEAD_COLUMNS = [n for n, _ in LEAD_FIELDS]
LEADS_NOT_NULL = ["lead_id", "source", "received_at", "first_name", "last_name", "phone",
                  "consent_call", "property_zip", "lead_type", "status"]

ATTEMPT_FIELDS = (
    ("attempt_id", S), ("lead_id", S), ("channel", S), ("attempted_at", NTZ),
    ("status", S), ("agent_id", S),
)
ATTEMPTS = _struct(*ATTEMPT_FIELDS)
ATTEMPT_COLUMNS = [n for n, _ in ATTEMPT_FIELDS]

CRM_STATUS_UPDATES = _struct(("lead_id", S), ("crm_status", S), ("updated_at", NTZ),
                             ("updated_by", S))

DELIVERY_LEAD_FIELDS = [n for n, _ in LEAD_FIELDS]
LEAD_DELIVERIES = _struct(("batch_id", S), ("line_no", I), ("landed_at", NTZ),
                          ("partner_lead_id", S), *[(n, S) for n in DELIVERY_LEAD_FIELDS])

DELIVERY_MANIFESTS = _struct(("batch_id", S), ("source", S), ("expected_rows", L),
                             ("sent_at", NTZ))

LEAD_CORRECTIONS = _struct(("batch_id", S), ("line_no", L), ("corrected_at", NTZ), *[(n, S) for n in (
    "lead_id", "received_at", "first_name", "last_name", "phone", "consent_sms", "consent_call",
    "property_zip", "lead_type", "status")])
LEAD_EVENTS = _struct(("event_id", S), ("kind", S), ("event_time", TS), ("arrived_at", TS),
                      ("lead", LEADS), ("attempt", ATTEMPTS))

POLICY_SCENARIOS = _struct(
    ("scenario", S), ("sla_minutes", I), ("sms_due_minutes", I), ("call2_due_minutes", I),
    ("dead_end_due_minutes", I), ("touches_with_sms", I), ("touches_without_sms", I),
    ("quiet_start", I), ("quiet_end", I), ("ops_start", I), ("ops_end", I),
    ("log_timezone", S), ("dedupe_days", I),
)

TABLES: dict[str, T.StructType] = {
    "leads": LEADS,
    "outreach_attempts": ATTEMPTS,
    "crm_status_updates": CRM_STATUS_UPDATES,
    "lead_deliveries": LEAD_DELIVERIES,
    "delivery_manifests": DELIVERY_MANIFESTS,
    "lead_corrections": LEAD_CORRECTIONS,
    "lead_events": LEAD_EVENTS,
    "policy_scenarios": POLICY_SCENARIOS,
}
