"""Each job against an independent DuckDB statement of the same result."""

import os

import pytest

from leadflow import queries as q
from leadflow.operators import people
from leadflow.plans import controls, diagnostics, ingest, ledger, metrics, reports, whatif
from leadflow.streaming import dedupe
from tests.helpers import assert_same, duck

CASES = {
    "duplicate_person_rate": metrics.DUPLICATE_PERSON_RATE_SQL,
    "phone_formats": diagnostics.PHONE_FORMATS_SQL,
    "on_the_hour_receipts": diagnostics.ON_THE_HOUR_RECEIPTS_SQL,
    "column_profile": diagnostics.COLUMN_PROFILE_SQL,
    "value_counts": diagnostics.VALUE_COUNTS_SQL,
    "identity_match_gain": diagnostics.IDENTITY_MATCH_GAIN_SQL,
    "person_rollup": people.PERSON_ROLLUP_SQL,
    "person_rank": people.PERSON_RANK_SQL,
    "repeat_within_window": people.REPEAT_WITHIN_WINDOW_SQL,
    "id_time_inversions": diagnostics.ID_TIME_INVERSIONS_SQL,
    "crm_status_latest": ingest.CRM_STATUS_LATEST_SQL,
    "orphan_attempts": ingest.ORPHAN_ATTEMPTS_SQL,
    "duplicate_keys": ingest.DUPLICATE_KEYS_SQL,
    "dedupe_deliveries": ingest.DEDUPE_DELIVERIES_SQL,
    "manifest_check": ingest.MANIFEST_CHECK_SQL,
    "coerce_lead_fields": ingest.COERCE_LEAD_FIELDS_SQL,
    "quarantine_lead_deliveries": ingest.QUARANTINE_LEAD_DELIVERIES_SQL,
    "constraint_violations": ingest.CONSTRAINT_VIOLATIONS_SQL,
    "load_leads": ingest.LOAD_LEADS_SQL,
    "load_outreach_attempts": ingest.LOAD_OUTREACH_ATTEMPTS_SQL,
    "load_counts": ingest.LOAD_COUNTS_SQL,
    "schema_drift_profile": ingest.SCHEMA_DRIFT_PROFILE_SQL,
    "stamp_provenance": ingest.STAMP_PROVENANCE_SQL,
    "partner_delivery_delay": ingest.PARTNER_DELIVERY_DELAY_SQL,
    "quarantine_depth": ingest.QUARANTINE_DEPTH_SQL,
    "ingest_lead_deliveries": ingest.INGEST_LEAD_DELIVERIES_SQL,
    "stream_event_dedupe": dedupe.STREAM_EVENT_DEDUPE_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no data folder {request.param}")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    expected = duck(folder).sql(CASES[name]).df()
    assert_same(getattr(q, name)(spark, folder), expected)
