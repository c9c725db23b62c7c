"""Job entry points: each takes a session and a folder of input tables
(``leads.parquet``, ``outreach_attempts.parquet``, ...) and returns the
job's result as a lazy DataFrame. Jobs that write (publishing, refresh,
write-back) write under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import secrets
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow.operators import blocks, clusters, detail as det, people as ppl
from leadflow.plans import (controls, diagnostics as dg, history, incidents, ingest, metrics as m, outreach, partners,
                            reports as r, snapshots, whatif)
from leadflow.plans import ledger as lg
from leadflow.sources.tables import read_table, table_path
from leadflow.session import work_path


def _leads(spark, d):
    return read_table(spark, d, "leads")


def _attempts(spark, d):
    return read_table(spark, d, "outreach_attempts")


def _ledger(spark, d, keep=None) -> DataFrame:
    return lg.build_ledger(_leads(spark, d), _attempts(spark, d), keep=keep)


def _detail(spark, d, keep_context=False) -> DataFrame:
    return det.attempt_detail(_leads(spark, d), _attempts(spark, d), keep_context=keep_context)


def _out(spark, d, *parts) -> str:
    tag = hashlib.sha256(d.encode()).hexdigest()[:12]
    return work_path(spark, "leadflow", tag, *parts)


# The ledger and its views.
def lead_ledger(spark: SparkSession, d: str) -> DataFrame:
    return _ledger(spark, d)


def lead_attempt_rollup(spark, d):
    return _ledger(spark, d).select(*lg.ROLLUP_COLUMNS)


def lead_risk_flags(spark, d):
    return _ledger(spark, d).select(*lg.RISK_FLAG_COLUMNS)


def lead_sla_status(spark, d):
    return _ledger(spark, d).select(*lg.SLA_COLUMNS)


def lead_outcome_class(spark, d):
    return _ledger(spark, d).select(*lg.OUTCOME_COLUMNS)


def lead_next_actions(spark, d):
    return _ledger(spark, d).select(*lg.NEXT_ACTION_COLUMNS)


def lead_action_advice(spark, d):
    return _ledger(spark, d).select(*lg.ADVICE_COLUMNS)


def lead_exceptions(spark, d):
    return _ledger(spark, d).select(*lg.EXCEPTION_COLUMNS)


def attempt_detail(spark, d):
    return _detail(spark, d)


def person_rollup(spark, d):
    return ppl.person_rollup(ppl.leads_with_person(_leads(spark, d)))


def person_rank(spark, d):
    return ppl.person_rank(ppl.leads_with_person(_leads(spark, d)))


def repeat_within_window(spark, d, dedupe_days: int = 30):
    return ppl.repeat_within_window(ppl.leads_with_person(_leads(spark, d)), dedupe_days)


# Metrics and reports.
def kpi_summary(spark, d):
    return m.kpi_summary(_ledger(spark, d))


def partner_scorecard(spark, d):
    return m.partner_scorecard(_ledger(spark, d))


def filtered_kpi_summary(spark, d, **filters):
    return m.filtered_kpi_summary(_ledger(spark, d), **filters)


def dashboard_selection(spark, d, action_statuses=("Overdue", "Overdue 1h+", "Overdue 24h+"), **filters):
    """The leads of a dashboard selection (overdue ones by default), each with its full attempt history."""
    selected = m.filter_ledger(_ledger(spark, d), action_statuses=action_statuses, **filters)
    return r.with_attempt_history(selected, _detail(spark, d))


def lead_state_history(spark, d):
    return history.lead_state_history(_leads(spark, d), _attempts(spark, d))


def backlog_history(spark, d):
    return history.backlog_history(_leads(spark, d), _attempts(spark, d))


def ledger_restatements(spark, d):
    return snapshots.ledger_restatements(read_table(spark, d, "lead_events"), _out(spark, d, "midnight_ledgers"))


def incident_windows(spark, d):
    return incidents.incident_windows(_ledger(spark, d))


def partner_overlap(spark, d):
    return partners.partner_overlap(_leads(spark, d), _attempts(spark, d))


def daily_kpi_trend(spark, d):
    return m.daily_kpi_trend(_ledger(spark, d))


def promise_kept_rate(spark, d):
    return m.promise_kept_rate(_ledger(spark, d))


def coverage_rate(spark, d):
    return m.coverage_rate(_ledger(spark, d))


def median_first_touch(spark, d):
    return m.median_first_touch(_ledger(spark, d))


def texts_per_connect(spark, d):
    return m.texts_per_connect(_ledger(spark, d))


def duplicate_person_rate(spark, d):
    return m.duplicate_person_rate(person_rollup(spark, d))


def outcome_distribution(spark, d):
    return r.outcome_distribution(_ledger(spark, d))


def exception_breakdown(spark, d):
    return r.exception_breakdown(_ledger(spark, d))


def risk_flag_counts(spark, d):
    return r.risk_flag_counts(_ledger(spark, d))


def stage_by_action_status(spark, d):
    return r.stage_by_action_status(_ledger(spark, d))


def exception_queue(spark, d, limit: int | None = None):
    return r.exception_queue(_ledger(spark, d), limit)


def ledger_view(spark, d, sort_by: str | None = None, ascending: bool = True):
    return r.ledger_view(_ledger(spark, d), sort_by, ascending)


def lead_lookup(spark, d, lead_id: str | None = None):
    """Look up one lead. Without an id, the lead with the most attempts
    (ties by id) is shown, so the job always exercises both datasets."""
    leads, attempts = _leads(spark, d), _attempts(spark, d)
    if lead_id is None:
        busiest = r.busiest_lead(leads, attempts)
        if busiest is None:
            return r.lead_lookup(_ledger(spark, d), _detail(spark, d), "")
        lead_id = busiest
    wanted = r.normalize_lead_id(lead_id)
    own = F.col("lead_id") == wanted
    return r.lead_lookup(lg.ledger_of_lead(leads, attempts, wanted), det.attempt_detail(leads.where(own), attempts.where(own)), wanted)


def connect_curve(spark, d):
    return m.connect_curve(_ledger(spark, d))


def status_drift(spark, d):
    return r.status_drift(_ledger(spark, d))


def failure_by_consent(spark, d):
    return r.failure_by_consent(_ledger(spark, d))


def outcome_owner(spark, d):
    return r.outcome_owner(_ledger(spark, d))


def quality_flags(spark, d):
    return r.quality_flags(_ledger(spark, d, keep=["phone", "email", "consent_sms", "status", "log_hours"]))


def journey_frequency(spark, d, k: int = 10):
    return r.journey_frequency(_ledger(spark, d), k)


def touch_histogram(spark, d):
    return r.touch_histogram(_ledger(spark, d))


def consent_violation_split(spark, d):
    return r.consent_violation_split(_ledger(spark, d))


def outcome_spread(spark, d):
    return r.outcome_spread(_ledger(spark, d))


def reconciliation_funnel(spark, d):
    return r.reconciliation_funnel(_ledger(spark, d))


def touch_latency_by_source(spark, d):
    return r.touch_latency_by_source(_ledger(spark, d))


def approx_first_touch_quantiles(spark, d):
    return r.approx_first_touch_quantiles(_ledger(spark, d))


def approx_distinct_people_by_source(spark, d):
    return r.approx_distinct_people_by_source(ppl.leads_with_person(_leads(spark, d)))


def send_eligibility(spark, d):
    return r.send_eligibility(_ledger(spark, d, keep=["consent_sms", "consent_call", "terminal_sms_errors"]))


# Diagnostics.
def phone_formats(spark, d):
    return dg.phone_formats(_leads(spark, d))


def identity_match_gain(spark, d):
    return dg.identity_match_gain(_leads(spark, d))


def duplicate_pairs(spark, d):
    ledger = _ledger(spark, d, keep=["phone"])
    from leadflow.functions.contacts import normalize_phone
    return ppl.duplicate_pairs(ledger.withColumn("phone_e164", normalize_phone(F.col("phone"))))


def untouched_id_blocks(spark, d, min_leads: int = 3):
    led = _ledger(spark, d).select("source", "lead_id",
                                   (F.col("primary_outcome") == "1. Untouched").alias("f"))
    return blocks.id_runs(led, "f", min_leads)


def late_touch_id_blocks(spark, d, min_leads: int = 3):
    led = _ledger(spark, d).select("source", "lead_id", "flag_late_first_touch")
    return blocks.id_runs(led, "flag_late_first_touch", min_leads)


def id_time_inversions(spark, d):
    from leadflow.operators.rollup import distinct_leads
    return blocks.id_time_inversions(distinct_leads(_leads(spark, d)))


def on_the_hour_receipts(spark, d):
    return dg.on_the_hour_receipts(_leads(spark, d))


def cadence_timing(spark, d):
    return dg.cadence_timing(det.enriched_attempts(_leads(spark, d), _attempts(spark, d)))


def terminal_retries(spark, d):
    return dg.terminal_retries(_detail(spark, d, keep_context=True))


def off_hours_attempts(spark, d):
    return dg.off_hours_attempts(_detail(spark, d))


def compliance_violations(spark, d):
    return dg.compliance_violations(_detail(spark, d))


def agent_workload(spark, d):
    return dg.agent_workload(det.enriched_attempts(_leads(spark, d), _attempts(spark, d)))


def column_profile(spark, d):
    return dg.column_profile(_leads(spark, d), _attempts(spark, d))


def value_counts(spark, d):
    return dg.value_counts(_leads(spark, d), _attempts(spark, d))


def identity_clusters(spark, d):
    return clusters.identity_clusters(_leads(spark, d))


def policy_sensitivity(spark, d):
    return whatif.policy_sensitivity(_leads(spark, d), _attempts(spark, d),
                                     read_table(spark, d, "policy_scenarios"))


# Loading and partner files.
def _deliveries(spark, d):
    return read_table(spark, d, "lead_deliveries")


def load_leads(spark, d):
    return ingest.load_leads(_leads(spark, d))


def load_outreach_attempts(spark, d):
    return ingest.load_outreach_attempts(_attempts(spark, d), _leads(spark, d))


def load_counts(spark, d):
    return ingest.load_counts(_leads(spark, d), _attempts(spark, d))


def constraint_violations(spark, d):
    return ingest.constraint_violations(_leads(spark, d), _deliveries(spark, d), _attempts(spark, d))


def duplicate_keys(spark, d):
    return ingest.duplicate_keys(_leads(spark, d), _attempts(spark, d))


def orphan_attempts(spark, d):
    return ingest.orphan_attempts(_attempts(spark, d), _leads(spark, d))


def coerce_lead_fields(spark, d):
    return ingest.coerce_lead_fields(_deliveries(spark, d))


def quarantine_lead_deliveries(spark, d):
    return ingest.quarantine_lead_deliveries(_deliveries(spark, d))


def ingest_lead_deliveries(spark, d):
    return ingest.ingest_lead_deliveries(_deliveries(spark, d))[0]


def dedupe_deliveries(spark, d):
    return ingest.dedupe_deliveries(_deliveries(spark, d))


def manifest_check(spark, d):
    return ingest.manifest_check(read_table(spark, d, "delivery_manifests"), _deliveries(spark, d))


def intake_reconciliation(spark, d):
    return partners.intake_reconciliation(read_table(spark, d, "delivery_manifests"), _deliveries(spark, d))


def replay_quarantine(spark, d):
    """The leads that corrected partner lines add to those loaded from the files."""
    lines = _deliveries(spark, d)
    corrections = ingest.latest_corrections(read_table(spark, d, "lead_corrections"))
    loaded, _ = ingest.ingest_lead_deliveries(lines)
    return ingest.replay_quarantine(ingest.quarantine_with_raw(lines), corrections, loaded)[1]


def schema_drift_profile(spark, d):
    return ingest.schema_drift_profile(_deliveries(spark, d))


def _landing_clock(spark, d) -> datetime:
    """Run time for provenance stamps: the latest landing in the files."""
    return _deliveries(spark, d).agg(F.max("landed_at")).first()[0]


def stamp_provenance(spark, d, ingested_at: datetime | None = None):
    return ingest.stamp_provenance(_deliveries(spark, d), ingested_at or _landing_clock(spark, d))


def partner_delivery_delay(spark, d):
    return ingest.partner_delivery_delay(stamp_provenance(spark, d))


def quarantine_depth(spark, d, now: datetime | None = None):
    return ingest.quarantine_depth(quarantine_lead_deliveries(spark, d), now or _landing_clock(spark, d))


def crm_status_latest(spark, d):
    return ingest.crm_status_latest(read_table(spark, d, "crm_status_updates"))


# Controls.
def status_writeback(spark, d):
    return controls.status_writeback(_ledger(spark, d), read_table(spark, d, "crm_status_updates"))


def reschedule_local(spark, d):
    return controls.reschedule_local(_ledger(spark, d))


def outreach_plan(spark, d):
    return outreach.outreach_plan(_ledger(spark, d, keep=outreach.NEEDS))


def new_version() -> str:
    return datetime.now().strftime("%Y%m%dT%H%M%S%f")


def attempt_detail_partitioned(spark, d, version: str | None = None):
    return controls.publish_detail_by_date(_detail(spark, d, keep_context=True), _out(spark, d, "detail_by_date"),
                                           version or new_version())


def publish_dashboard_tables(spark, d, version: str | None = None):
    version = version or new_version()
    return controls.publish_dashboard_tables(_ledger(spark, d), _detail(spark, d),
                                             _out(spark, d, "published"), version)


def daily_refresh(spark, d, run_date: date | None = None):
    names = ["leads", "outreach_attempts", "crm_status_updates"]
    return controls.daily_refresh(
        spark, _leads(spark, d), _attempts(spark, d), read_table(spark, d, "crm_status_updates"),
        _out(spark, d, "refresh"), run_date or date.today(), [table_path(d, n) for n in names])


# Streaming.
def _streams(spark, d, files_per_trigger: int | None = None) -> str:
    """Run the event streams to the end of the available input; returns the
    folder holding their tables. Reruns resume from the checkpoints."""
    from leadflow.streaming import dedupe, ledger_stream
    root = _out(spark, d, "stream")
    for query in dedupe.start_dedupe(spark, d, root, files_per_trigger):
        query.awaitTermination()
    ledger_stream.start_ledger_stream(spark, root, files_per_trigger=files_per_trigger).awaitTermination()
    return root


def stream_event_dedupe(spark, d):
    from leadflow.streaming import dedupe
    return dedupe.event_dedupe_result(spark, _streams(spark, d))


def stream_ledger(spark, d):
    from leadflow.streaming import ledger_stream
    return ledger_stream.current_ledger(spark, _streams(spark, d))


def stream_deadline_alerts(spark, d):
    from leadflow.streaming import ledger_stream
    return ledger_stream.current_alerts(spark, _streams(spark, d))


def stream_waiting_leads(spark, d):
    from leadflow.streaming import waiting
    root = _out(spark, d, "stream")
    waiting.start_waiting_stream(spark, d, root).awaitTermination()
    return waiting.waiting_leads(spark, root)
