"""Reports over six hand-made leads, one for each way that a lead can go, with written-out results."""

import pytest

from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.operators.detail import attempt_detail
from leadflow.operators.people import duplicate_pairs
from leadflow.plans import diagnostics, metrics, reports, whatif
from leadflow.plans.ledger import build_ledger
from tests.test_ledger_rules import AS_OF, attempt, lead, t

# Untouched; a failed text; a call and a text of three; connected; a text against consent; two late touches, consent unknown.
LEADS = [lead(1), lead(2), lead(3), lead(4), lead(5, consent=False), lead(6, consent=None)]
LOG = [attempt(2, 1, "sF", "10:05"), attempt(3, 1, "cN", "10:05"), attempt(3, 2, "sD", "10:20"), attempt(4, 1, "cC", "10:05"),
       attempt(5, 1, "sD", "10:10"), attempt(6, 1, "cN", "10:30"), attempt(6, 2, "sD", "10:40")]


@pytest.fixture(scope="module")
def six(spark):
    return build_ledger(spark.createDataFrame(LEADS, schemas.LEADS), spark.createDataFrame(LOG, schemas.ATTEMPTS), as_of=AS_OF).cache()


def only(df):
    return tuple(df.first())


def test_rates(six):
    assert only(metrics.coverage_rate(six)) == (6, 4, 4 / 6)
    assert only(metrics.promise_kept_rate(six)) == (6, 1, 1 / 6)
    assert only(metrics.median_first_touch(six)) == (4, 7.5, 5.0)
    assert only(metrics.texts_per_connect(six)) == (4, 1, 4.0)


def test_breakdowns(six):
    assert {tuple(r) for r in reports.touch_histogram(six).collect()} == {(1, 1), (2, 2)}
    assert {(r.primary_outcome, r.leads, r.agents, r.sources) for r in reports.outcome_spread(six).collect()} == {
        ("1. Untouched", 1, 0, 1), ("2. Dead-end", 1, 1, 1), ("3. Abandoned", 2, 1, 1), ("4. Exhausted", 1, 1, 1), ("5. Connected", 1, 1, 1)}
    violations = reports.consent_violation_split(six).collect()
    assert {tuple(r) for r in violations} == {("No", 1, 1), ("Not captured", 1, 1)}
    assert [tuple(r) for r in reports.journey_frequency(six, k=3).orderBy("rank").collect()] == [
        (1, "call:no answer > text:delivered", 2), (2, "call:connected", 1), (3, "no attempt logged", 1)]
    by_consent = {(r.untouched, r.dead_end, r.abandoned, r.exhausted, r.connected) for r in reports.failure_by_consent(six).collect()}
    assert by_consent == {(1, 1, 1, 0, 1), (0, 0, 1, 0, 0), (0, 0, 0, 1, 0)}


def test_funnel_latency_and_owners(six):
    funnel = (6, 5, 4, 1, 1, 1, 3, 7)
    assert {tuple(r) for r in reports.reconciliation_funnel(six).collect()} == {("partner_a", *funnel), (None, *funnel)}
    assert only(reports.touch_latency_by_source(six)) == ("partner_a", 6, 1, 5, 7.5, 30, 2, 1, 1, 0, 0, 2)
    assert {tuple(r) for r in reports.status_drift(six).collect()} == {
        ("new", "connected", 1), ("new", "nurture", 1), ("new", "needs_attention", 4)}
    assert {r.lead_id: r.outcome_owner for r in reports.outcome_owner(six).collect()} == {
        "L-1": "Engineering (ingestion)", "L-2": "Engineering (telecom) + Ops", "L-3": "Ops + Engineering (sequencer)",
        "L-4": "Sales", "L-5": "Ops + Engineering (sequencer)", "L-6": "Partner mgmt / Marketing"}


def test_stages_by_lateness(six):
    # Complete, not yet due, overdue, by an hour, by a day.
    assert {tuple(r) for r in reports.stage_by_action_status(six).collect()} == {
        ("1. Received", 0, 0, 0, 0, 1), ("2. Routed", 0, 0, 0, 0, 1), ("3. First touch", 0, 0, 0, 1, 0),
        ("4. Follow-up", 1, 0, 0, 1, 0), ("5. Outcome", 1, 0, 0, 0, 0)}


def test_labels_and_agents(six):
    rows = {r.lead_id: (r.sms_consent, r.expected_cadence, r.agents, r.agent_id, r.likely_investigation_area) for r in six.collect()}
    long, short = "call > text > call", "call > call"
    assert rows == {
        "L-1": ("Yes", long, 0, None, "Ingestion / routing"), "L-2": ("Yes", long, 1, "AG-1", "Channel selection"),
        "L-3": ("Yes", long, 1, "AG-1", "Follow-up scheduling"), "L-4": ("Yes", long, 1, "AG-1", "None"),
        "L-5": ("No", short, 1, "AG-1", "Follow-up scheduling"), "L-6": ("Not captured", short, 1, "AG-1", "Lead quality / contactability")}


def test_order_of_the_ledger_view(six):
    falling = [(r.lead_id, r.hours_overdue) for r in reports.ledger_view(six, "hours_overdue", ascending=False).collect()]
    assert falling == [("L-1", 26), ("L-2", 26), ("L-3", 20), ("L-5", 20), ("L-4", None), ("L-6", None)]
    with pytest.raises(ValueError, match="phone"):
        reports.ledger_view(six, "phone")


def test_attempt_reports(spark):
    leads = [lead(1, zip_code="89108"), lead(2, consent=False), lead(3), lead(4)]
    log = [attempt(1, 1, "cN", "06:00"), attempt(1, 2, "cN", "09:30"),   # 4:00 and 7:30 in Las Vegas
           attempt(2, 1, "sD", "21:30"), attempt(2, 2, "sD", "12:00"),
           attempt(3, 1, "sF", "10:00"), attempt(3, 2, "sD", "10:05"), attempt(3, 3, "cN", "10:10"), attempt(4, 1, "sF", "10:00")]
    detail = attempt_detail(spark.createDataFrame(leads, schemas.LEADS), spark.createDataFrame(log, schemas.ATTEMPTS), keep_context=True).cache()
    assert only(diagnostics.off_hours_attempts(detail)) == (3, 2, 1, 1, 2, 2)
    assert only(diagnostics.compliance_violations(detail)) == (2, 1, 3, 2)
    assert {tuple(r) for r in diagnostics.terminal_retries(detail).collect()} == {("L-3", 1, 2, 1, True, True), ("L-4", 1, 1, 0, True, False)}


def test_quality_flags(spark):
    leads = [lead(1, phone="n/a", consent=None, email=None), lead(2)]
    ledger = build_ledger(spark.createDataFrame(leads, schemas.LEADS), spark.createDataFrame([attempt(1, 1, "cN", "06:00")], schemas.ATTEMPTS),
                          keep=["phone", "email", "consent_sms", "status", "log_hours"])
    assert {tuple(r) for r in reports.quality_flags(ledger).collect()} == {("L-1", *[True] * 5), ("L-2", *[False] * 5)}


def test_daily_trend(six):
    later = F.when(F.col("lead_id").isin("L-4", "L-6"), F.date_add("received_date", 1)).otherwise(F.col("received_date"))
    trend = metrics.daily_kpi_trend(six.withColumn("received_date", later)).orderBy("received_date").collect()
    assert [tuple(r)[1:] for r in trend] == [("partner_a", 4, 0.0, 1.0, 0.5, 0.0, 4), ("partner_a", 2, 0.5, 0.0, 0.5, 0.5, 0)]


def test_pairs_of_one_person(spark):
    rows = [("L-1", "+1555", t("10:00"), "a", "60601", "AG-1", t("10:05")), ("L-3", "+1555", t("12:30"), "b", "60601", None, None),
            ("L-2", "+1555", t("12:30"), "a", "60601", "AG-2", t("13:00")), ("L-4", "+1", t("09:00"), "a", "60601", None, None),
            ("L-5", "+1", t("09:00"), "a", "89108", None, None), ("L-6", "+1777", t("09:00"), "a", "60601", None, None)]
    people = spark.createDataFrame(rows, "lead_id string, phone_e164 string, received_at timestamp_ntz, source string, "
                                         "property_zip string, agent_id string, first_connect_at timestamp_ntz")
    assert {tuple(r) for r in duplicate_pairs(people).collect()} == {
        ("+1555", "L-1", "L-2", 2.5, False, True, False, True), ("+1555", "L-2", "L-3", 0.0, True, None, False, False),
        ("+1", "L-4", "L-5", 0.0, False, None, True, False)}


def test_outcomes_under_other_policies(spark):
    usual = {"sla_minutes": 15, "sms_due_minutes": 20, "call2_due_minutes": 360, "dead_end_due_minutes": 5, "touches_with_sms": 3,
             "touches_without_sms": 2, "quiet_start": 8, "quiet_end": 21, "ops_start": 7, "ops_end": 21, "dedupe_days": 30,
             "log_timezone": "America/Chicago"}
    changes = {"default": {}, "two touches": {"touches_with_sms": 2}, "five minutes": {"sla_minutes": 5, "call2_due_minutes": 30},
               "utc log": {"log_timezone": "UTC"}}
    scenarios = spark.createDataFrame([{"scenario": name} | usual | change for name, change in changes.items()])
    found = whatif.policy_sensitivity(spark.createDataFrame(LEADS, schemas.LEADS), spark.createDataFrame(LOG, schemas.ATTEMPTS), scenarios)
    # Attempts logged at 10 in UTC were made at 5 in Chicago.
    assert {r.scenario: tuple(r)[1:] for r in found.collect()} == {
        "default": (6, 1, 1, 2, 1, 1, 1 / 6, 4 / 6, 3 / 6, 0, 2, 0),
        "two touches": (6, 1, 1, 1, 2, 1, 2 / 6, 3 / 6, 3 / 6, 0, 2, 1),
        "five minutes": (6, 1, 1, 2, 1, 1, 1 / 6, 4 / 6, 2 / 6, 0, 4, 0),
        "utc log": (6, 1, 1, 2, 1, 1, 1 / 6, 4 / 6, 3 / 6, 5, 2, 0)}
