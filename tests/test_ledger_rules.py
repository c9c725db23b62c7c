"""Boundary cases of the ledger rules on small hand-built leads and attempts."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from leadflow import queries, schemas
from leadflow.plans import controls, metrics
from leadflow.plans.ledger import build_ledger
from leadflow.plans.metrics import kpi_summary
from leadflow.streaming import alerts

AS_OF = datetime(2026, 5, 5, 12, 0)


def t(s: str) -> datetime:
    return datetime.fromisoformat(s if " " in s else f"2026-05-04 {s}")


def lead(i, received="10:00", phone=None, consent=True, zip_code="60601", email="x@example.com"):
    phone = phone or f"(312) 555-{1000 + i:04d}"
    return (f"L-{i}", "partner_a", t(received), "Ann", "Lee", phone, email, consent, True,
            zip_code, "buyer", "new")


def attempt(lead_no, n, code, at):
    channel, status = {"cC": ("call", "completed"), "cN": ("call", "no_answer"),
                       "cV": ("call", "voicemail"), "sD": ("sms", "delivered"),
                       "sF": ("sms", "failed_err30006_landline"), "cB": ("call", "busy")}[code]
    return (f"A-{lead_no}-{n}", f"L-{lead_no}", channel, t(at), status, "AG-1")


LEADS = [
    lead(1), lead(2), lead(3), lead(4), lead(5), lead(6), lead(7), lead(8, consent=None),
    lead(9, consent=False), lead(10), lead(11), lead(12), lead(13),
    lead(14, received="09:55", zip_code="89108"), lead(15, received="09:55", zip_code="89108"),
    lead(16, zip_code="30318"), lead(17, zip_code="30318"),
    lead(18, phone="(312) 555-0142"), lead(19, received="11:00", phone="+13125550142"),
    lead(20, phone="(312) 555-0143"), lead(21, phone="312.555.0143"),
    lead(22, received="2026-05-05 11:45"), lead(23, received="2026-05-05 11:35"),
    lead(24, received="2026-05-05 10:45"), lead(25, received="11:45"),
    lead(26, phone="312-155-0142"), lead(27, email=None), lead(28, email=""),
    lead(29, phone="n/a"), lead(30, phone="n/a"),
]
ATTEMPTS = [
    attempt(2, 1, "sF", "10:05"), attempt(2, 2, "sF", "10:12"), attempt(2, 3, "sF", "10:19"),
    attempt(3, 1, "cN", "10:15:29"), attempt(4, 1, "cN", "10:15:30"),
    attempt(5, 1, "cN", "10:05"), attempt(5, 2, "sD", "10:20"),
    attempt(6, 1, "cN", "10:05"), attempt(6, 2, "sF", "10:20"),
    attempt(7, 1, "cN", "10:05"), attempt(7, 2, "sD", "10:20"), attempt(7, 3, "cV", "15:10"),
    attempt(8, 1, "cN", "10:05"), attempt(8, 2, "sD", "10:20"),
    attempt(9, 1, "sF", "10:05"),
    attempt(10, 1, "cC", "10:05"), attempt(10, 2, "cN", "11:00"),
    attempt(11, 2, "sD", "10:05"), attempt(11, 1, "cC", "10:05"),
    attempt(12, 1, "cB", "10:05"), attempt(13, 1, "cC", "09:50"),
    attempt(14, 1, "cN", "09:59"), attempt(15, 1, "cN", "10:00"),
    attempt(16, 1, "cN", "19:59"), attempt(17, 1, "cN", "20:00"),
    attempt(11, 2, "sD", "10:05"),  # an exact re-exported copy
]


@pytest.fixture(scope="module")
def ledger(spark):
    leads = spark.createDataFrame(LEADS + LEADS[:3], schemas.LEADS)  # copies of three leads
    attempts = spark.createDataFrame(ATTEMPTS, schemas.ATTEMPTS)
    rows = build_ledger(leads, attempts, as_of=AS_OF).collect()
    return {r["lead_id"]: r for r in rows}


def test_one_row_per_lead(ledger):
    assert len(ledger) == len(LEADS)


def test_untouched(ledger):
    r = ledger["L-1"]
    assert (r.primary_outcome, r.sla_status, r.what_happened) == ("1. Untouched", "No touch", "no attempt logged")
    assert r.next_action_due_at == t("10:15") and r.next_action_status == "Overdue 24h+"
    assert r.hours_overdue == 26 and r.critical_exception == "No outreach"


def test_dead_end(ledger):
    r = ledger["L-2"]
    assert (r.primary_outcome, r.current_stage, r.sla_status) == ("2. Dead-end", "2. Routed", "No touch")
    assert r.next_action_due_at == t("10:24")
    assert r.critical_exception == "Unrecoverable contact path"


def test_sla_rounds_minutes(ledger):
    met, late = ledger["L-3"], ledger["L-4"]
    assert (met.minutes_to_first_touch, met.sla_status) == (15, "Met")
    assert met.next_expected_action == "Send the follow-up text"
    assert met.next_action_due_at == t("10:35:29")
    assert (late.minutes_to_first_touch, late.sla_status, late.first_touch_bucket) == (16, "Late", "3. 15-60 min")


def test_abandoned_after_text(ledger):
    r = ledger["L-5"]
    assert (r.primary_outcome, r.current_stage, r.first_touch_bucket) == ("3. Abandoned", "4. Follow-up", "1. Under 5 min")
    assert r.next_expected_action == "Place the follow-up call"
    assert r.next_action_due_at == t("16:00")
    assert (r.next_action_status, r.hours_overdue) == ("Overdue 1h+", 20)


def test_failed_text_cancels_text_owed(ledger):
    r = ledger["L-6"]
    assert (r.primary_outcome, r.current_stage) == ("3. Abandoned", "3. First touch")
    assert r.next_expected_action == "Place the follow-up call" and r.next_action_due_at == t("16:00")


def test_exhausted(ledger):
    r = ledger["L-7"]
    assert r.primary_outcome == "4. Exhausted" and r.handling_success
    assert r.next_action_status == "Complete" and r.lifecycle_status_should_be == "nurture"


def test_success_and_exception_at_once(ledger):
    r = ledger["L-8"]
    assert r.primary_outcome == "4. Exhausted" and r.handling_success
    assert r.critical_exception == "Consent violation"
    assert r.next_expected_action == "Stop texting: review consent capture"
    assert r.next_action_status == "Complete"


def test_consent_outranks_dead_end_for_exception_only(ledger):
    r = ledger["L-9"]
    assert r.primary_outcome == "2. Dead-end" and r.critical_exception == "Consent violation"
    assert r.next_expected_action == "Call instead: the SMS path is unusable"
    assert r.next_action_due_at == t("10:10")


def test_contact_after_connect(ledger):
    r = ledger["L-10"]
    assert r.primary_outcome == "5. Connected" and r.flag_contact_after_connect
    assert r.next_expected_action == "Close out: already connected"
    assert r.next_action_status == "Complete"


def test_tied_times_order_by_attempt_id(ledger):
    r = ledger["L-11"]
    assert not r.flag_contact_after_connect
    assert r.what_happened == "call:connected > text:delivered" and r.attempts == 2


def test_unknown_status_is_a_touch(ledger):
    r = ledger["L-12"]
    assert r.reachable_attempts == 1 and r.what_happened == "call:failed (landline)"


def test_attempt_before_receipt(ledger):
    r = ledger["L-13"]
    assert (r.minutes_to_first_touch, r.sla_status, r.first_touch_bucket) == (-10, "Met", "1. Under 5 min")


def test_local_quiet_hours(ledger):
    assert ledger["L-14"].flag_quiet_hours_risk and not ledger["L-15"].flag_quiet_hours_risk
    assert not ledger["L-16"].flag_quiet_hours_risk and ledger["L-17"].flag_quiet_hours_risk


def test_repeat_lead(ledger):
    first, second = ledger["L-18"], ledger["L-19"]
    assert first.flag_duplicate_journey and second.flag_duplicate_journey
    assert not first.flag_repeat_lead and second.flag_repeat_lead
    assert second.lifecycle_status_should_be == "merged"
    assert first.critical_exception == second.critical_exception == "No outreach"


def test_tied_first_receipts_are_not_repeats(ledger):
    a, b = ledger["L-20"], ledger["L-21"]
    assert a.flag_duplicate_journey and b.flag_duplicate_journey
    assert not a.flag_repeat_lead and not b.flag_repeat_lead


def test_overdue_boundaries(ledger):
    assert (ledger["L-22"].next_action_status, ledger["L-22"].hours_overdue) == ("Not yet due", None)
    assert (ledger["L-23"].next_action_status, ledger["L-23"].hours_overdue) == ("Overdue", 0)
    assert (ledger["L-24"].next_action_status, ledger["L-24"].hours_overdue) == ("Overdue", 1)
    assert (ledger["L-25"].next_action_status, ledger["L-25"].hours_overdue) == ("Overdue 1h+", 24)


def test_unusable_contact(ledger):
    assert ledger["L-26"].flag_unusable_contact and ledger["L-27"].flag_unusable_contact
    assert not ledger["L-28"].flag_unusable_contact


def test_junk_phones_form_one_person(ledger):
    a, b = ledger["L-29"], ledger["L-30"]
    assert a.flag_duplicate_journey and b.flag_duplicate_journey
    assert a.flag_unusable_contact and b.flag_unusable_contact


def test_laws(ledger):
    for r in ledger.values():
        assert r.attempts == r.calls + r.texts == r.reachable_attempts + r.failed_attempts
        assert r.is_critical_exception == (r.critical_exception != "None")
        assert (r.next_action_due_at is not None) == (r.outcome_group == "Process failure")
        assert not (r.cadence_eligible and r.primary_outcome == "5. Connected")


def test_empty_log_has_no_clock(spark):
    leads = spark.createDataFrame([lead(1)], schemas.LEADS)
    attempts = spark.createDataFrame([], schemas.ATTEMPTS)
    led = build_ledger(leads, attempts)
    r = led.collect()[0]
    assert r.as_of is None and r.lead_age_hours is None and r.next_action_status == "Not yet due"
    assert kpi_summary(led).collect()[0].cadence_completion is None


def test_empty_ledger_metrics_are_null(spark):
    led = build_ledger(spark.createDataFrame([], schemas.LEADS), spark.createDataFrame([], schemas.ATTEMPTS))
    k = kpi_summary(led).collect()[0]
    assert k.leads == 0 and k.handling_success_rate is None and k.critical_exceptions is None


def test_filtering_keeps_clock_and_flags(spark, ledger):
    from leadflow.plans.metrics import filter_ledger
    leads = spark.createDataFrame(LEADS, schemas.LEADS)
    attempts = spark.createDataFrame(ATTEMPTS, schemas.ATTEMPTS)
    full = build_ledger(leads, attempts)
    one = filter_ledger(full, lead_ids=["L-19"]).collect()[0]
    assert one.flag_repeat_lead and one.as_of == t("20:00")


def test_missed_deadlines_of_hand_made_leads(spark):
    leads = spark.createDataFrame([lead(1), lead(2), lead(3), lead(4), lead(5, consent=False)], schemas.LEADS)
    attempts = spark.createDataFrame([
        attempt(2, 1, "cN", "10:30"), attempt(3, 1, "cC", "10:05"),
        attempt(4, 1, "sF", "10:05"), attempt(4, 2, "cC", "10:10"), attempt(5, 1, "cV", "10:05")], schemas.ATTEMPTS)
    found = alerts.deadline_alerts(leads, attempts, F.lit(AS_OF).cast("timestamp_ntz")).collect()
    assert sorted(map(tuple, found)) == [
        ("L-1", 0, t("10:15"), "Route and place the first call", None, 1545),
        ("L-2", 0, t("10:15"), "Route and place the first call", t("10:30"), 15),
        ("L-2", 1, t("10:50"), "Send the follow-up text", None, 1510),
        ("L-5", 1, t("16:00"), "Place the follow-up call", None, 1200)]


def test_connect_curve_equals_plain_estimate(spark):
    rng = random.Random(6)
    rows = [(rng.choice("ab"), rng.randint(-30, 90), rng.random() < 0.5) for _ in range(200)] + [("c", 5, False)]
    frame = spark.createDataFrame(
        [(s, AS_OF - timedelta(minutes=m + 10), AS_OF - timedelta(minutes=10) if hit else None, AS_OF) for s, m, hit in rows],
        "source string, received_at timestamp_ntz, first_connect_at timestamp_ntz, as_of timestamp_ntz")
    expected = {}
    for source in ("a", "b", "c", None):
        times = [(max(m if hit else m + 10, 0), hit) for s, m, hit in rows if source in (s, None) and m + 10 >= 0]
        share = 1.0
        for at in sorted({m for m, hit in times if hit}):
            risk, hits = sum(m >= at for m, _ in times), sum(m == at and hit for m, hit in times)
            share *= 1 - hits / risk
            expected[source, at] = (risk, hits, round(1 - share, 9))
    found = metrics.connect_curve(frame).collect()
    assert {(r.source, r.minutes): (r.at_risk, r.connected, round(r.connected_share, 9)) for r in found} == expected


def test_connect_curve_takes_one_pass_over_its_minutes(spark):
    ledger = spark.createDataFrame([], "source string, received_at timestamp_ntz, first_connect_at timestamp_ntz, as_of timestamp_ntz")
    plan = metrics.connect_curve(ledger)._jdf.queryExecution().analyzed().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_changes_are_stamped_on_the_log_clock():
    assert controls.log_time(now=datetime(2026, 7, 1, 3, tzinfo=timezone.utc)) == datetime(2026, 6, 30, 22)


def test_lookup_without_leads(spark, tmp_path):
    spark.createDataFrame([], schemas.LEADS).write.parquet(f"{tmp_path}/leads.parquet")
    spark.createDataFrame([], schemas.ATTEMPTS).write.parquet(f"{tmp_path}/outreach_attempts.parquet")
    assert queries.lead_lookup(spark, str(tmp_path)).count() == 0
