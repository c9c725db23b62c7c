"""Reports recomputed in plain Python from the ledger's rows."""

from collections import Counter

import pytest

from leadflow import queries as q
from leadflow.functions import classify as C
from leadflow.plans import metrics, reports


@pytest.fixture(scope="module")
def ledger(spark, data_root):
    return q.lead_ledger(spark, f"{data_root}/sf0.001").cache()


@pytest.fixture(scope="module")
def rows(ledger):
    return ledger.collect()


def share(rows, test):
    return pytest.approx(sum(map(bool, map(test, rows))) / len(rows))


def test_headline_metrics(ledger, rows):
    got = metrics.kpi_summary(ledger).first()
    assert got.leads == len(rows)
    assert got.handling_success_rate == share(rows, lambda r: r.handling_success)
    assert got.process_failure_rate == share(rows, lambda r: r.outcome_group == C.GROUP_FAILURE)
    assert got.sla_attainment == share(rows, lambda r: r.sla_status == "Met")
    assert got.connect_rate == share(rows, lambda r: r.first_connect_at is not None)
    assert got.cadence_completion == share([r for r in rows if r.cadence_eligible], lambda r: r.cadence_complete)
    assert got.critical_exceptions == sum(r.is_critical_exception for r in rows)


def test_counts_by_label(ledger, rows):
    outcomes = Counter(r.primary_outcome for r in rows)
    assert {r.primary_outcome: r.leads for r in reports.outcome_distribution(ledger).collect()} == {o: outcomes[o] for o in C.OUTCOMES}
    exceptions = Counter(r.critical_exception for r in rows)
    assert {r.critical_exception: r.leads for r in reports.exception_breakdown(ledger).collect()} == {e: exceptions[e] for e in C.EXCEPTIONS}
    flags = {r.flag: r.leads for r in reports.risk_flag_counts(ledger).collect()}
    assert flags == {f: sum(bool(r[f]) for r in rows) for f in reports.RISK_FLAGS}


def test_queue_holds_overdue_leads_by_deadline(ledger, rows):
    late = sorted((r.next_action_due_at, r.lead_id) for r in rows if r.next_action_status.startswith("Overdue"))
    got = sorted(reports.exception_queue(ledger).collect(), key=lambda r: r.queue_rank)
    assert [(r.next_action_due_at, r.lead_id) for r in got] == late
    assert [r.queue_rank for r in got] == list(range(1, len(late) + 1))


def test_scorecard_adds_up(ledger, rows):
    sources = Counter(r.source for r in rows)
    got = {r.source: r.leads for r in metrics.partner_scorecard(ledger).collect()}
    assert all(got[s] == n for s, n in sources.items())
    assert sum(n for s, n in got.items() if s not in sources) == len(rows)
