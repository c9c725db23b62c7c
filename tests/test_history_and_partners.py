"""The ledger through time, partners compared, files loaded and leads still waiting."""

from collections import defaultdict
from datetime import datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from leadflow import queries as q
from leadflow.operators.detail import attempt_detail
from leadflow.operators.sequence import ROWS_PER_TASK, gathered
from leadflow.plans import history, ingest, partners
from leadflow.plans.ledger import build_ledger
from leadflow.sources.tables import read_table
from leadflow.streaming import waiting


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def leads(spark, folder):
    return read_table(spark, folder, "leads").cache()


@pytest.fixture(scope="module")
def attempts(spark, folder):
    return read_table(spark, folder, "outreach_attempts").cache()


def test_states_follow_each_other_and_end_in_the_ledger(leads, attempts):
    states = defaultdict(list)
    for r in history.lead_state_history(leads, attempts).collect():
        states[r.lead_id].append(r)
    ledger = build_ledger(leads, attempts).collect()
    assert len(ledger) == len(states)
    for now in ledger:
        rows = sorted(states[now.lead_id], key=lambda r: r.state_number)
        assert [r.state_number for r in rows] == list(range(1, len(rows) + 1))
        assert rows[0].valid_from == now.received_at and rows[-1].valid_to is None
        assert all(a.valid_to == b.valid_from > a.valid_from for a, b in zip(rows, rows[1:]))
        assert all(r.current_stage != "5. Connected" for r in rows[:-1])
        assert rows[-1][2:5] == (now.current_stage, now.primary_outcome, now.next_action_due_at)


def test_leads_with_many_attempts_have_the_same_states(leads, attempts):
    usual = history.lead_state_history(leads, attempts)
    spread = history.lead_state_history(leads, attempts, many_attempts=2)
    assert sorted(map(str, spread.collect())) == sorted(map(str, usual.collect())) != []


def test_leads_with_many_attempts_have_the_same_detail(leads, attempts):
    usual, spread = attempt_detail(leads, attempts), attempt_detail(leads, attempts, many_attempts=2)
    assert sorted(map(str, spread.collect())) == sorted(map(str, usual.collect())) != []


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_histories_deal_rows_out_only_a_few_times(leads, attempts):
    assert exchanges(history.lead_state_history(leads, attempts)) <= 8
    assert exchanges(history.backlog_history(leads, attempts)) <= 12


def test_backlog_sorts_leads_and_attempts_together_once(leads, attempts):
    plan = history.backlog_history(leads, attempts)._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum("Exchange hashpartitioning(lead_id" in line for line in plan) == 1
    assert sum("Sort [lead_id" in line for line in plan) == 1


def test_large_tables_are_dealt_out_in_more_parts(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(100)
    assert gathered(rows, "id", 40 * ROWS_PER_TASK).rdd.getNumPartitions() == 40 > usual
    assert gathered(rows, "id", 100).rdd.getNumPartitions() <= usual


def test_detail_deals_rows_out_only_a_few_times(leads, attempts):
    assert exchanges(attempt_detail(leads, attempts)) <= 4


def test_loading_deals_rows_out_once(leads):
    for part in ingest.split_leads(leads):
        assert exchanges(part) == 1


@pytest.mark.parametrize("back", [0, 30])
def test_backlog_is_the_ledger_of_that_midnight(leads, attempts, back):
    got = history.backlog_history(leads, attempts).collect()
    as_of = sorted({r.as_of for r in got})[-1 - back]
    assert as_of.time() == time(0)
    then = build_ledger(leads.where(F.col("received_at") < F.lit(as_of)), attempts.where(F.col("attempted_at") < F.lit(as_of)), as_of=as_of)
    expected = defaultdict(lambda: [0] * 9)
    for r in then.collect():
        row = expected[r.source]
        row[0] += 1
        row[int(r.primary_outcome[0])] += 1
        row[6] += r.next_action_status == "Not yet due"
        row[7] += r.next_action_status.startswith("Overdue")
        row[8] += r.next_action_status == "Overdue 24h+"
    assert {r.source: list(r[2:11]) for r in got if r.as_of == as_of} == dict(expected)


def test_partner_overlap(spark):
    def lead(i, source, phone, hour):
        return (f"L-{i}", source, datetime(2026, 5, 4, hour), "Ann", "Lee", phone, None, True, True, "60601", "buyer", "new")
    schema = "lead_id string, source string, received_at timestamp_ntz, first_name string, last_name string, phone string, " \
             "email string, consent_sms boolean, consent_call boolean, property_zip string, lead_type string, status string"
    rows = [lead(1, "b", "312-555-0101", 9), lead(2, "a", "(312) 555-0101", 10), lead(3, "c", "3125550101", 9), lead(4, "a", "3125550101", 11),
            lead(5, "a", "n/a", 9), lead(6, "b", "n/a", 9), lead(7, "b", "3125550102", 9), lead(7, "b", "3125550102", 9)]
    calls = [("A-1", "L-1", "call", datetime(2026, 5, 4, 12), "completed", "AG-1"), ("A-2", "L-4", "call", datetime(2026, 5, 4, 12), "no_answer", "AG-1")]
    out = partners.partner_overlap(spark.createDataFrame(rows, schema), spark.createDataFrame(
        calls, "attempt_id string, lead_id string, channel string, attempted_at timestamp_ntz, status string, agent_id string"))
    assert sorted(map(tuple, out.collect())) == [
        ("a", "b", 1, 0, 1, 0, 1, 0, 1.0, 0.5), ("a", "c", 1, 0, 1, 0, 0, 0, 1.0, 1.0), ("b", "c", 1, 0, 0, 1, 0, 0, 0.5, 1.0)]


def test_every_partner_line_is_accounted_for(spark, folder):
    rows = q.intake_reconciliation(spark, folder).collect()
    assert all(r.announced + r.unannounced == r.landed + r.missing for r in rows)
    assert all(r.landed == r.quarantined + r.retries + r.loaded and min(r[2:]) >= 0 for r in rows)
    lines = read_table(spark, folder, "lead_deliveries")
    assert sum(r.landed for r in rows) == lines.select("batch_id", "line_no").distinct().count()
    assert sum(r.loaded for r in rows) == q.ingest_lead_deliveries(spark, folder).count()


def test_corrected_lines_are_loaded_once_and_cleared(spark, folder):
    lines = read_table(spark, folder, "lead_deliveries")
    held, (loaded, _) = ingest.quarantine_with_raw(lines), ingest.ingest_lead_deliveries(lines)
    fixes = ingest.latest_corrections(read_table(spark, folder, "lead_corrections"))
    after, added, remaining = ingest.replay_quarantine(held, fixes, loaded)
    assert added.count() > 0 and after.count() == after.select("lead_id").distinct().count() == loaded.count() + added.count()
    assert after.select("source", "partner_lead_id").distinct().count() == after.count()
    assert remaining.count() <= held.count() - added.count()
    assert ingest.replay_quarantine(held, fixes, after)[1].count() == 0


def test_latest_correction_of_each_field(spark):
    at = datetime(2026, 5, 4)
    rows = [("B", 1, at, "60601", "Buyer"), ("B", 1, at + timedelta(1), None, "buyer"), ("B", 2, at, None, None)]
    out = ingest.latest_corrections(spark.createDataFrame(rows, "batch_id string, line_no long, corrected_at timestamp_ntz, property_zip string, lead_type string"))
    assert {r.line_no: (r.property_zip, r.lead_type) for r in out.collect()} == {1: ("60601", "buyer"), 2: (None, None)}


def test_detail_split_by_date_replaces_itself(spark, folder):
    def rows(df):
        return sorted(map(tuple, df.collect()), key=lambda r: r[0])
    whole = rows(q.attempt_detail(spark, folder))
    for _ in range(2):
        split = q.attempt_detail_partitioned(spark, folder)
        assert rows(split.drop("received_date")) == whole


def test_selection_keeps_whole_histories(spark, folder):
    ids = [r.lead_id for r in q.lead_ledger(spark, folder).select("lead_id").limit(5).collect()]
    got = q.dashboard_selection(spark, folder, action_statuses=None, lead_ids=ids).collect()
    assert {r.lead_id for r in got} == set(ids)
    known = q.attempt_detail(spark, folder).where(F.col("lead_id").isin(ids)).count()
    assert sum(r.attempt_id is not None for r in got) == known


def test_waiting_leads_whatever_the_order(spark, folder, tmp_path):
    events = read_table(spark, folder, "lead_events")
    root = str(tmp_path)
    for i, part in enumerate(events.randomSplit([1.0] * 3, seed=5)):
        waiting.batch_summary(part).write.parquet(f"{root}/{waiting.WAITING}/batch={i}")
    got = {(r.source, r.hour_start): tuple(r[2:]) for r in waiting.waiting_leads(spark, root).collect()}

    rows = events.collect()
    latest, first = {}, {}
    for r in rows:
        if r.kind == "lead" and r.lead and r.lead.lead_id:
            latest[r.lead.lead_id] = max(latest.get(r.lead.lead_id, (r.event_time, "")), (r.event_time, r.event_id, r.lead), key=lambda x: x[:2])
        if r.kind == "attempt" and r.attempt and r.attempt.attempted_at:
            first[r.attempt.lead_id] = min(first.get(r.attempt.lead_id, r.attempt.attempted_at), r.attempt.attempted_at)
    millis = events.agg(F.unix_micros(F.max("event_time"))).first()[0]
    clock = datetime.fromtimestamp(millis // 1_000_000, ZoneInfo("America/Chicago")).replace(tzinfo=None, microsecond=millis % 1_000_000)
    hours = defaultdict(list)
    for _, _, lead in latest.values():
        if lead.received_at:
            end = first.get(lead.lead_id)
            wait = int((Decimal(((end or clock) - lead.received_at) // timedelta(microseconds=1)) / 60_000_000).quantize(Decimal(1), ROUND_HALF_UP))
            hours[lead.source, lead.received_at.replace(minute=0, second=0, microsecond=0)].append((wait, end is None, lead.received_at))
    assert got == {k: (len(v), sum(w for _, w, _ in v), sum(m > 15 for m, _, _ in v), max(m for m, _, _ in v),
                       min((at for _, w, at in v if w), default=None)) for k, v in hours.items()}
