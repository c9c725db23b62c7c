"""Ledgers published at midnight, from events made up for the tests, against ledgers built one by one."""

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.plans import snapshots
from leadflow.plans.ledger import build_ledger
from tests.test_ledger_rules import attempt, lead

# America/Chicago is five hours behind UTC in May.
OFFSET = timedelta(hours=5)


def event(i, wall, late, lead_row=None, attempt_row=None):
    happened = (wall + OFFSET).replace(tzinfo=timezone.utc)
    kind = "lead" if lead_row else "attempt" if attempt_row else "heartbeat"
    return f"E-{i}", kind, happened, happened + late, lead_row, attempt_row


def made_up_events(n_leads, days, seed):
    rng, out = random.Random(seed), []
    start = datetime(2026, 5, 4, 9)

    def late():
        return timedelta(hours=rng.choice([0, 0, 0, 20, 50]))
    for i in range(n_leads):
        received = start + timedelta(minutes=rng.randrange(days * 1440))
        row = list(lead(i, received=received.isoformat(" "), consent=rng.choice([True, False, None])))
        row[1] = f"partner_{i % 3}"
        out.append(event(f"{i}", received, late(), tuple(row)))
        if i % 4 == 0:  # the lead changes partner and consent later
            row[1], row[7] = "partner_9", True
            out.append(event(f"{i}b", received + timedelta(hours=30), late(), tuple(row)))
        at = received
        for k in range(rng.randrange(5)):
            at += timedelta(minutes=rng.choice([0, 7, 300, 1500]))
            out.append(event(f"{i}-{k}", at, late(), None, attempt(i, k, rng.choice(["cC", "cN", "cN", "sD", "sF"]), at.isoformat(" "))))
    out.append(event("end", start + timedelta(days=days), timedelta(0)))
    out.append(event("midnight", datetime(2026, 5, 6), timedelta(0)))
    broken = lead(900)[:2] + (None,) + lead(900)[3:]
    out.append(event("broken", start, timedelta(0), broken))
    copies = [(*e[:3], e[3] + timedelta(days=1), *e[4:]) for e in out[::3]]
    return rng.sample(out + copies, len(out + copies))


def ledger_by_hand(spark, events, midnight, in_time):
    """Lead rows of the ledger over the events known at ``midnight``."""
    def wall(t):
        return t.replace(tzinfo=None) - OFFSET
    arrived = {}
    for e in events:
        arrived[e[0]] = min(e[3], arrived.get(e[0], e[3]))
    known = {e[0]: e for e in events if wall(e[2]) < midnight and (not in_time or wall(arrived[e[0]]) < midnight)}.values()
    leads = {}
    for e in sorted((e for e in known if e[4] and e[4][2]), key=lambda e: (e[2], e[0])):
        leads[e[4][0]] = e[4]
    attempts = [e[5] for e in known if e[5]]
    return build_ledger(spark.createDataFrame(list(leads.values()), schemas.LEADS),
                        spark.createDataFrame(attempts, schemas.ATTEMPTS), as_of=midnight)


def test_restatements_equal_ledgers_built_one_by_one(spark, tmp_path):
    events = made_up_events(60, 3, seed=5)
    frame = spark.createDataFrame(events, schemas.LEAD_EVENTS)
    found = {(r.published_at, r.source): tuple(r)[2:] for r in snapshots.ledger_restatements(frame, str(tmp_path)).collect()}
    expected = {}
    for day in (5, 6, 7):
        midnight = datetime(2026, 5, day)
        was, should = ({r.lead_id: r for r in ledger_by_hand(spark, events, midnight, x).collect()} for x in (True, False))
        sums = {}
        for lead_id, r in should.items():
            old, c = was.get(lead_id), sums.setdefault(r.source, Counter())
            c["leads"] += 1
            c["late"] += old is None
            c["changed"] += old is not None and old.primary_outcome != r.primary_outcome
            for name, x in (("was", old), ("should", r)):
                c[f"failed_{name}"] += x is not None and x.outcome_group == "Process failure"
                c[f"overdue_{name}"] += x is not None and x.next_action_status.startswith("Overdue")
        for source, c in sums.items():
            expected[midnight, source] = tuple(c[k] for k in (
                "leads", "late", "changed", "failed_was", "failed_should", "overdue_was", "overdue_should"))
    last = max(e[2] for e in events).replace(tzinfo=None) - OFFSET
    assert {k[0] for k in found} == {datetime(2026, 5, d) for d in range(5, last.day + 1)}
    assert {k: v for k, v in found.items() if k[0] <= datetime(2026, 5, 7)} == expected
    assert sum(v[1] for v in found.values()) and sum(v[2] for v in found.values())


def test_published_ledgers_never_change(spark, tmp_path):
    events, root = made_up_events(20, 2, seed=8), str(tmp_path)
    cut = datetime(2026, 5, 5, 12, tzinfo=timezone.utc)
    early = [e for e in events if e[3] < cut]
    snapshots.publish_midnights(spark.createDataFrame(early, schemas.LEAD_EVENTS), root)
    before = snapshots.published_ledger(spark, root, date(2026, 5, 5)).orderBy("lead_id").collect()
    assert before == ledger_by_hand(spark, early, datetime(2026, 5, 5), True).orderBy("lead_id").collect()
    # An event turns up late, but claims to have arrived in time.
    stray = event("stray", datetime(2026, 5, 4, 10), timedelta(0), lead(77))
    frame = spark.createDataFrame([*events, stray], schemas.LEAD_EVENTS)
    for _ in range(2):  # a repeated run adds nothing
        snapshots.publish_midnights(frame, root)
    assert snapshots.published_ledger(spark, root, date(2026, 5, 5)).orderBy("lead_id").collect() == before
    assert snapshots.published_ledger(spark, root, date(2026, 5, 6)).where(F.col("lead_id") == "L-77").count() == 1
    with pytest.raises(ValueError, match="2026-05-04"):
        snapshots.published_ledger(spark, root, date(2026, 5, 4))


def test_no_events(spark, tmp_path):
    assert snapshots.ledger_restatements(spark.createDataFrame([], schemas.LEAD_EVENTS), str(tmp_path)).count() == 0
