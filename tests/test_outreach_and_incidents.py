"""The dispatch list and the search for incidents, on hand-made leads."""

import random
from datetime import date, datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from leadflow import queries, schemas
from leadflow.operators.ordering import rank_rows
from leadflow.plans import incidents, outreach
from leadflow.plans.ledger import build_ledger
from tests.test_ledger_rules import attempt, lead, t


def test_outreach_plan(spark):
    shared = "(312) 555-0199"
    leads = [
        lead(1),                                       # never attempted: fallback queue, overdue
        lead(2),                                       # one call: the text is owed, by the same agent
        lead(3, consent=False),                        # one call, no texting: call again
        lead(4, phone="n/a"),                          # no such phone
        lead(5, phone=shared), lead(6, phone=shared, received="11:30"),  # one person: only the first is contacted
        lead(7, phone="(312) 555-0198"), lead(8, phone="(312) 555-0198"),  # the person is connected on lead 8
        lead(9)[:8] + (False,) + lead(9)[9:],          # may not be called
        lead(10, zip_code="89108"),                    # 7:00 in Las Vegas at 9:00 in Chicago
        lead(11, phone="(312) 555-0197", received="11:50"), lead(12, phone="(312) 555-0197", received="08:00"),
    ]
    log = [attempt(2, 1, "cN", "10:05"), attempt(3, 1, "cN", "10:05"), attempt(8, 1, "cC", "10:05"),
           *(attempt(12, n, "cN", f"08:0{n}") for n in (1, 2)), attempt(12, 3, "sD", "08:20")]
    at = datetime(2026, 5, 5, 9)
    ledger = build_ledger(spark.createDataFrame(leads, schemas.LEADS), spark.createDataFrame(log, schemas.ATTEMPTS), as_of=at, keep=outreach.NEEDS)
    plan = outreach.outreach_plan(ledger).collect()
    found = {int(r.lead_id[2:]): (r.channel, r.planned_at, r.agent_id, r.position, r.skip_reason) for r in plan}
    later = datetime(2026, 5, 5, 10)
    assert found == {
        1: ("call", at, None, 1, None), 2: ("sms", at, "AG-1", 1, None), 3: ("call", at, "AG-1", 3, None),
        4: ("call", at, None, None, "invalid_phone"), 5: ("call", at, None, 2, None), 6: ("call", at, None, None, "duplicate_person"),
        7: ("call", at, "AG-1", None, "person_connected"), 9: ("call", at, None, None, "no_call_consent"),
        10: ("call", later, None, 3, None), 11: ("call", at, "AG-1", 2, None)}
    keys = [(r.planned_at, r.lead_id) for r in plan]
    assert keys[-1] == (later, "L-10") and t("10:15") < later


def slow_search(rows):
    """Every stretch of every partner, scored one by one."""
    best = {}
    for source in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == source]
        days = sorted({r[1] for r in own})
        for i, first in enumerate(days):
            for last in days[i:]:
                inside, outside = [], []
                for _, day, failed in own:
                    (inside if first <= day <= last else outside).append(failed)
                if outside and (gap := sum(inside) / len(inside) - sum(outside) / len(outside)) > 0:
                    score = len(inside) * len(outside) / len(own) * gap * gap
                    if source not in best or score > best[source][0] * (1 + 1e-9):
                        best[source] = (score, first, last, len(inside), sum(inside))
    return best


def test_outreach_plan_builds_the_ledger_once(spark, data_root, monkeypatch):
    planned = []
    monkeypatch.setattr(outreach, "rank_rows", lambda df, *args: planned.append(df) or rank_rows(df, *args))
    queries.outreach_plan(spark, f"{data_root}/sf0.001")
    # Whatever is planned comes from the stored ledger; no table is read again for it.
    assert len(planned) == 1 and planned[0].inputFiles() == []


def test_incident_windows_equal_a_search_of_all_stretches(spark):
    rng, rows = random.Random(4), []
    for source, bad in (("a", range(8, 12)), ("b", range(0)), ("c", range(3, 4)), ("all failed", range(40))):
        for _ in range(150):
            day = rng.randrange(25)
            rows.append((source, date(2026, 5, 1) + timedelta(days=day), source == "all failed" or rng.random() < (0.8 if day in bad else 0.3)))
    rows += [("one day", date(2026, 5, 1), True), *[("tie", date(2026, 5, d), d in (2, 4)) for d in range(1, 6)]]
    ledger = spark.createDataFrame(pd.DataFrame(rows, columns=["source", "received_date", "failed"])).select(
        "source", "received_date", F.when(F.col("failed"), "Process failure").otherwise("Connected").alias("outcome_group"),
        F.lit("Overdue").alias("next_action_status"))
    waiting = ledger.limit(5).withColumn("next_action_status", F.lit("Not yet due"))
    found = {r.source: (round(r.score, 9), r.first_day, r.last_day, r.leads, r.failures)
             for r in incidents.incident_windows(ledger.unionByName(waiting)).collect()}
    assert found == {k: (round(v[0], 9), *v[1:]) for k, v in slow_search(rows).items()}
    assert set(found) == {"a", "b", "c", "tie"}
