"""Exact medians, and the attempt reports and lead lookup built from narrow inputs, on hand-made rows."""

import random
import statistics

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadflow import queries, schemas
from leadflow.operators.detail import attempt_detail, enriched_attempts
from leadflow.operators.medians import exact_medians
from leadflow.plans import controls, diagnostics, reports
from leadflow.plans.ledger import build_ledger, ledger_of_lead
from tests.test_ledger_rules import attempt, lead


def test_exact_medians(spark):
    rng = random.Random(2)
    values = {"even": [rng.randrange(-10**10, 10**11) for _ in range(300)], "odd": [rng.randrange(5_000_000) for _ in range(101)],
              "equal": [7] * 40 + [9] * 3, "split": [-1, 0], "one": [-5], "none": []}
    rows = [tuple(v[i] if i < len(v) else None for v in values.values()) for i in range(300)]
    frame = spark.createDataFrame(rows, ", ".join(f"{n} long" for n in values))
    found = exact_medians(frame, {n: F.col(n) for n in values}).first().asDict()
    for name, v in values.items():
        assert (found[f"{name}_count"], found[f"{name}_median"]) == (len(v), statistics.median(v) if v else None)


LEADS = [lead(1), lead(2), lead(3), lead(4), lead(5, phone="312.555.1001", received="09:00")]
LOG = [
    attempt(1, 1, "cN", "10:10"), attempt(1, 2, "sD", "10:25"), attempt(1, 3, "cC", "11:00"),   # 15 minutes; 60 minutes
    attempt(2, 1, "sD", "10:05"), attempt(2, 2, "cN", "10:35"), attempt(2, 3, "cN", "12:00"),   # -30; 120
    attempt(3, 1, "cN", "10:00"), attempt(3, 2, "sF", "10:01:30"), attempt(99, 1, "cC", "10:00"),  # 1.5; lead 99 is unknown
    attempt(1, 1, "cN", "10:10"),  # a copy
]
LOG = [(*a[:5], "AG-2") if a[0] in ("A-1-3", "A-2-1") else a for a in LOG]


def test_timing_and_workload(spark):
    known = enriched_attempts(spark.createDataFrame(LEADS, schemas.LEADS), spark.createDataFrame(LOG, schemas.ATTEMPTS))
    assert tuple(diagnostics.cadence_timing(known).first()) == (3, 1.5, 2, 90.0)
    # Agent 1 worked leads 1, 2 and 3, and was first on 1 and 3; agent 2 was first on lead 2 and connected lead 1.
    assert {tuple(r) for r in diagnostics.agent_workload(known).collect()} == {("AG-1", 6, 3, 2, 1), ("AG-2", 2, 2, 1, 1)}


def test_one_lead_equals_its_row_in_the_whole_ledger(spark):
    leads, attempts = spark.createDataFrame(LEADS, schemas.LEADS), spark.createDataFrame(LOG, schemas.ATTEMPTS)
    whole = {r.lead_id: r for r in build_ledger(leads, attempts).collect()}
    assert whole["L-1"].flag_repeat_lead  # shares its phone with lead 5
    for lead_id in ("L-1", "L-4"):
        assert ledger_of_lead(leads, attempts, lead_id).collect() == [whole[lead_id]]
    assert ledger_of_lead(leads, attempts, "L-99").count() == 0
    assert reports.busiest_lead(leads, attempts) == "L-1"


def test_lookup_by_number(spark, tmp_path):
    spark.createDataFrame(LEADS, schemas.LEADS).write.parquet(f"{tmp_path}/leads.parquet")
    spark.createDataFrame(LOG, schemas.ATTEMPTS).write.parquet(f"{tmp_path}/outreach_attempts.parquet")
    found = queries.lead_lookup(spark, str(tmp_path), " 2 ").orderBy("attempt_number").collect()
    assert [(r.lead_id, r.attempt_number, r.attempt_id) for r in found] == [("L-2", n, f"A-2-{n}") for n in (1, 2, 3)]
    assert [(r.primary_outcome, r.attempt_id) for r in queries.lead_lookup(spark, str(tmp_path), "L-4").collect()] == [("1. Untouched", None)]
    assert queries.lead_lookup(spark, str(tmp_path), "L-99").count() == 0


def test_published_lead(spark, tmp_path):
    leads, attempts = spark.createDataFrame(LEADS, schemas.LEADS), spark.createDataFrame(LOG, schemas.ATTEMPTS)
    controls.publish_dashboard_tables(build_ledger(leads, attempts), attempt_detail(leads, attempts), str(tmp_path), "1")
    found = controls.published_lead(spark, str(tmp_path), "2")
    assert sorted((r.lead_id, r.attempt_id) for r in found.collect()) == [("L-2", f"A-2-{n}") for n in (1, 2, 3)]
    assert found._jdf.queryExecution().toString().count("EqualTo(lead_id,L-2)") >= 2  # both scans filter by the id
    assert controls.published_lead(spark, str(tmp_path), "99").count() == 0
    for file in (tmp_path / "attempt_detail" / "v=1").glob("*.parquet"):
        ids = pq.read_table(file)["lead_id"].to_pylist()
        assert ids == sorted(ids)
