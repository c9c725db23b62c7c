"""Jobs without a SQL statement, checked against brute force in plain Python."""

import io
import os
import random
import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from leadflow import queries as q
from leadflow import schemas
from leadflow.operators import blocks, clusters
from leadflow.operators.components import connected_components
from leadflow.operators.ordering import rank_rows
from leadflow.plans import controls, ingest


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def brute_runs(rows, min_leads):
    out = []
    by_source = {}
    for source, lead_id, flag in rows:
        m = re.fullmatch(r"L-([0-9]+)", lead_id)
        if m:
            by_source.setdefault(source, []).append((int(m.group(1)), lead_id, bool(flag)))
    for source, items in by_source.items():
        items.sort()
        run = []
        for n, lead_id, flag in items + [(None, None, False)]:
            if flag:
                run.append(lead_id)
            else:
                if len(run) >= min_leads:
                    out.append((source, run[0], run[-1], len(run)))
                run = []
    return sorted(out)


@pytest.mark.parametrize("bucket", [2, 7, 1 << 16])
def test_id_runs_match_brute_force(spark, bucket):
    rnd = random.Random(bucket)
    rows = [(rnd.choice("ab"), f"L-{i}", rnd.random() < 0.6) for i in range(400)]
    rows += [("a", "X-1", True), ("b", "L-x", True)]  # ids of other forms are ignored
    df = spark.createDataFrame(rows, "source string, lead_id string, f boolean")
    got = sorted(tuple(r) for r in blocks.id_runs(df, "f", 3, bucket_size=bucket).collect())
    assert got == brute_runs(rows, 3)


@pytest.mark.parametrize("bucket", [3, 1 << 16])
def test_inversions_match_brute_force(spark, bucket):
    rnd = random.Random(1)
    base = datetime(2026, 3, 2)
    rows = [(rnd.choice("ab"), f"L-{i}", base + timedelta(minutes=rnd.randint(0, 50))) for i in range(300)]
    df = spark.createDataFrame(rows, "source string, lead_id string, received_at timestamp_ntz")
    got = {r.source: (r.leads, r.inversions) for r in blocks.id_time_inversions(df, bucket).collect()}
    want = {}
    for s in "ab":
        items = sorted((int(l[2:]), ts) for src, l, ts in rows if src == s)
        inv = sum(1 for (_, a), (_, b) in zip(items, items[1:]) if b < a)
        want[s] = (len(items), inv)
    assert got == want


def test_identity_clusters_match_union_find(spark):
    lead_rows = [
        ("L-1", "(312) 555-0101", "a@x.com"), ("L-2", "312.555.0101", None),
        ("L-3", "(312) 555-0199", " A@X.com "), ("L-4", "n/a", None), ("L-5", "n/a", None),
        ("L-6", "(312) 155-0101", "z@x.com"), ("L-7", "3121550101", ""), ("L-8", "(415) 555-0100", "z@x.com"),
    ]
    leads = spark.createDataFrame(
        [(i, "p", datetime(2026, 3, 2), "A", "B", ph, em, True, True, "60601", "buyer", "new")
         for i, ph, em in lead_rows], schemas.LEADS)
    got = {r.lead_id: (r.cluster_id, r.cluster_size) for r in clusters.identity_clusters(leads).collect()}
    # L-1, L-2 share a valid phone; L-3 shares L-1's email; junk and invalid phones never link;
    # L-6 and L-8 share an email.
    assert got["L-1"] == got["L-2"] == got["L-3"] == ("L-1", 3)
    assert got["L-4"] == ("L-4", 1) and got["L-5"] == ("L-5", 1) and got["L-7"] == ("L-7", 1)
    assert got["L-6"] == got["L-8"] == ("L-6", 2)


def test_only_emails_given_with_several_phones_make_links(spark, monkeypatch):
    links = []

    def seen(edges, a="a", b="b"):
        links.extend(r for r in edges.select(a, b).collect() if None not in r and r[0] != r[1])
        return connected_components(edges, a, b)

    monkeypatch.setattr(clusters, "connected_components", seen)
    rows = [(f"L-{i:02}", f"312555{1000 + i // 2}", f"p{i // 2}@x.com") for i in range(20)] + [("L-99", "3125551000", "p1@x.com")]
    leads = spark.createDataFrame([(i, "p", datetime(2026, 3, 2), "A", "B", phone, email, True, True, "60601", "buyer", "new")
                                   for i, phone, email in rows], schemas.LEADS)
    got = {r.lead_id: (r.cluster_id, r.cluster_size) for r in clusters.identity_clusters(leads).collect()}
    assert len(links) == 2  # the two leads of the second phone
    assert got["L-00"] == got["L-03"] == got["L-99"] == ("L-00", 5) and got["L-04"] == got["L-05"] == ("L-04", 2)


def test_rank_rows_is_a_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    ranked = rank_rows(df.repartition(7), [F.col("k").asc()], "r")
    rows = ranked.collect()
    assert sorted(r.r for r in rows) == list(range(1, 5001))
    assert all(r.r == r.k + 1 for r in rows)


def test_exception_queue_is_ranked_oldest_first(spark, small):
    rows = q.exception_queue(spark, small).collect()
    rows.sort(key=lambda r: r.queue_rank)
    assert [r.queue_rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.next_action_due_at, r.lead_id) for r in rows]
    assert keys == sorted(keys)


def test_approx_quantiles_within_bound(spark, small):
    led = q.lead_ledger(spark, small).where(F.col("minutes_to_first_touch").isNotNull())
    values = {}
    for r in led.select("source", "minutes_to_first_touch").collect():
        values.setdefault(r[0], []).append(r[1])
    import math
    for r in q.approx_first_touch_quantiles(spark, small).collect():
        v = sorted(values[r.source])
        n = len(v)
        assert r.touched_leads == n and r.p50 <= r.p90 <= r.p99
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_people_within_bound(spark, small):
    from leadflow.operators.people import leads_with_person
    exact = {r[0]: (r[1], r[2]) for r in leads_with_person(q._leads(spark, small)).groupBy("source").agg(
        F.count(F.lit(1)), F.count_distinct("phone_e164")).collect()}
    for r in q.approx_distinct_people_by_source(spark, small).collect():
        leads, people = exact[r.source]
        assert r.leads == leads and r.approx_people <= leads
        assert abs(r.approx_people - people) <= 0.05 * people


def test_coerce_lead_fields(spark):
    # Made-up partner lines covering each accepted and rejected spelling.
    texts = [("2026-05-04 07:34:12", "yes", "TRUE"), ("2026-05-04 7:34", "t", "0"),
             ("5/4/2026 7:34", "", "off"), ("2026-05-04T07:34", "NULL", None),
             ("2026-02-30 07:34", "maybe", "on"), ("  ", None, "null"), ("yesterday", "F", "1")]
    rows = [("B-1", i + 1, datetime(2026, 5, 4), "p", "L-1", "s", rt, "A", "B", "1", None, cs, cc,
             "60601", "buyer", "new") for i, (rt, cs, cc) in enumerate(texts)]
    out = {r.line_no: r for r in ingest.coerce_lead_fields(
        spark.createDataFrame(rows, schemas.LEAD_DELIVERIES)).collect()}
    assert out[1].received_at == datetime(2026, 5, 4, 7, 34, 12) and out[1].consent_sms and out[1].consent_call
    assert out[2].received_at == datetime(2026, 5, 4, 7, 34) and out[2].consent_call is False
    assert out[3].received_at == datetime(2026, 5, 4, 7, 34) and out[3].consent_sms is None
    assert not out[3].consent_sms_invalid and out[3].consent_call is False
    assert out[4].received_at == datetime(2026, 5, 4, 7, 34) and out[4].consent_sms is None
    assert out[5].received_at is None and out[5].received_at_invalid and out[5].consent_sms_invalid
    assert out[6].received_at is None and not out[6].received_at_invalid and out[6].consent_call is None
    assert out[7].received_at_invalid and out[7].consent_sms is False and out[7].consent_call is True


def test_load_split_is_total(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    leads = q._leads(spark, folder)
    accepted, rejected = ingest.split_leads(leads)
    assert accepted.count() + rejected.count() == leads.distinct().count()
    attempts = q._attempts(spark, folder)
    ok, held = ingest.split_attempts(attempts, leads)
    assert ok.count() + held.count() == attempts.distinct().count()
    assert held.where(F.col("reason") == "orphan").count() == q.orphan_attempts(spark, folder).count()


def test_constraint_findings(spark):
    rows = [("L-1", "p", None, "A", "B", "1", None, True, True, "606011", "renter", "new"),
            ("L-2", "p", datetime(2026, 5, 4), "A", "B", "1", None, True, True, "60601", "buyer", "new")]
    leads = spark.createDataFrame(rows, schemas.LEADS)
    attempts = spark.createDataFrame([("A-1", "L-1", "email", datetime(2026, 5, 4), "x", "AG")], schemas.ATTEMPTS)
    lines = spark.createDataFrame([], schemas.LEAD_DELIVERIES)
    got = sorted(tuple(r) for r in ingest.constraint_violations(leads, lines, attempts).collect())
    assert got == [("leads", "L-1", "lead_type"), ("leads", "L-1", "not_null:received_at"),
                   ("leads", "L-1", "zip_length"), ("outreach_attempts", "A-1", "channel")]


def test_writeback_twice_sends_nothing(spark, small):
    ledger = q.lead_ledger(spark, small)
    updates = q.read_table(spark, small, "crm_status_updates")
    changes = controls.status_writeback(ledger, updates)
    later = changes.select("lead_id", F.col("new_status").alias("crm_status"),
                           F.lit(datetime(2030, 1, 1)).cast("timestamp_ntz").alias("updated_at"),
                           F.lit("sync").alias("updated_by"))
    assert changes.count() > 0
    assert controls.status_writeback(ledger, updates.unionByName(later)).count() == 0


def test_rescheduled_deadlines_land_at_opening(spark, small):
    rows = q.reschedule_local(spark, small).collect()
    assert rows
    for r in rows:
        if r.moved:
            assert (r.local_due_at.hour < 8 or r.local_due_at.hour >= 21)
        else:
            assert 8 <= r.local_due_at.hour < 21 and r.rescheduled_due_at == r.next_action_due_at


def test_send_eligibility_reasons(spark, small):
    rows = q.send_eligibility(spark, small).collect()
    assert all(r.allowed == (r.skip_reason is None) for r in rows)
    assert len(rows) == 2 * q.lead_ledger(spark, small).count()


@pytest.mark.parametrize("groups", [["g1"], ["g1", "g2", "g3"]])
def test_ordered_within_matches_brute_force(spark, groups):
    from leadflow.operators.sequence import hour_slice, ordered_within
    rnd = random.Random(len(groups))
    base = datetime(2026, 3, 2)
    rows = [(rnd.choice(groups), f"id{i:04d}", base + timedelta(minutes=rnd.randint(0, 600)), rnd.randint(0, 5))
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id string, ts timestamp_ntz, v int")
    out = ordered_within(
        df, ["g"], ["ts", "id"], hour_slice("ts"), rank="r", previous=["id"], following=["ts"],
        running_sum={"cs": F.col("v")}, running_min={"cm": F.when(F.col("v") > 3, F.col("ts"))},
        group_min={"gm": F.col("v")}).collect()
    got = {r.id: (r.r, r.previous_id, r.next_ts, r.cs, r.cm, r.gm) for r in out}
    for g in groups:
        items = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        cs, cm, gm = 0, None, min(r[3] for r in items)
        for k, r in enumerate(items):
            cs += r[3]
            if r[3] > 3:
                cm = r[2] if cm is None else min(cm, r[2])
            want = (k + 1, items[k - 1][1] if k else None,
                    items[k + 1][2] if k + 1 < len(items) else None, cs, cm, gm)
            assert got[r[1]] == want


def test_zone_offsets_equal_direct_conversion(spark):
    from leadflow.functions.time import to_zone
    from leadflow.operators import zones
    base = datetime(2026, 3, 7, 22, 0)
    # Timestamps across the spring change, at odd minutes and seconds, plus a NULL.
    stamps = [(base + timedelta(minutes=7 * i, seconds=i % 60),) for i in range(800)] + [(None,)]
    df = spark.createDataFrame(stamps, "ts timestamp_ntz")
    pairs = [("America/Chicago", z) for z in ("America/Phoenix", "America/New_York", "Asia/Kolkata")]
    want = df.select("ts", *[F.hour(to_zone(F.col("ts"), a, b)).alias(b) for a, b in pairs])
    got = zones.with_zone_offsets(df, "ts", pairs).select(
        "ts", *[zones.shifted_hour("ts", a, b).alias(b) for a, b in pairs])
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_daily_refresh_rerun_writes_nothing_new(spark, small):
    import tempfile
    from datetime import date
    root = tempfile.mkdtemp(prefix="leadflow-refresh-")
    args = (q._leads(spark, small), q._attempts(spark, small), q.read_table(spark, small, "crm_status_updates"))
    paths = [q.table_path(small, n) for n in ("leads", "outreach_attempts", "crm_status_updates")]
    first = controls.daily_refresh(spark, *args, root, date(2026, 6, 1), paths).collect()
    files = sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs)
    again = controls.daily_refresh(spark, *args, root, date(2026, 6, 1), paths).collect()
    assert first == again
    assert sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs) == files
    stages = {r.stage: r.rows for r in first}
    assert stages["ledger_rows"] == stages["leads_loaded"]
    assert stages["attempt_detail_rows"] == stages["attempts_loaded"]


def test_stopped_refresh_resumes_on_its_own_tables(spark, small, monkeypatch):
    import tempfile
    from datetime import date
    leads, attempts = q._leads(spark, small), q._attempts(spark, small)
    updates = q.read_table(spark, small, "crm_status_updates")
    paths = [q.table_path(small, n) for n in ("leads", "outreach_attempts", "crm_status_updates")]
    root = tempfile.mkdtemp(prefix="leadflow-resume-")
    first, second = date(2026, 6, 1), date(2026, 6, 2)
    expected = controls.daily_refresh(spark, leads, attempts, updates, tempfile.mkdtemp(prefix="leadflow-whole-"), first, paths).collect()

    class Stopped(Exception):
        pass

    def stop(*args):
        raise Stopped

    for name in ("split_attempts", "build_ledger", "status_writeback"):
        with monkeypatch.context() as m:
            m.setattr(controls, name, stop)
            with pytest.raises(Stopped):
                controls.daily_refresh(spark, leads, attempts, updates, root, first, paths)
        if name == "build_ledger":  # another run on half of the leads comes in between
            half = leads.where(F.crc32(F.encode("lead_id", "UTF-8")) % 2 == 0)
            controls.daily_refresh(spark, half, attempts, updates.limit(0), f"{root}", second, paths)
    resumed = controls.daily_refresh(spark, leads, attempts, updates, root, first, paths).collect()
    assert resumed[:-1] == expected[:-1]
    later = {r.stage: r.rows for r in controls.daily_refresh(spark, leads, attempts, updates, root, date(2026, 6, 3), paths).collect()}
    assert later["status_changes"] == 0, "a change is sent once"


def test_ids_of_any_length_form_runs(spark):
    start = 10 ** 38 + 10 ** 15 - 2
    rows = [("p", f"L-{start + i}", True) for i in range(4)] + [("p", f"L-{10 ** 29 + i}", i < 3) for i in range(4)] + [("p", "L-5\n", True)]
    found = blocks.id_runs(spark.createDataFrame(rows, "source string, lead_id string, f boolean"), "f").collect()
    assert sorted((r.first_lead_id, r.leads) for r in found) == [(f"L-{10 ** 29}", 3), (f"L-{start}", 4)]


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1_000)] + [(5, 5), (2_000, None), (3_001, 3_000), (3_001, 3_000)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1_001)}, 3_000: 3_000, 3_001: 3_000}


def test_empty_tables_still_give_every_row(spark, small):
    from leadflow.plans import diagnostics, whatif
    leads, attempts = q._leads(spark, small).limit(0), q._attempts(spark, small)
    assert diagnostics.column_profile(leads, attempts).count() == 18
    assert diagnostics.identity_match_gain(leads).count() == 3
    scenarios = q.read_table(spark, small, "policy_scenarios")
    many = scenarios.where("scenario != 'default'").crossJoin(spark.range(150)).withColumn(
        "scenario", F.concat_ws("-", "scenario", "id")).drop("id")
    rows = whatif.policy_sensitivity(leads, attempts, many).collect()
    assert len(rows) == many.count() > 1_000 and all(r.leads == 0 for r in rows)


def test_no_task_gathers_all_values_of_a_column(spark, small):
    from leadflow.plans import diagnostics
    leads, attempts = q._leads(spark, small), q._attempts(spark, small)
    for profile, key in [(diagnostics.column_profile(leads, attempts), "value"), (diagnostics.identity_match_gain(leads), "v")]:
        out = io.StringIO()
        with redirect_stdout(out):
            profile.explain("extended")
        joined = out.getvalue().split("Optimized Logical Plan")[1].split("Join LeftOuter")[1]
        # What is joined to the list of columns are counts per column, not the values themselves.
        counts = next(line for line in joined.splitlines() if "Aggregate [" in line)
        assert not re.search(rf"Aggregate \[[^]]*\b{key}#", counts)


def test_phone_with_line_break_has_no_known_format(spark):
    from leadflow.functions.contacts import phone_format
    rows = spark.createDataFrame([("3125551234\r",), ("3125551234\n",), ("3125551234",)], "p string")
    assert [r[0] for r in rows.select(phone_format(F.col("p"))).collect()] == ["other", "other", "digits only"]
