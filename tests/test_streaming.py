"""Stream jobs equal their batch meaning under any micro-batch split and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import Window, functions as F

from leadflow.plans.ledger import build_ledger
from leadflow.sources.tables import read_table
from leadflow.streaming import alerts, dedupe, events, ledger_stream, waiting


@pytest.fixture(scope="module")
def split_events(spark, data_root):
    """The sf0.001 events cut into four files in arrival order."""
    src = read_table(spark, os.path.join(data_root, "sf0.001"), "lead_events")
    folder = tempfile.mkdtemp(prefix="leadflow-events-")
    ranked = src.withColumn("_part", F.ntile(4).over(Window.orderBy("arrived_at", "event_id")))
    for part in range(1, 5):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(
            f"{folder}/stage{part}")
    flat = tempfile.mkdtemp(prefix="leadflow-events-flat-")
    for part in range(1, 5):
        for name in sorted(os.listdir(f"{folder}/stage{part}")):
            if name.endswith(".parquet"):
                os.link(f"{folder}/stage{part}/{name}", f"{flat}/lead_events_{part}.parquet")
                os.utime(f"{flat}/lead_events_{part}.parquet", (1_700_000_000 + part, 1_700_000_000 + part))
    return src, flat


def run(spark, folder, root, files=1):
    for query in dedupe.start_dedupe(spark, folder, root, files_per_trigger=files):
        query.awaitTermination()
    ledger_stream.start_ledger_stream(spark, root, files_per_trigger=files).awaitTermination()


@pytest.fixture(scope="module")
def stopped_stream(spark, split_events):
    """A stream of several micro-batches that stopped in its second one, after its state was written but before it counted."""
    _, folder = split_events
    root = tempfile.mkdtemp(prefix="leadflow-stream-")
    for query in dedupe.start_dedupe(spark, folder, root, files_per_trigger=1):
        query.awaitTermination()
    commits = []
    commit = ledger_stream.KeyedStore.commit
    with pytest.MonkeyPatch.context() as m:
        m.setattr(ledger_stream.KeyedStore, "commit", lambda self: commits.append(1) or (commit(self) if len(commits) != 2 else 1 / 0))
        with pytest.raises(Exception, match="ZeroDivisionError"):
            ledger_stream.start_ledger_stream(spark, root, files_per_trigger=12).awaitTermination()
    ledger_stream.start_ledger_stream(spark, root, files_per_trigger=12).awaitTermination()
    return root


def test_ids_are_remembered_on_disk(spark, split_events, tmp_path):
    src, folder = split_events
    for query in dedupe.start_dedupe(spark, folder, str(tmp_path), files_per_trigger=2):
        query.awaitTermination()
    # The same events arrive again in a new file after a restart.
    os.link(f"{folder}/lead_events_1.parquet", f"{folder}/lead_events_again.parquet")
    try:
        for query in dedupe.start_dedupe(spark, folder, str(tmp_path)):
            query.awaitTermination()
    finally:
        os.unlink(f"{folder}/lead_events_again.parquet")
    ids = dedupe.deduped_events(spark, str(tmp_path)).agg(F.count("*"), F.count_distinct("event_id")).first()
    assert ids[0] == ids[1] == src.select("event_id").distinct().count()
    assert list(tmp_path.glob("_checkpoints/deduped_events/state/**/*.changelog"))


def test_stream_equals_batch_and_survives_restart(spark, split_events, stopped_stream):
    src, folder = split_events
    root = stopped_stream
    first = ledger_stream.current_ledger(spark, root).toPandas()
    run(spark, folder, root)  # a restart over the same input adds nothing
    again = ledger_stream.current_ledger(spark, root).toPandas()
    dd = src.dropDuplicates(["event_id"])
    batch = build_ledger(events.lead_payloads(dd), events.attempt_payloads(dd)).toPandas()
    key = lambda df: df.sort_values("lead_id").reset_index(drop=True).astype(str)
    assert key(first).equals(key(batch))
    assert key(again).equals(key(batch))


@pytest.fixture(scope="module")
def part_files(spark, split_events):
    """The events as a folder of part files beside another table, and the root of the streams that have read them."""
    src, _ = split_events
    folder, root = tempfile.mkdtemp(prefix="leadflow-parts-"), tempfile.mkdtemp(prefix="leadflow-stream-")
    src.repartition(3).write.parquet(f"{folder}/lead_events.parquet")
    src.limit(1).write.parquet(f"{folder}/leads.parquet")
    run(spark, folder, root, files=None)
    return src.dropDuplicates(["event_id"]), folder, root


def test_alerts_from_a_folder_of_part_files(spark, part_files):
    events_once, _, root = part_files
    clock = events.wall_time(events_once.agg(F.max("event_time")).scalar())
    want = alerts.deadline_alerts(events.lead_payloads(events_once), events.attempt_payloads(events_once), clock)
    assert sorted(map(str, ledger_stream.current_alerts(spark, root).collect())) == sorted(map(str, want.collect())) != []


def test_each_event_once_from_a_folder_of_part_files(spark, split_events, part_files):
    src, (events_once, _, root) = split_events[0], part_files
    found = dedupe.event_dedupe_result(spark, root)
    assert found.count() == events_once.count() and found.agg(F.sum("copies")).first()[0] == src.count()


def test_waiting_leads_from_a_folder_of_part_files(spark, part_files):
    events_once, folder, root = part_files
    waiting.start_waiting_stream(spark, folder, root).awaitTermination()
    leads = events.lead_payloads(events_once).where("lead_id is not null and received_at is not null").count()
    assert waiting.waiting_leads(spark, root).agg(F.sum("leads")).first()[0] == leads > 0


def test_ledger_from_a_folder_of_part_files(spark, part_files):
    events_once, _, root = part_files
    want = build_ledger(events.lead_payloads(events_once), events.attempt_payloads(events_once))
    assert sorted(map(str, ledger_stream.current_ledger(spark, root).collect())) == sorted(map(str, want.collect())) != []


def test_dedupe_emits_each_event_once(spark, split_events):
    src, folder = split_events
    root = tempfile.mkdtemp(prefix="leadflow-dedupe-")
    for _ in range(2):
        for query in dedupe.start_dedupe(spark, folder, root, files_per_trigger=1):
            query.awaitTermination()
    out = dedupe.event_dedupe_result(spark, root)
    assert out.count() == out.select("event_id").distinct().count() == src.select("event_id").distinct().count()
    want = {r[0]: (r[1], r[2]) for r in src.groupBy("event_id").agg(F.count(F.lit(1)), F.min("arrived_at")).collect()}
    for r in out.collect():
        assert (r.copies, r.first_arrived_at) == want[r.event_id]


def test_stream_alerts_equal_batch_alerts(spark, split_events, stopped_stream):
    src, folder = split_events
    root = stopped_stream
    got = ledger_stream.current_alerts(spark, root).toPandas()
    dd = src.dropDuplicates(["event_id"])
    clock = events.wall_time(dd.agg(F.max("event_time")).scalar())
    want = alerts.deadline_alerts(events.lead_payloads(dd), events.attempt_payloads(dd), clock).toPandas()
    key = lambda df: df.sort_values(["lead_id", "attempts_before"]).reset_index(drop=True).astype(str)
    assert len(got) > 0 and key(got).equals(key(want))


def test_alerts_are_logged_once_and_add_up(spark, stopped_stream):
    root = stopped_stream
    log = sorted(ledger_stream.alert_log(spark, root).collect(), key=lambda r: (r.batch, r.event == "missed"))
    assert len({r.batch for r in log}) > 1
    # Replaying the log gives the current alerts: none is raised twice, resolved unraised or left behind.
    raised = {}
    for batch in sorted({r.batch for r in log}):
        rows = [r for r in log if r.batch == batch]
        for r in rows:
            if r.event == "withdrawn":
                del raised[r.lead_id, r.attempts_before, r.due_at]
        for event in ("missed", "resolved"):
            for r in (r for r in rows if r.event == event):
                key = (r.lead_id, r.attempts_before, r.due_at)
                assert (key in raised) == (event == "resolved")
                raised[key] = r.resolved_at if event == "resolved" else None
    now = {(r.lead_id, r.attempts_before, r.due_at): r.resolved_at for r in ledger_stream.current_alerts(spark, root).collect()}
    assert raised == now and now


def test_alerts_follow_deadlines(spark, split_events):
    src, _ = split_events
    dd = src.dropDuplicates(["event_id"])
    clock = events.wall_time(dd.agg(F.max("event_time")).scalar())
    rows = alerts.deadline_alerts(events.lead_payloads(dd), events.attempt_payloads(dd), clock).collect()
    assert rows
    for r in rows:
        assert r.waiting_minutes >= 0
        if r.resolved_at is not None:
            assert r.resolved_at > r.due_at
