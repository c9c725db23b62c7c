"""The ledger and its deadline alerts, kept current from the event stream.

State is kept per lead in tables cut into buckets by ``lead_id``: the latest
lead payloads, all attempts, each lead's attempt facts and its deadlines. A
micro-batch reads and rewrites only the buckets of the leads in it. What
depends on other leads (a person's number of leads) or on the clock (age,
overdue status) is worked out when the ledger is read, so one shared phone
never makes all its leads change.

Alerts are written to a log as they happen: ``missed`` when the clock passes
a deadline, ``resolved`` when the next attempt comes after all, and
``withdrawn`` if a late event shows that the deadline had been kept or a
connect had cancelled it. State and log take effect together at the end of
a micro-batch, which is skipped if it has been taken before; so a restart
loses nothing and repeats no alert.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadflow import schemas
from leadflow.operators.people import leads_with_person, person_rollup
from leadflow.operators.rollup import attempt_facts, fill_untouched
from leadflow.plans.ledger import LEDGER_COLUMNS, classify
from leadflow.policy import DEFAULT_POLICY, Policy
from leadflow.sources.keyed_store import KeyedStore
from leadflow.streaming.alerts import deadline_states, missed_deadlines
from leadflow.streaming.dedupe import DEDUPED
from leadflow.streaming.events import attempt_payloads, wall_time

STATE = "ledger_state"
ALERT_LOG = "alert_log"
_ALERT_KEY = ["lead_id", "attempts_before"]
_LOG_SCHEMA = ("lead_id string, attempts_before int, due_at timestamp_ntz, expected_action string, resolved_at timestamp_ntz, "
               "waiting_minutes bigint, event string, batch long")


def ledger_state(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> KeyedStore:
    leads, attempts = (spark.createDataFrame([], s) for s in (schemas.LEADS, schemas.ATTEMPTS))
    return KeyedStore(spark, f"{root}/{STATE}", {
        "leads": leads.withColumns({"event_time": F.lit(None).cast("timestamp"), "event_id": F.lit(None).cast("string")}).schema,
        "attempts": schemas.ATTEMPTS,
        "facts": attempt_facts(attempts, policy).schema,
        "deadlines": deadline_states(leads, attempts, policy).schema,
        "alerts": missed_deadlines(deadline_states(leads, attempts, policy), F.lit(None).cast("timestamp_ntz")).schema,
    })


def _clock(value: str | None):
    return F.lit(datetime.fromisoformat(value) if value else None).cast("timestamp_ntz")


def _advance(store: KeyedStore, batch: DataFrame) -> None:
    """Move both clocks on: the latest attempt in the log and the latest event of the stream."""
    latest = batch.agg(F.max("attempt.attempted_at").alias("log_clock"), wall_time(F.max("event_time")).alias("event_clock")).first()
    for name, value in latest.asDict().items():
        seen = [x for x in (store.mark(name), value and value.isoformat(timespec="microseconds")) if x]
        store.set_mark(name, max(seen, default=None))


def _take_events(store: KeyedStore, batch: DataFrame, policy: Policy) -> DataFrame:
    """Bring the state of every lead in ``batch`` up to date; returns their ids."""
    ids = (batch.select(F.coalesce("lead.lead_id", "attempt.lead_id").alias("lead_id")).where("lead_id is not null").distinct())
    buckets = store.buckets_of(ids)
    payloads = batch.where("kind = 'lead' and lead.lead_id is not null").select("lead.*", "event_time", "event_id")
    both = payloads.unionByName(store.among("leads", payloads.select("lead_id").distinct(), buckets))
    latest = both.groupBy("lead_id").agg(F.max(F.struct("event_time", "event_id", *schemas.LEAD_COLUMNS[1:])).alias("latest"))
    store.update("leads", ["lead_id"], latest.select("lead_id", "latest.*"), buckets=buckets)
    new = attempt_payloads(batch).where("lead_id is not null").dropDuplicates(["attempt_id"])
    store.update("attempts", ["lead_id", "attempt_id"], new, by=["lead_id"], buckets=buckets)

    leads, attempts = store.among("leads", ids, buckets), store.among("attempts", ids, buckets)
    store.update("facts", ["lead_id"], attempt_facts(attempts, policy), buckets=buckets)
    store.update("deadlines", ["lead_id"], deadline_states(leads.select(*schemas.LEAD_COLUMNS), attempts, policy),
                 gone=ids, buckets=buckets)
    return ids


def _log_alerts(store: KeyedStore, ids: DataFrame, before: str | None, path: str) -> None:
    """Write what has changed about missed deadlines: of the leads in ``ids``, and of those that the clock passed."""
    states = store.read("deadlines")
    passed = states.where(F.col("next_at").isNull() & F.coalesce(F.col("due_at") >= _clock(before), F.lit(True)))
    looked_at = (store.among("deadlines", ids).unionByName(passed.join(ids, "lead_id", "left_anti")))
    missed = missed_deadlines(looked_at, _clock(store.mark("event_clock")))
    known = store.among("alerts", ids.unionByName(missed.select("lead_id")).distinct())
    same = [F.col(f"now.{c}").eqNullSafe(F.col(f"old.{c}")) for c in (*_ALERT_KEY, "due_at", "expected_action")]
    pairs = missed.alias("now").join(known.alias("old"), same[0] & same[1] & same[2] & same[3], "full").join(
        ids.select(F.col("lead_id").alias("_in_batch")), F.col("old.lead_id") == F.col("_in_batch"), "left")
    new, gone = F.col("old.lead_id").isNull(), F.col("now.lead_id").isNull()
    resolved = F.col("now.resolved_at").isNotNull() & ~F.col("now.resolved_at").eqNullSafe(F.col("old.resolved_at"))
    events = F.array_compact(F.array(F.when(new, F.lit("missed")), F.when(~gone & resolved, F.lit("resolved")),
                                     F.when(gone & F.col("_in_batch").isNotNull(), F.lit("withdrawn"))))
    columns = known.columns
    pairs.select(F.when(gone, F.struct(*(F.col(f"old.{c}") for c in columns))).otherwise(
        F.struct(*(F.col(f"now.{c}") for c in columns))).alias("alert"), F.explode(events).alias("event")).select(
        "alert.*", "event").write.mode("overwrite").parquet(path)
    written = store._spark.read.parquet(path)
    store.update("alerts", _ALERT_KEY, written.where("event <> 'withdrawn'").orderBy("event").dropDuplicates(_ALERT_KEY),
                 gone=written.where("event = 'withdrawn'"), by=["lead_id"])


def start_ledger_stream(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                        available_now: bool = True, files_per_trigger: int | None = None):
    """Follow the de-duplicated events under ``root``."""
    reader = spark.readStream.schema(spark.read.parquet(f"{root}/{DEDUPED}").schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        store = ledger_state(spark, root, policy)
        if batch_id <= int(store.mark("batch") or -1):
            return
        batch = batch.persist()
        before = store.mark("event_clock")
        _advance(store, batch)
        ids = _take_events(store, batch, policy)
        _log_alerts(store, ids, before, f"{root}/{ALERT_LOG}/batch={batch_id}")
        store.set_mark("batch", str(batch_id))
        store.commit()
        batch.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (reader.parquet(f"{root}/{DEDUPED}").writeStream.option("checkpointLocation", f"{root}/_checkpoints/{STATE}")
            .foreachBatch(process).trigger(**trigger).start())


def current_ledger(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The maintained ledger against the current clock, the latest attempt of all."""
    store = ledger_state(spark, root, policy)
    people = leads_with_person(store.read("leads").select(*schemas.LEAD_COLUMNS))
    rows = fill_untouched(people.join(store.read("facts"), "lead_id", "left")).join(person_rollup(people), "phone_e164")
    return classify(rows, _clock(store.mark("log_clock")), policy).select(*LEDGER_COLUMNS)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All missed deadlines as of the clock: the latest event seen, heartbeats included, as log wall time."""
    store = ledger_state(spark, root)
    return missed_deadlines(store.read("deadlines"), _clock(store.mark("event_clock")))


def alert_log(spark: SparkSession, root: str) -> DataFrame:
    """Every alert, resolution and withdrawal, in the ``batch`` that wrote it."""
    last = int(ledger_state(spark, root).mark("batch") or -1)
    if last < 0:
        return spark.createDataFrame([], _LOG_SCHEMA)
    return spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/{ALERT_LOG}").where(F.col("batch") <= last)
