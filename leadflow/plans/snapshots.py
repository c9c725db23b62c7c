"""The ledger as published at each midnight, readable by date ever after, and how wrong late events made it.

What is published is a log of events, cut by the midnight from which each
one counts. A day adds only its own events, and no file is written twice.
The ledger of any midnight is built from the log up to that midnight, with
the policy of its time. An event that turns up after its midnight has been
published counts from the next one, so a published ledger never changes.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from leadflow import schemas
from leadflow.functions import classify as C
from leadflow.functions.attempts import is_connect, is_failed
from leadflow.plans.ledger import build_ledger
from leadflow.policy import DEFAULT_POLICY, Policy
from leadflow.sources import publish as pub
from leadflow.streaming.events import attempt_payloads, lead_payloads, wall_time

_EVENT = "event_id string, event_time timestamp, kind string, lead struct<{}>, attempt struct<{}>, published_at date".format(
    *(", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in s) for s in (schemas.LEADS, schemas.ATTEMPTS)))
VIEWS = ("published", "corrected")


def _counting_events(events: DataFrame) -> DataFrame:
    """One row per event id with its first arrival, without leads and attempts that lack an id or a time."""
    distinct = events.where("event_id is not null and event_time is not null").groupBy("event_id").agg(
        F.min("arrived_at").alias("arrived_at"), F.max(F.struct("event_time", "kind", "lead", "attempt")).alias("e"))
    return distinct.select("event_id", "arrived_at", "e.*").where(
        "(kind = 'lead' and lead.lead_id is not null and lead.received_at is not null) or "
        "(kind = 'attempt' and attempt.lead_id is not null and attempt.attempted_at is not null)")


def _next_midnight(instant: Column, zone: str) -> Column:
    return F.date_add(F.to_date(wall_time(instant, zone)), 1)


def _runs(spark: SparkSession, root: str) -> list[dict]:
    return json.loads(pub.read_text(spark, f"{root}/{pub.POINTER}") or "[]")


def _published_events(spark: SparkSession, root: str) -> DataFrame:
    folders = [f"{root}/{run['folder']}" for run in _runs(spark, root)]
    if not folders:
        return spark.createDataFrame([], _EVENT)
    return spark.read.schema(_EVENT).option("basePath", root).parquet(*folders).drop("run")


def publish_midnights(events: DataFrame, root: str, policy: Policy = DEFAULT_POLICY) -> None:
    """Publish the ledger of every midnight that the events have passed since the last run.

    A run that stops halfway publishes nothing; the next one starts afresh.
    """
    spark, zone = events.sparkSession, policy.log_timezone
    first, last = events.agg(*(F.to_date(wall_time(f("event_time"), zone)) for f in (F.min, F.max))).first()
    runs = _runs(spark, root)
    done = date.fromisoformat(runs[-1]["last"]) if runs else first
    if last is None or last <= done:
        return
    # Nothing can be added to what has been published.
    counts_from = F.greatest(_next_midnight(F.greatest("event_time", "arrived_at"), zone), F.lit(done + timedelta(days=1)))
    new = _counting_events(events).join(_published_events(spark, root).select("event_id"), "event_id", "left_anti")
    folder = f"run={uuid.uuid4().hex}"
    (new.withColumn("published_at", counts_from).where(F.col("published_at") <= F.lit(last)).drop("arrived_at")
     .hint("rebalance", F.col("published_at")).write.partitionBy("published_at").parquet(f"{root}/{folder}"))
    runs.append({"folder": folder, "first": (done + timedelta(days=1)).isoformat(), "last": last.isoformat(), "policy": asdict(policy)})
    pub.write_text_atomic(spark, f"{root}/{pub.POINTER}", json.dumps(runs))


def published_ledger(spark: SparkSession, root: str, day: date) -> DataFrame:
    """The ledger exactly as it was published at the midnight with which ``day`` begins."""
    run = next((r for r in _runs(spark, root) if r["first"] <= day.isoformat() <= r["last"]), None)
    if run is None:
        raise ValueError(f"no ledger was published at the start of {day}")
    policy = Policy(**{k: tuple(v) if isinstance(v, list) else v for k, v in run["policy"].items()})
    known = _published_events(spark, root).where(F.col("published_at") <= F.lit(day))
    return build_ledger(lead_payloads(known), attempt_payloads(known), policy, as_of=datetime.combine(day, time()))


def _daily_states(events: DataFrame, policy: Policy) -> DataFrame:
    """Per lead and midnight at which either ledger learned something: its ``state`` in both, until ``until``.

    ``events`` holds both views. A lead's events are first added up by
    midnight, so the running totals see one row a day however many there are.
    """
    col = F.col
    leads = events.where("kind = 'lead'").select(
        "view", "published_at", "lead.lead_id",
        F.struct("event_time", "event_id", "lead.source", "lead.received_at", "lead.consent_sms").alias("payload"))
    attempts = (events.where("kind = 'attempt'").groupBy("view", "attempt.attempt_id")
                .agg(F.min(F.struct("published_at", "attempt")).alias("a"))
                .select("view", "a.published_at", "a.attempt.lead_id", "a.attempt.attempted_at", "a.attempt.channel", "a.attempt.status"))
    at, status = col("attempted_at"), col("status")
    totals, running = [], []
    upto = Window.partitionBy("lead_id").orderBy("published_at")
    for view in VIEWS:
        def add(name: str, total, value: Column, view: str = view) -> None:
            totals.append(total(F.when(col("view") == view, value)).alias(f"{view}_{name}"))
            running.append(total(f"{view}_{name}").over(upto).alias(f"{view}_{name}"))
        add("lead", F.max, col("payload"))
        add("attempts", F.sum, at.isNotNull().cast("long"))
        add("reachable_attempts", F.sum, F.when(at.isNotNull() & ~is_failed(status), 1).otherwise(0))
        add("texts", F.sum, F.when(col("channel") == "sms", 1).otherwise(0))
        add("first_attempt_at", F.min, at)
        add("last_attempt_at", F.max, at)
        add("first_connect_at", F.min, F.when(is_connect(status, policy.connect_statuses), at))
    days = leads.unionByName(attempts, allowMissingColumns=True).groupBy("lead_id", "published_at").agg(*totals)
    return days.select("lead_id", "published_at", F.lead("published_at").over(upto).alias("until"), *running)


def _state(view: str, policy: Policy) -> Column:
    """Outcome and deadline of a lead in one of the two ledgers; NULL if it is not in it."""
    lead = F.col(f"{view}_lead")
    facts = {k: F.col(f"{view}_{k}") for k in ("first_attempt_at", "last_attempt_at", "first_connect_at")}
    facts |= {k: F.coalesce(F.col(f"{view}_{k}"), F.lit(0)) for k in ("attempts", "reachable_attempts", "texts")}
    facts |= {k: lead[k] for k in ("received_at", "consent_sms")}
    facts["expected_touches"] = C.expected_touches(lead["consent_sms"], policy.touches_with_sms, policy.touches_without_sms)
    facts["primary_outcome"] = C.primary_outcome(*(facts[k] for k in (
        "attempts", "reachable_attempts", "first_connect_at", "expected_touches")))
    due = C.next_action_due_at(facts, {k: F.lit(getattr(policy, k)) for k in (
        "sla_minutes", "dead_end_due_minutes", "sms_due_minutes", "call2_due_minutes")})
    # A deadline counts as overdue from the first midnight after it.
    return F.when(lead.isNotNull(), F.struct(facts["primary_outcome"].alias("outcome"), F.date_add(F.to_date(due), 1).alias("overdue_from")))


def ledger_restatements(events: DataFrame, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per midnight and partner, what the published ledger said and what it should have said.

    Publishes what is due first. The corrected ledger counts each event from
    the first midnight after it happened, whenever it arrived. Leads are
    counted by the midnights at which their state begins and ends; running
    totals of these few counts give every midnight in between.
    """
    col, spark = F.col, events.sparkSession
    publish_midnights(events, root, policy)
    runs = _runs(spark, root)
    last = F.lit(date.fromisoformat(runs[-1]["last"]) if runs else None).cast("date")
    corrected = _counting_events(events).withColumn("published_at", _next_midnight(col("event_time"), policy.log_timezone))
    both = (_published_events(spark, root).withColumn("view", F.lit("published"))
            .unionByName(corrected.drop("arrived_at").withColumn("view", F.lit("corrected"))).where(col("published_at") <= last))
    spans = (_daily_states(both, policy).where("corrected_lead is not null")
             .select(col("corrected_lead.source").alias("source"), "published_at", "until", *(_state(v, policy).alias(v) for v in VIEWS))
             .groupBy("source", "published_at", "until", *VIEWS).agg(F.count(F.lit(1)).alias("n")))

    was, should = col("published"), col("corrected")
    begin, never = col("published_at"), F.lit(None).cast("date")
    starts = {"leads": begin, "late_leads": F.when(was.isNull(), begin), "changed_outcomes": F.when(was["outcome"] != should["outcome"], begin)}
    for view in VIEWS:
        starts[f"failures_{view}"] = F.when(C.outcome_group(col(view)["outcome"]) == C.GROUP_FAILURE, F.when(col(view).isNotNull(), begin))
    for view in VIEWS:
        starts[f"overdue_{view}"] = F.when(col(view)["overdue_from"].isNotNull(), F.greatest(begin, col(view)["overdue_from"]))
    steps = []
    for name, start in starts.items():
        held = start.isNotNull() & (col("until").isNull() | (start < col("until")))
        steps += [F.struct(F.lit(name).alias("figure"), F.when(held, day).otherwise(never).alias("day"), (col("n") * sign).alias("n"))
                  for day, sign in ((start, 1), (col("until"), -1))]
    changes = spans.select("source", F.explode(F.array(*steps)).alias("s")).where(col("s.day") <= last)
    order = Window.partitionBy("source").orderBy("day")
    daily = changes.groupBy("source", "s.day").agg(*(F.sum(F.when(col("s.figure") == f, col("s.n")).otherwise(0)).alias(f) for f in starts))
    totals = daily.select("source", "day", F.coalesce(F.date_sub(F.lead("day").over(order), 1), last).alias("end"),
                          *(F.sum(f).over(order).alias(f) for f in starts))
    return totals.where("leads > 0").select(F.explode(F.transform(F.sequence("day", "end"), lambda d: d.cast("timestamp_ntz"))).alias("published_at"),
                                             "source", *starts)
