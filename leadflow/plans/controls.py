"""Controls that act on the ledger: CRM write-back, deadline rescheduling,
publishing the dashboard tables and the resumable daily refresh."""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from leadflow.functions.contacts import lead_timezone
from leadflow.functions.time import to_zone
from leadflow.operators.detail import DETAIL_COLUMNS, attempt_detail
from leadflow.plans.ingest import crm_status_latest, split_attempts, split_leads
from leadflow.plans.ledger import build_ledger
from leadflow.plans.reports import lead_lookup
from leadflow.policy import DEFAULT_POLICY, Policy
from leadflow.sources import publish as pub

LEDGER_DESCRIPTIONS = {
    "lead_id": "Lead identifier as delivered",
    "primary_outcome": "Exclusive outcome: Untouched, Dead-end, Abandoned, Exhausted or Connected",
    "what_happened": "The lead's attempts in time order",
    "next_action_due_at": "When the next expected action falls due (log clock)",
    "next_action_status": "Complete, Not yet due or how overdue the next action is",
    "critical_exception": "The single most urgent problem of the lead, or None",
    "lifecycle_status_should_be": "Status the CRM should hold for the lead",
    "as_of": "Clock the ledger was computed against",
}
DETAIL_DESCRIPTIONS = {
    "attempt_number": "Position of the attempt in its lead's sequence, from 1",
    "what_it_meant": "Contact made, touch without contact, or carrier failure",
    "should_have_triggered": "The process step the attempt should have triggered",
}


def status_writeback(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Leads whose derived lifecycle status differs from what the CRM holds
    (its latest update, else the lead's own status), compared exactly."""
    latest = crm_status_latest(updates).select("lead_id", "crm_status")
    j = ledger.select("lead_id", "crm_status_today", "lifecycle_status_should_be").join(
        latest, "lead_id", "left")
    previous = F.coalesce(F.col("crm_status"), F.col("crm_status_today"))
    return j.where(~F.col("lifecycle_status_should_be").eqNullSafe(previous)).select(
        "lead_id", previous.alias("previous_status"),
        F.col("lifecycle_status_should_be").alias("new_status"))


def append_status_changes(changes: DataFrame, history_root: str, run_at: datetime,
                          run_id: str) -> None:
    """Append changes as status updates stamped ``run_at``. The run's own
    partition is overwritten, so a retried run never writes a change twice."""
    rows = changes.select("lead_id", F.col("new_status").alias("crm_status"),
                          F.lit(run_at).cast("timestamp_ntz").alias("updated_at"),
                          F.lit("sync").alias("updated_by"), F.lit(run_id).alias("run_id"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(history_root))


def _opening(local: Column, policy: Policy) -> Column:
    """Wall time ``local``, or the next opening time if it lies outside the allowed hours."""
    h = F.hour(local)
    opening = F.timestamp_add("HOUR", F.lit(policy.quiet_start), F.date_trunc("day", local).cast("timestamp_ntz"))
    return (F.when(h < policy.quiet_start, opening)
            .when(h >= policy.quiet_end, F.timestamp_add("DAY", F.lit(1), opening))
            .otherwise(local))


def within_local_hours(ts: Column, zone: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Log time ``ts``, moved to the next opening time in ``zone`` if it is outside the allowed hours there."""
    return to_zone(_opening(to_zone(ts, policy.log_timezone, zone), policy), zone, policy.log_timezone)


def reschedule_local(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Move open deadlines outside the lead's allowed local hours to the next
    local opening time (08:00 by default), in the lead's own zone."""
    due, zone = F.col("next_action_due_at"), lead_timezone(F.col("property_zip"), policy)
    local = to_zone(due, policy.log_timezone, zone)
    return ledger.where(due.isNotNull()).select(
        "lead_id", "next_action_due_at", local.alias("local_due_at"),
        within_local_hours(due, zone, policy).alias("rescheduled_due_at"),
        (_opening(local, policy) != local).alias("moved"))


def publish_dashboard_tables(ledger: DataFrame, detail: DataFrame, root: str,
                             version: str) -> DataFrame:
    """Replace the published ledger and attempt detail together; return rows written.

    Both are written before one pointer moves to them, so a reader never
    gets a ledger and a detail of different versions.
    """
    spark = ledger.sparkSession
    counts = []
    for name, df, desc in (("lead_lifecycle_ledger", ledger, LEDGER_DESCRIPTIONS),
                           ("attempt_detail", detail, DETAIL_DESCRIPTIONS)):
        path = pub.write_version(df, f"{root}/{name}", version, desc, look_up_by="lead_id")
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    pub.make_current(spark, root, version)
    return counts[0].unionByName(counts[1])


def published_lead(spark: SparkSession, root: str, lead_id: str) -> DataFrame:
    """One lead and its attempts from the published tables, of which only the rows near it are read."""
    return lead_lookup(pub.read_published(spark, root, "lead_lifecycle_ledger"), pub.read_published(spark, root, "attempt_detail"), lead_id)


def publish_detail_by_date(detail: DataFrame, root: str, version: str) -> DataFrame:
    """Replace the attempt detail that is split by its leads' receipt date, and read it back.

    ``detail`` holds the lead's ``received_at``. A reader who filters
    ``received_date`` opens the files of those dates alone.
    """
    spark = detail.sparkSession
    dated = detail.select(*DETAIL_COLUMNS, F.to_date("received_at").alias("received_date"))
    path = pub.write_version(dated, root, version, DETAIL_DESCRIPTIONS, split_by="received_date")
    pub.make_current(spark, root, version)
    return spark.read.schema(dated.schema).parquet(path)


def load_files(leads: DataFrame, attempts: DataFrame, root: str, version: str) -> DataFrame:
    """Replace the loaded tables under ``root`` and return the loaded leads with their ``attempts_loaded``.

    Rows held back are kept with their reason, and ``load_report`` tells how
    many rows were read and loaded. All tables appear together.
    """
    spark = leads.sparkSession
    accepted, rejected = split_leads(leads)
    known, held = split_attempts(attempts, leads)
    paths = {name: pub.write_version(df, f"{root}/{name}", version) for name, df in (
        ("leads", accepted), ("leads_quarantine", rejected), ("outreach_attempts", known), ("attempts_held", held))}
    loaded = {name: spark.read.parquet(path) for name, path in paths.items()}
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read")).crossJoin(
        loaded[name].agg(F.count(F.lit(1)).alias("rows_loaded"))) for name, df in (("leads", leads), ("outreach_attempts", attempts))]
    pub.write_version(counts[0].unionByName(counts[1]), f"{root}/load_report", version)
    pub.make_current(spark, root, version)
    per_lead = loaded["outreach_attempts"].groupBy("lead_id").agg(F.count(F.lit(1)).alias("attempts_loaded"))
    return loaded["leads"].join(per_lead, "lead_id", "left").fillna(0, ["attempts_loaded"])


def _fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identity of the inputs: file names, sizes and modification times."""
    h = hashlib.sha256()
    for p in paths:
        fs, path, _ = pub._fs(spark, p)
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            h.update(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def log_time(policy: Policy = DEFAULT_POLICY, now: datetime | None = None) -> datetime:
    """The present on the clock of the log and the CRM history, whatever this machine's own zone."""
    return (now or datetime.now(timezone.utc)).astimezone(ZoneInfo(policy.log_timezone)).replace(tzinfo=None)


STAGES = ["leads_loaded", "attempts_loaded", "attempts_held", "ledger_rows",
          "attempt_detail_rows", "status_changes"]


def daily_refresh(spark: SparkSession, leads: DataFrame, attempts: DataFrame, updates: DataFrame,
                  out_root: str, run_date: date, input_paths: list[str],
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Load, build, publish and write back, recording each finished stage.

    Stage records live under ``out_root/runs/<run_date>-<input fingerprint>``;
    a rerun skips finished stages and re-reads their results, so a rerun on
    unchanged input writes nothing new, and a stopped run resumes at the
    first unfinished stage.
    """
    run = f"{run_date.isoformat()}-{_fingerprint(spark, input_paths)}"
    runs = f"{out_root}/runs/{run}"
    done: dict[str, dict] = {}

    def stage(name, action):
        marker = f"{runs}/{name}.json"
        text = pub.read_text(spark, marker)
        if text is None:
            result = action()
            pub.write_text_atomic(spark, marker, json.dumps(result))
            text = json.dumps(result)
        done[name] = json.loads(text)
        return done[name]

    tables = f"{out_root}/tables"

    # Every stage reads this run's own tables, whatever other runs have published since.
    def own(name: str) -> DataFrame:
        return spark.read.parquet(f"{tables}/{name}/v={run}")

    def load_leads_stage():
        accepted, rejected = split_leads(leads)
        pub.write_version(accepted, f"{tables}/leads", run)
        pub.write_version(rejected, f"{tables}/leads_quarantine", run)
        return {"leads_loaded": own("leads").count()}

    def load_attempts_stage():
        accepted, held = split_attempts(attempts, own("leads"))
        pub.write_version(accepted, f"{tables}/outreach_attempts", run)
        pub.write_version(held, f"{tables}/attempts_held", run)
        return {"attempts_loaded": own("outreach_attempts").count(), "attempts_held": own("attempts_held").count()}

    def publish_stage():
        loaded_leads, loaded_attempts = own("leads").drop("phone_e164"), own("outreach_attempts")
        ledger = build_ledger(loaded_leads, loaded_attempts, policy)
        detail = attempt_detail(loaded_leads, loaded_attempts, policy)
        rows = {r["table_name"]: r["rows"] for r in
                publish_dashboard_tables(ledger, detail, f"{out_root}/published", run).collect()}
        return {"ledger_rows": rows["lead_lifecycle_ledger"],
                "attempt_detail_rows": rows["attempt_detail"]}

    def writeback_stage():
        ledger = spark.read.parquet(f"{out_root}/published/lead_lifecycle_ledger/v={run}")
        history, known = f"{out_root}/crm_history", updates
        if pub.exists(spark, history):
            # What earlier runs sent counts as known to the CRM.
            sent = spark.read.parquet(history).where(F.col("run_id") != run)
            known = updates.unionByName(sent.select(updates.columns))
        path = f"{out_root}/writeback/{run}"
        status_writeback(ledger, known).write.mode("overwrite").parquet(path)
        changes = spark.read.parquet(path)
        append_status_changes(changes, history, log_time(policy), run)
        return {"status_changes": changes.count()}

    stage("load_leads", load_leads_stage)
    stage("load_attempts", load_attempts_stage)
    stage("publish", publish_stage)
    stage("writeback", writeback_stage)
    merged = {k: v for d in done.values() for k, v in d.items()}
    return spark.createDataFrame([(s, int(merged[s])) for s in STAGES], "stage string, rows bigint")
