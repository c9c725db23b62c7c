"""Dashboard reports over the ledger and the attempt detail.

Fixed-label reports (outcomes, exceptions, flags) aggregate every label in
one pass with ``count_if`` and unpivot the single row, so labels with no
leads still appear and no label table is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadflow.functions import classify as C
from leadflow.operators.ordering import rank_rows
from leadflow.operators.rollup import distinct_attempts

OVERDUE = ("Overdue", "Overdue 1h+", "Overdue 24h+")
RISK_FLAGS = ("flag_late_first_touch", "flag_duplicate_journey", "flag_repeat_lead",
              "flag_consent_violation", "flag_contact_after_connect", "flag_quiet_hours_risk",
              "flag_unusable_contact")


def _label_counts(df: DataFrame, column: Column, labels, name: str, count_name: str) -> DataFrame:
    """One row per label, counts from one aggregate pass, zero included."""
    aggs = [F.count_if(column == lab).alias(f"_c{i}") for i, lab in enumerate(labels)]
    pairs = ", ".join(f"'{lab}', _c{i}" for i, lab in enumerate(labels))
    return df.agg(*aggs).selectExpr(f"stack({len(labels)}, {pairs}) AS ({name}, {count_name})")


def outcome_distribution(ledger: DataFrame) -> DataFrame:
    counts = _label_counts(ledger, F.col("primary_outcome"), C.OUTCOMES, "primary_outcome", "leads")
    total = F.sum("leads").over(Window.partitionBy())
    return counts.select("primary_outcome", F.col("leads").cast("bigint").alias("leads"),
                         F.try_divide(F.col("leads"), total).alias("share"))


def exception_breakdown(ledger: DataFrame) -> DataFrame:
    return _label_counts(ledger, F.col("critical_exception"), C.EXCEPTIONS,
                         "critical_exception", "leads")


def risk_flag_counts(ledger: DataFrame) -> DataFrame:
    aggs = [F.count_if(F.col(f)).alias(f) for f in RISK_FLAGS]
    return ledger.agg(*aggs).unpivot([], list(RISK_FLAGS), "flag", "leads")


def stage_by_action_status(ledger: DataFrame) -> DataFrame:
    s = F.col("next_action_status")
    names = ["complete", "not_yet_due", "overdue", "overdue_1h", "overdue_24h"]
    return ledger.groupBy("current_stage").agg(
        *[F.count_if(s == lab).alias(n) for n, lab in zip(names, C.ACTION_STATUSES)])


QUEUE_COLUMNS = ["lead_id", "current_stage", "critical_exception", "what_happened",
                 "next_expected_action", "next_action_due_at", "hours_overdue",
                 "likely_investigation_area"]


def exception_queue(ledger: DataFrame, limit: int | None = None) -> DataFrame:
    """Every overdue lead, oldest deadline first, ranked with a distributed sort."""
    overdue = ledger.where(F.col("next_action_status").isin(*OVERDUE)).select(*QUEUE_COLUMNS)
    ranked = rank_rows(overdue, [F.col("next_action_due_at").asc(), F.col("lead_id").asc()],
                       "queue_rank").select("queue_rank", *QUEUE_COLUMNS)
    return ranked.where(F.col("queue_rank") <= limit) if limit is not None else ranked


VIEW_COLUMNS = ["lead_id", "expected_cadence", "what_happened", "sla_status",
                "next_action_status", "hours_overdue", "next_expected_action",
                "likely_investigation_area", "crm_status_today", "lifecycle_status_should_be"]


def ledger_view(ledger: DataFrame, sort_by: str | None = None, ascending: bool = True) -> DataFrame:
    view = ledger.select(*VIEW_COLUMNS)
    if sort_by is None:
        return view
    if sort_by not in VIEW_COLUMNS:
        raise ValueError(f"cannot sort by {sort_by!r}")
    key = F.col(sort_by).asc_nulls_first() if ascending else F.col(sort_by).desc_nulls_last()
    return view.orderBy(key, F.col("lead_id").asc())


def normalize_lead_id(text: str) -> str:
    t = text.strip()
    return f"L-{t}" if t.isdigit() else t


def busiest_lead(leads: DataFrame, attempts: DataFrame) -> str | None:
    """The lead with the most attempts, then the smallest id; None without leads."""
    counts = distinct_attempts(attempts).groupBy("lead_id").agg(F.count(F.lit(1)).alias("n"))
    row = leads.select("lead_id").join(counts, "lead_id", "left").orderBy(F.desc_nulls_last("n"), "lead_id").first()
    return row and row.lead_id


def lead_lookup(ledger: DataFrame, detail: DataFrame, lead_id: str) -> DataFrame:
    wanted = normalize_lead_id(lead_id)
    lead = ledger.where(F.col("lead_id") == wanted).select(
        "lead_id", "primary_outcome", "what_happened", "next_expected_action", "next_action_status")
    steps = detail.where(F.col("lead_id") == wanted).select(
        "lead_id", "attempt_number", "attempt_id", "channel", "status", "attempted_at", "what_it_meant")
    return lead.join(steps, "lead_id", "left").select(
        "lead_id", "primary_outcome", "what_happened", "next_expected_action", "next_action_status",
        "attempt_number", "attempt_id", "channel", "status", "attempted_at", "what_it_meant")


def status_drift(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("crm_status_today", "lifecycle_status_should_be").agg(
        F.count(F.lit(1)).alias("leads"))


def failure_by_consent(ledger: DataFrame) -> DataFrame:
    o = F.col("primary_outcome")
    return ledger.groupBy("sms_consent").agg(
        F.count(F.lit(1)).alias("leads"),
        F.try_divide(F.count_if(F.col("outcome_group") == C.GROUP_FAILURE), F.count(F.lit(1)))
        .alias("process_failure_rate"),
        *[F.count_if(o == lab).alias(n) for n, lab in
          zip(["untouched", "dead_end", "abandoned", "exhausted", "connected"], C.OUTCOMES)])


def outcome_owner(ledger: DataFrame) -> DataFrame:
    return ledger.select("lead_id", "primary_outcome",
                         C.outcome_owner(F.col("primary_outcome")).alias("outcome_owner"))


def quality_flags(ledger_with_facts: DataFrame, ops_start: int = 7, ops_end: int = 21) -> DataFrame:
    """``ledger_with_facts`` is the ledger keeping phone, email, consent_sms,
    status and log_hours (the log-clock hour mask of the lead's attempts)."""
    from leadflow.functions.attempts import outside_hours
    from leadflow.functions.contacts import valid_phone
    col = F.col
    return ledger_with_facts.select(
        "lead_id",
        (~valid_phone(col("phone"))).alias("flag_invalid_phone"),
        col("consent_sms").isNull().alias("flag_consent_unknown"),
        col("email").isNull().alias("flag_missing_email"),
        ((col("status") == "new") & (col("attempts") > 0)).alias("flag_status_stale"),
        outside_hours(F.coalesce(col("log_hours"), F.lit(0)), ops_start, ops_end)
        .alias("flag_outside_ops_hours"))


def journey_frequency(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Top-k journeys: a partial count per journey, then a distributed top-k
    (each task keeps k rows); the final rank runs over those k rows only."""
    top = (ledger.groupBy(F.col("what_happened").alias("journey")).agg(F.count(F.lit(1)).alias("leads"))
           .orderBy(F.col("leads").desc(), F.col("journey").asc()).limit(k))
    w = Window.orderBy(F.col("leads").desc(), F.col("journey").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "journey", "leads")


def touch_histogram(ledger: DataFrame) -> DataFrame:
    return (ledger.where((F.col("reachable_attempts") > 0) & F.col("first_connect_at").isNull())
            .groupBy(F.col("reachable_attempts").alias("touches")).agg(F.count(F.lit(1)).alias("leads")))


def consent_violation_split(ledger: DataFrame) -> DataFrame:
    return (ledger.where(F.col("flag_consent_violation")).groupBy("sms_consent")
            .agg(F.count(F.lit(1)).alias("leads"), F.sum("texts").cast("bigint").alias("texts")))


def outcome_spread(ledger: DataFrame) -> DataFrame:
    """Distinct agents and partners per outcome, from one pass over the ledger:
    leads are counted per combination, then both columns' distinct values together."""
    combined = ledger.groupBy("primary_outcome", "agent_id", "source").agg(F.count(F.lit(1)).alias("n"))
    return combined.groupBy("primary_outcome").agg(
        F.sum("n").alias("leads"), F.count_distinct("agent_id").alias("agents"), F.count_distinct("source").alias("sources"))


def reconciliation_funnel(ledger: DataFrame) -> DataFrame:
    col = F.col
    per = ledger.groupBy("source").agg(
        F.count(F.lit(1)).alias("received"), F.count_if(col("attempts") > 0).alias("attempted"),
        F.count_if(col("reachable_attempts") > 0).alias("reached"),
        F.count_if(col("first_connect_at").isNotNull()).alias("connected"),
        F.sum("attempts").cast("bigint").alias("attempts_logged"))
    counts = ["received", "attempted", "reached", "connected", "attempts_logged"]
    total = per.agg(*[F.sum(c).alias(c) for c in counts]).select(
        F.lit(None).cast("string").alias("source"), *counts).fillna(0)
    both = per.unionByName(total)
    return both.select(
        "source", *[col(c).cast("bigint").alias(c) for c in counts[:4]],
        (col("received") - col("attempted")).cast("bigint").alias("lost_before_attempt"),
        (col("attempted") - col("reached")).cast("bigint").alias("lost_before_reach"),
        (col("reached") - col("connected")).cast("bigint").alias("not_connected"),
        col("attempts_logged").cast("bigint").alias("attempts_logged"))


def touch_latency_by_source(ledger: DataFrame) -> DataFrame:
    m = F.col("minutes_to_first_touch")
    b = F.col("first_touch_bucket")
    return ledger.groupBy("source").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("flag_late_first_touch")).alias("late"),
        F.min(m).alias("min_minutes"), F.median(m).cast("double").alias("median_minutes"),
        F.max(m).alias("max_minutes"),
        *[F.count_if(b == lab).alias(f"bucket_{i + 1}") for i, lab in enumerate(C.BUCKETS)])


def approx_first_touch_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-partner p50/p90/p99 with ``percentile_approx`` (a mergeable sketch:
    partial aggregation, bounded memory). Rank error is at most n/accuracy."""
    m = F.col("minutes_to_first_touch")
    q = F.percentile_approx(m, [0.5, 0.9, 0.99], accuracy)
    return (ledger.where(m.isNotNull()).groupBy("source")
            .agg(F.count(F.lit(1)).alias("touched_leads"), q.alias("_q"))
            .select("source", "touched_leads", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def approx_distinct_people_by_source(people: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per partner, capped by the exact lead count."""
    return people.groupBy("source").agg(
        F.count(F.lit(1)).alias("leads"),
        F.approx_count_distinct("phone_e164", rsd).alias("_approx")).select(
        "source", "leads", F.least(F.col("_approx"), F.col("leads")).cast("bigint").alias("approx_people"))


def send_eligibility(ledger_with_facts: DataFrame) -> DataFrame:
    """Two rows per lead (call, sms): allowed, or the first blocking reason."""
    col = F.col
    channel = F.explode(F.array(F.lit("call"), F.lit("sms"))).alias("channel")
    df = ledger_with_facts.select("lead_id", "first_connect_at", "consent_sms", "consent_call",
                                  "terminal_sms_errors", channel)
    reason = (F.when(col("first_connect_at").isNotNull(), F.lit("connected"))
              .when((col("channel") == "sms") & ~col("consent_sms").eqNullSafe(True), F.lit("no_sms_consent"))
              .when((col("channel") == "sms") & (col("terminal_sms_errors") > 0), F.lit("terminal_sms_error"))
              .when((col("channel") == "call") & col("consent_call").eqNullSafe(False), F.lit("no_call_consent")))
    return df.select("lead_id", "channel", reason.isNull().alias("allowed"), reason.alias("skip_reason"))


SELECTED_LEAD_COLUMNS = ["lead_id", "source", "received_date", "sms_consent", "primary_outcome", "next_action_status",
                         "critical_exception", "next_expected_action"]
SELECTED_ATTEMPT_COLUMNS = ["attempt_id", "attempt_number", "attempted_at", "channel", "agent_id", "status",
                            "minutes_since_received", "what_it_meant", "should_have_triggered", "lead_local_hour",
                            "outside_quiet_hours", "sms_without_consent", "after_connect"]


def with_attempt_history(selected: DataFrame, detail: DataFrame) -> DataFrame:
    """Leads of the ledger, each with all its attempts; one row without attempt values if it has none."""
    return selected.select(*SELECTED_LEAD_COLUMNS).join(
        detail.select("lead_id", *SELECTED_ATTEMPT_COLUMNS), "lead_id", "left")
