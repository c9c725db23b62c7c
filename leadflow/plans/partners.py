"""Partners compared: people that several of them delivered, and what became of the lines they sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadflow.functions.attempts import is_connect
from leadflow.functions.contacts import valid_phone
from leadflow.operators.people import leads_with_person
from leadflow.plans.ingest import ingest_lead_deliveries, line_findings
from leadflow.policy import DEFAULT_POLICY, Policy


def partner_overlap(leads: DataFrame, attempts: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per pair of partners, the people both delivered, who was first, and who was worked or reached twice.

    People are valid normalized phones. Leads are first summed up per person
    and partner, so a person gives as many rows as it has partners.
    """
    col = F.col
    worked = attempts.groupBy("lead_id").agg(
        F.max(is_connect(col("status"), policy.connect_statuses)).alias("connected"))
    people = (leads_with_person(leads).where(valid_phone(col("phone"))).join(worked, "lead_id", "left")
              .groupBy("phone_e164", "source").agg(
                  F.min("received_at").alias("first"), F.max(col("connected").isNotNull()).alias("attempted"),
                  F.max(F.coalesce("connected", F.lit(False))).alias("connected")))
    partners = people.groupBy("phone_e164").agg(F.sort_array(F.collect_list(F.struct("source", "first", "attempted", "connected"))).alias("p"))
    pairs = F.flatten(F.transform("p", lambda a, i: F.transform(
        F.slice("p", i + 2, F.size("p")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    shared = partners.where(F.size("p") > 1).select(F.inline(pairs)).groupBy(
        col("a.source").alias("source_a"), col("b.source").alias("source_b")).agg(
        F.count(F.lit(1)).alias("shared_people"),
        F.count_if(col("a.first") < col("b.first")).alias("a_first"), F.count_if(col("a.first") > col("b.first")).alias("b_first"),
        F.count_if(col("a.first") == col("b.first")).alias("same_time"),
        F.count_if(col("a.attempted") & col("b.attempted")).alias("both_attempted"),
        F.count_if(col("a.connected") & col("b.connected")).alias("both_connected"))
    totals = people.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        shared = shared.join(totals.select(col("source").alias(f"source_{side}"), col("n").alias(f"n_{side}")), f"source_{side}")
    return shared.select(
        "source_a", "source_b", "shared_people", "a_first", "b_first", "same_time", "both_attempted", "both_connected",
        (col("shared_people") / col("n_a")).alias("share_of_a"), (col("shared_people") / col("n_b")).alias("share_of_b"))


def intake_reconciliation(manifests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per partner and day, what became of every line that the partner announced or delivered.

    Each landed line is quarantined, dropped as a retry or loaded. Missing
    and unannounced lines are counted per batch and never offset each other.
    """
    col = F.col
    batch = ["source", "batch_id"]
    announced = manifests.groupBy(*batch).agg(F.max(F.struct("sent_at", "expected_rows")).alias("manifest"))
    valid = F.size("_rules") == 0
    landed = line_findings(deliveries).groupBy(*batch).agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(valid).alias("valid"), F.min("landed_at").alias("landed_at"))
    leads, repeated_ids = ingest_lead_deliveries(deliveries)
    kept = (leads.select(*batch, F.lit(1).alias("loaded"), F.lit(0).alias("held"))
            .unionByName(repeated_ids.select(*batch, F.lit(0).alias("loaded"), F.lit(1).alias("held")))
            .groupBy(*batch).agg(F.sum("loaded").alias("loaded"), F.sum("held").alias("held")))
    counts = ["announced", "landed", "valid", "loaded", "held"]
    batches = (announced.join(landed.join(kept, batch, "left"), batch, "full_outer")
               .withColumn("announced", col("manifest.expected_rows")).fillna(0, counts))
    return batches.groupBy("source", F.to_date(F.coalesce("landed_at", "manifest.sent_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("batches"), F.sum("announced").alias("announced"), F.sum("landed").alias("landed"),
        F.sum(F.greatest(col("announced") - col("landed"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(col("landed") - col("announced"), F.lit(0))).alias("unannounced"),
        F.sum(col("landed") - col("valid") + col("held")).alias("quarantined"),
        F.sum(col("valid") - col("loaded") - col("held")).alias("retries"), F.sum("loaded").alias("loaded"))
