"""Governing metrics over the ledger.

Each metric is an aggregate ``Column`` so it works over the whole ledger or
under any ``groupBy``. Rates are fractions computed as count over count,
NULL when the denominator is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadflow.functions.classify import CONNECTED, GROUP_FAILURE
from leadflow.functions.time import minutes_between, rounded

KPI_COLUMNS = ["leads", "handling_success_rate", "process_failure_rate", "sla_attainment",
               "cadence_completion", "connect_rate", "critical_exceptions"]


def _share(predicate: Column) -> Column:
    return F.try_divide(F.count_if(predicate), F.count(F.lit(1)))


def handling_success_rate() -> Column:
    return _share(F.col("handling_success")).alias("handling_success_rate")


def process_failure_rate() -> Column:
    return _share(F.col("outcome_group") == GROUP_FAILURE).alias("process_failure_rate")


def sla_attainment() -> Column:
    return _share(F.col("sla_status") == "Met").alias("sla_attainment")


def cadence_completion() -> Column:
    return F.try_divide(F.count_if(F.col("cadence_complete")),
                        F.count_if(F.col("cadence_eligible"))).alias("cadence_completion")


def connect_rate() -> Column:
    return _share(F.col("primary_outcome") == CONNECTED).alias("connect_rate")


def critical_exceptions() -> Column:
    """Leads with an exception; NULL over no rows, like a SQL ``sum``."""
    return F.sum(F.col("is_critical_exception").cast("bigint")).alias("critical_exceptions")


def kpi_aggregates() -> list[Column]:
    return [F.count(F.lit(1)).alias("leads"), handling_success_rate(), process_failure_rate(),
            sla_attainment(), cadence_completion(), connect_rate(), critical_exceptions()]


def kpi_summary(ledger: DataFrame) -> DataFrame:
    return ledger.agg(*kpi_aggregates())


def filter_ledger(ledger: DataFrame, sources=None, received_from=None, received_to=None,
                  outcomes=None, action_statuses=None, consent_labels=None,
                  lead_ids=None) -> DataFrame:
    """Dashboard selection over a ledger already built from all input, so the
    clock and the duplicate flags are those of the whole population."""
    cond = F.lit(True)
    col = F.col
    if sources is not None:
        cond &= col("source").isin(list(sources))
    if received_from is not None:
        cond &= col("received_date") >= F.lit(received_from)
    if received_to is not None:
        cond &= col("received_date") <= F.lit(received_to)
    if outcomes is not None:
        cond &= col("primary_outcome").isin(list(outcomes))
    if action_statuses is not None:
        cond &= col("next_action_status").isin(list(action_statuses))
    if consent_labels is not None:
        cond &= col("sms_consent").isin(list(consent_labels))
    if lead_ids is not None:
        cond &= col("lead_id").isin(list(lead_ids))
    return ledger.where(cond)


def filtered_kpi_summary(ledger: DataFrame, **filters) -> DataFrame:
    return kpi_summary(filter_ledger(ledger, **filters))


def _from_counts(df: DataFrame, group: list[str]) -> DataFrame:
    col = F.col
    return df.select(
        *group, col("leads"),
        F.try_divide(col("_hs"), col("leads")).alias("handling_success_rate"),
        F.try_divide(col("_pf"), col("leads")).alias("process_failure_rate"),
        F.try_divide(col("_met"), col("leads")).alias("sla_attainment"),
        F.try_divide(col("_cc"), col("_ce")).alias("cadence_completion"),
        F.try_divide(col("_con"), col("leads")).alias("connect_rate"),
        col("critical_exceptions"))


def partner_scorecard(ledger: DataFrame) -> DataFrame:
    """The six metrics per partner plus a total row (source NULL).

    Per-partner counts are aggregated once; the total row sums those few
    rows instead of scanning the ledger again.
    """
    col = F.col
    per = ledger.groupBy("source").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(col("handling_success")).alias("_hs"),
        F.count_if(col("outcome_group") == GROUP_FAILURE).alias("_pf"),
        F.count_if(col("sla_status") == "Met").alias("_met"),
        F.count_if(col("cadence_complete")).alias("_cc"),
        F.count_if(col("cadence_eligible")).alias("_ce"),
        F.count_if(col("primary_outcome") == CONNECTED).alias("_con"),
        F.sum(col("is_critical_exception").cast("bigint")).alias("critical_exceptions"))
    sums = [F.sum(c).alias(c) for c in ["leads", "_hs", "_pf", "_met", "_cc", "_ce", "_con",
                                         "critical_exceptions"]]
    total = per.agg(*sums).select(F.lit(None).cast("string").alias("source"), "*").fillna(
        0, subset=["leads", "_hs", "_pf", "_met", "_cc", "_ce", "_con"])
    return _from_counts(per.unionByName(total), ["source"])


def daily_kpi_trend(ledger: DataFrame) -> DataFrame:
    col = F.col
    return ledger.groupBy("received_date", "source").agg(
        F.count(F.lit(1)).alias("leads"), handling_success_rate(), process_failure_rate(),
        sla_attainment(), connect_rate(),
        F.count_if(col("next_action_status").startswith("Overdue")).alias("overdue_leads"))


def promise_kept_rate(ledger: DataFrame) -> DataFrame:
    col = F.col
    kept = (col("handling_success") & ~col("flag_consent_violation")
            & ~col("flag_contact_after_connect") & ~col("flag_duplicate_journey"))
    return ledger.agg(F.count(F.lit(1)).alias("leads"), F.count_if(kept).alias("promises_kept"),
                      F.try_divide(F.count_if(kept), F.count(F.lit(1))).alias("promise_kept_rate"))


def coverage_rate(ledger: DataFrame) -> DataFrame:
    covered = F.col("reachable_attempts") > 0
    return ledger.agg(F.count(F.lit(1)).alias("leads"), F.count_if(covered).alias("covered"),
                      F.try_divide(F.count_if(covered), F.count(F.lit(1))).alias("coverage"))


def median_first_touch(ledger: DataFrame) -> DataFrame:
    """Exact medians; the values are whole minutes with few distinct values,
    so the exact percentile keeps a small value-count map per task."""
    m = F.col("minutes_to_first_touch")
    return ledger.where(m.isNotNull()).agg(
        F.count(F.lit(1)).alias("touched_leads"),
        F.median(m).cast("double").alias("median_minutes"),
        F.median(F.when(F.col("sla_status") == "Met", m)).cast("double").alias("median_minutes_met"))


def texts_per_connect(ledger: DataFrame) -> DataFrame:
    connected = F.count_if(F.col("primary_outcome") == CONNECTED)
    return ledger.agg(F.coalesce(F.sum("texts"), F.lit(0)).cast("bigint").alias("texts"),
                      connected.alias("connected_leads"),
                      F.try_divide(F.sum("texts"), connected).alias("texts_per_connect"))


def duplicate_person_rate(persons: DataFrame) -> DataFrame:
    dup = F.col("leads_for_person") >= 2
    return persons.agg(F.count(F.lit(1)).alias("people"), F.count_if(dup).alias("duplicate_people"),
                       F.try_divide(F.count_if(dup), F.count(F.lit(1))).alias("duplicate_person_rate"))


DUPLICATE_PERSON_RATE_SQL = """
WITH p AS (
  SELECT '+1' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS k, count(DISTINCT lead_id) AS n
  FROM leads GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS people, CAST(count_if(n >= 2) AS BIGINT) AS duplicate_people,
  count_if(n >= 2) / count(*) AS duplicate_person_rate FROM p"""


def connect_curve(ledger: DataFrame) -> DataFrame:
    """Per partner, and over all (``source`` NULL), the share of leads connected within so many minutes.

    A lead that is not connected yet counts as at risk for as long as it has
    been followed (Kaplan-Meier), so recent leads do not lower the curve.
    """
    col = F.col
    end = F.coalesce("first_connect_at", "as_of")
    minutes = F.greatest(rounded(minutes_between(col("received_at"), end), "bigint"), F.lit(0))
    times = (ledger.where(col("received_at") <= col("as_of")).groupBy("source", minutes.alias("minutes"))
             .agg(F.count(F.lit(1)).alias("leads"), F.count("first_connect_at").alias("connected")))
    times = (times.select(F.explode(F.array(F.struct("source", F.lit(False).alias("whole")), F.struct(F.lit(None).alias("source"), F.lit(True).alias("whole"))))
                          .alias("of"), "minutes", "leads", "connected")
             .groupBy("of.whole", "of.source", "minutes").agg(F.sum("leads").alias("leads"), F.sum("connected").alias("connected")))
    # Both totals run from the first row on. A frame that ends at the last row would be summed anew for every row.
    so_far, curve = (Window.unboundedPreceding, Window.currentRow), Window.partitionBy("whole", "source")
    at_risk = F.sum("leads").over(curve.orderBy(col("minutes").desc()).rowsBetween(*so_far))
    lost = F.product(1 - col("connected") / col("at_risk")).over(curve.orderBy("minutes").rowsBetween(*so_far))
    return (times.withColumn("at_risk", at_risk).withColumn("connected_share", 1 - lost).where("connected > 0")
            .select("source", "minutes", "at_risk", "connected", "connected_share"))
