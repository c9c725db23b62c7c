"""Stretches of days on which a partner's leads failed clearly more often than on the rest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from leadflow.functions.classify import GROUP_FAILURE

_RESULT = ("source string, first_day date, last_day date, leads bigint, failures bigint, "
           "failure_rate double, rest_failure_rate double, score double")
#: Scores that differ by less than this share are equal.
EQUAL = 1e-9


def clearest_stretch(days: pd.DataFrame) -> pd.DataFrame:
    """The stretch of one partner's ``days`` (day, leads, failures) with the highest score, or no row.

    The score is the squared difference of the failure rates inside and
    outside, weighted by how many leads both rest on. All stretches that
    begin on one day are scored at once, so memory grows with the number of
    days alone.
    """
    days = days.sort_values("day", ignore_index=True)
    n, f = (np.concatenate([[0], np.cumsum(days[c].to_numpy(np.int64))]) for c in ("leads", "failures"))
    total, failed = int(n[-1]), int(f[-1])

    def scores(first: int) -> np.ndarray:
        inside, bad = n[first + 1:] - n[first], f[first + 1:] - f[first]
        outside = total - inside
        with np.errstate(divide="ignore", invalid="ignore"):
            gap = bad / inside - (failed - bad) / outside
            return np.where((outside > 0) & (gap > 0), inside * outside / total * gap ** 2, 0.0)

    best = max((scores(i).max() for i in range(len(days))), default=0.0)
    if best <= 0:
        return pd.DataFrame(columns=[c.split()[0] for c in _RESULT.split(", ")])
    first, last = next((i, i + int(hits[0])) for i in range(len(days)) if len(hits := np.flatnonzero(scores(i) >= best * (1 - EQUAL))))
    inside, bad = int(n[last + 1] - n[first]), int(f[last + 1] - f[first])
    return pd.DataFrame([{
        "source": days["source"][0], "first_day": days["day"][first], "last_day": days["day"][last], "leads": inside, "failures": bad,
        "failure_rate": bad / inside, "rest_failure_rate": (failed - bad) / (total - inside), "score": float(scores(first)[last - first])}])


def incident_windows(ledger: DataFrame) -> DataFrame:
    """Per partner, the stretch of receipt days that most clearly failed more often than the others.

    Leads whose next action is not yet due are left out, as they cannot
    have failed. Spark counts leads by partner and day; one partner's days,
    a row each, are then searched together.
    """
    judged = ledger.where((F.col("next_action_status") != "Not yet due") & F.col("received_date").isNotNull())
    days = judged.groupBy("source", F.col("received_date").alias("day")).agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("outcome_group") == GROUP_FAILURE).alias("failures"))
    return days.groupBy("source").applyInPandas(clearest_stretch, _RESULT)
