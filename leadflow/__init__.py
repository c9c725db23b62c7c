"""leadflow: lead follow-up analytics on Spark.

From a table of sales leads and a log of calls and texts, leadflow builds a
ledger with one row per lead (what should have happened, what did, what is
late or non-compliant, what comes next) and, on top of it, service-level
metrics, partner reports, data-quality diagnostics, ingest controls for raw
partner files, and Structured Streaming jobs for the live event stream.

Every job is a function from DataFrames to DataFrames; nothing is collected
to the driver.
"""

from leadflow.policy import DEFAULT_POLICY, Policy

__all__ = ["DEFAULT_POLICY", "Policy"]
