"""Composed jobs: the ledger, metrics, reports, diagnostics, ingest and controls."""
