"""Readers and writers: explicit-schema scans, CSV loads, table publishing."""
