"""Structured Streaming jobs over the lead event stream."""
