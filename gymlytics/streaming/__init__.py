"""Incremental versions of the order jobs on Structured Streaming."""
