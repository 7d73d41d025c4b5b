"""Structured Streaming jobs that keep retail tables and counters current."""
