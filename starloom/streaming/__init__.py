"""Structured Streaming loads over log files as they arrive."""
