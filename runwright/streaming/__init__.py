"""Structured Streaming forms of the run-tracking operators."""
