"""Readers, ingestion jobs and table contracts for the CI tables."""
