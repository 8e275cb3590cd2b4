"""Validation of raw CSV exports and ingestion into typed tables."""
