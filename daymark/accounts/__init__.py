"""Ingestion, deduplication and registration trends for the accounts table."""
