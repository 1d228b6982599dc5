"""The daily growth report: its four sections, their variants, backfills and publication."""
