"""Daily snapshot history of the key/value table: ingestion, maintenance and queries."""
