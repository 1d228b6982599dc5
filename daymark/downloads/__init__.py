"""App download counters, stored as JSON strings in the snapshots."""
