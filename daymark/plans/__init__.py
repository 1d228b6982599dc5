"""End-to-end pipelines that connect sources, jobs and sinks: the daily run, extracts and loads."""
