"""Sinks for result folders, updatable tables and the catalog-registered snapshot history.

No sink overwrites or deletes a file. New data is written to a new folder and becomes visible
atomically, so readers still see the previous state if a job fails midway.
"""
