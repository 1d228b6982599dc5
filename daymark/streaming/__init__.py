"""Structured Streaming jobs that update stored metrics as Parquet files arrive.

Files may arrive out of order, and late data is never dropped. Each job stores its checkpoint next
to its tables, so a restart on the same directory resumes without data loss or duplicates.
"""
