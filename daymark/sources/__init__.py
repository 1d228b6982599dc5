"""Readers for schema-validated Parquet tables, relational databases and small files."""
