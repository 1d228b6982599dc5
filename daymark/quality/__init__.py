"""Data quality checks for unconstrained source tables and the report metrics derived from them."""
