"""Data quality checks and diagnostics for landed and stored data."""
