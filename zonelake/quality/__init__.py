"""Data quality checks: profiling, validation and report reconciliation."""
