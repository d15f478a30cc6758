"""Batch jobs that move data between zones, and the daily pipeline that orchestrates them."""
