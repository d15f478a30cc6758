"""Streaming jobs that update lake tables as source Parquet files arrive in a landing directory."""
