"""Typed table reads, Parquet and CSV scans and sinks, and landed CSV parsing."""
