"""Structured Streaming jobs: continuous labelling, landed-feed ingestion and label upkeep."""
