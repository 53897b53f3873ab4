"""Structured Streaming jobs: continuous translation, monitors, compaction and the service."""
