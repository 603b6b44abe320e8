"""Structured Streaming jobs: results upserts and live running order."""
