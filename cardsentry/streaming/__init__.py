"""Structured Streaming jobs: scoring, persistence and live panels."""
