"""Structured Streaming jobs: continuous staging, linking and running counts."""
