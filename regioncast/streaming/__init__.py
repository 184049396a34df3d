"""Structured Streaming jobs: continuous trip cleaning and live regional bucket counts."""
