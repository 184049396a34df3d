"""Whole jobs: compositions of operators over the trip and model tables, and the staged forecast run."""
