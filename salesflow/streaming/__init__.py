"""Structured Streaming jobs: the continuous sales report and topic consumers and publishers."""
