"""Structured Streaming jobs that keep current-state tables."""
