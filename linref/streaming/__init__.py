"""Structured Streaming jobs that keep the outputs current as feeds arrive."""
