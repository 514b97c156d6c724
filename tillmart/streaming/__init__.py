"""Structured Streaming jobs and change feeds."""
