"""Scheduled jobs that orchestrate the data marts."""
