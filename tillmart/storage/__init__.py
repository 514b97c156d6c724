"""Parquet tables with atomic commits, merge operations and shared scratch space."""
