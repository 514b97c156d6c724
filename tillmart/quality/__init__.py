"""Data quality checks, feed contracts, reconciliation and monitoring."""
