"""Load landing zone files into raw tables, or query them in place."""
