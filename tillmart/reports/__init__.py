"""Dashboards and reports for head office and store managers."""
