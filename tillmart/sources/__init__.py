"""Data sources: feed definitions, the landing zone, raw tables and seed lists."""
