"""Tillmart: a retail data platform on Spark, from raw file ingestion to governed data marts."""
