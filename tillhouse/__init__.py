"""Tillhouse: a retail sales warehouse on Spark, from file ingestion to marts and reports."""
