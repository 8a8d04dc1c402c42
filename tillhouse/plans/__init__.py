"""Warehouse load jobs (ingestion, staging, dimensions, facts and marts) and their audit logging."""
