"""Data quality checks and audits for every layer. They report issues but never fail a load."""
