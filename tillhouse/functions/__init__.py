"""Column expressions for parsing feed values, validation rules, hashes, measures and date keys."""
