"""Pre-load data quality checks, and audits for issues that key constraints do not prevent."""
