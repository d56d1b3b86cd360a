"""Change tracking for operational tables: audit timestamps, extracts, history and aggregates."""
