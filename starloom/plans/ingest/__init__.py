"""Ingest CSV deliveries and load them into a warehouse."""
