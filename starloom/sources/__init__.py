"""Readers and writers: input tables, CSV deliveries and published table versions."""
