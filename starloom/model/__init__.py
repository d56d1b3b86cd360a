"""Definitions of the staging, operational and warehouse tables."""
