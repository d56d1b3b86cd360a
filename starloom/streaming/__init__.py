"""Structured Streaming jobs that keep stored tables up to date as rows arrive.

Changes can be duplicated or arrive days late, and late data must not be dropped, so there are no
watermarks. Every job produces the same tables regardless of batch boundaries and arrival order.
"""
