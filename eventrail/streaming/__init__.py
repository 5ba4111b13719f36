"""Structured Streaming versions of the router, its audits and the keyed-state jobs."""
