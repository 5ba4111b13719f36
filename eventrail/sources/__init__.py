"""Readers and writers for keyed record topics, on tables and streams."""
