"""Readers and writers for landed and stored tables."""
