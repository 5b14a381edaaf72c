"""Declared schemas, table readers and landing jobs."""
