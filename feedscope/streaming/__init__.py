"""Structured Streaming jobs: the live queries over posts, snapshots and feed lines."""
