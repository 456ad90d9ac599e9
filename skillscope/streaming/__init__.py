"""Incremental loads as Structured Streaming queries with checkpointed progress."""
