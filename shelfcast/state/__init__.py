"""Persistent, crash-safe state that is updated incrementally in batches."""
