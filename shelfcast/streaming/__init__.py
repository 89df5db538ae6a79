"""Restartable streaming queries that incrementally update stored tables and reports."""
