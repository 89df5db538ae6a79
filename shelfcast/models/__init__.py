"""Regression trees, forests and boosted trees on target-encoded ids."""
