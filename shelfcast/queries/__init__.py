"""Predefined queries over a directory of tables. Each is a function taking (spark, sf_dir)."""
