"""Reusable, skew-resistant DataFrame transformations."""
