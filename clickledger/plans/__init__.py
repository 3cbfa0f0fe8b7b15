"""Skew-resistant query patterns shared by multiple operators."""
