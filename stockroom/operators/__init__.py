"""Reusable relational operators and the cleaning of raw extracts."""
