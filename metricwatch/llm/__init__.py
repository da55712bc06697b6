"""Operators for preparing language-model training text: filtering, deduplication, scoring and packing."""
