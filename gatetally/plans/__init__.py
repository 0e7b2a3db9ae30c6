"""Lazy DataFrame transformations that define the derived tables."""
