"""Reusable DataFrame-to-DataFrame transformations. None of them reads a table."""
