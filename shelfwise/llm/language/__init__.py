"""Span-level language identification."""
