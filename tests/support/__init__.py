"""Synthetic test data builders and result comparison helpers."""
