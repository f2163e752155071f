"""Purchasing jobs: what to order, when it is needed and when it will arrive."""
