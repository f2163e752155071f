"""Detection of exact duplicates, near-duplicates and repeated passages."""
