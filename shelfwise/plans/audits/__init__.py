"""Data-quality checks that help explain the plan's results."""
