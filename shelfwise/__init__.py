"""Inventory replenishment analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
readers and writers. ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""

from shelfwise.config import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
__version__ = "0.1.0"
