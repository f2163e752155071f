"""Publishing of model evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from shelfwise.session import resolve_output_folder
from shelfwise.sources.tables import store

log = logging.getLogger(__name__)


def publish_scores(summary: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write a small summary to ``scores/<name>``, log it, and return the stored rows."""
    stored = store(
        summary, f"{resolve_output_folder(summary.sparkSession, out_dir)}/scores/{name}"
    )
    if log.isEnabledFor(logging.INFO):
        for row in stored.collect():
            log.info("%s: %s", name, row.asDict())
    return stored
