"""The train/test cutoff and metrics reporting shared by the models."""

import logging

from pyspark.sql import DataFrame

from commitloom.sources.tables import publish

log = logging.getLogger(__name__)

# 2025-03-10 01:00 UTC. The call models train on responses received before this cutoff and score
# calls sent at or after it.
DEFAULT_CUTOFF_MS = 1_741_568_400_000


def report_metrics(metrics: DataFrame, output: str) -> None:
    """Publish a single row of evaluation metrics as the ``metrics`` table and log it."""
    log.info(
        "Model quality: %s", publish(metrics, f"{output}/metrics").first().asDict()
    )
