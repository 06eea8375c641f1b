"""Collect row counts and other aggregate metrics in the same pass as a write."""

import logging
import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger(__name__)

_PATIENCE_SECONDS = 60


def write_with_metrics(
    df: DataFrame, write_fn: Callable[[DataFrame], None], **aggregates: Column
) -> dict[str, Any]:
    """Call `write_fn` on `df` and return the aggregate values by name.

    Spark reports observed metrics through a listener event that may be dropped under load. If the wait
    times out, the metrics are recomputed in a separate pass.
    """
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    write_fn(df.observe(observation, *agg_exprs))
    metrics = {}
    metrics_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(_PATIENCE_SECONDS)
    if metrics:
        return metrics
    log.warning(
        "Spark did not report %s; aggregating the rows again", ", ".join(aggregates)
    )
    return df.agg(*agg_exprs).first().asDict()
