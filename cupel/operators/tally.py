"""Collect metrics during a write with Spark's Observation API, avoiding a separate scan."""

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class ObservedMetrics:
    """Aggregate metrics collected during the single action that consumes ``rows``.

    The action must not shuffle after the observation, so that Spark counts each task exactly once,
    even if it is retried.
    """

    def __init__(self, rows: DataFrame, *aggregates: Column):
        self._observation = Observation()
        self._recount = lambda: rows.agg(*aggregates).first().asDict()
        self.rows = rows.observe(self._observation, *aggregates)

    def result(self) -> dict[str, Any]:
        """Return the metrics by name once the action has completed."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # The optimizer pruned the observed plan as unneeded, so compute the metrics directly.
            return self._recount()
