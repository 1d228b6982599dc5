"""Metrics collected with ``DataFrame.observe``, without an extra pass over the data."""

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class ObservedMetrics:
    """Aggregate metrics observed at one point in a query plan.

    Retried tasks may be counted more than once, so use counts and sums only for logging, sizing
    work and emptiness checks, not as results. Collected sets are exact.
    """

    def __init__(self) -> None:
        self._observation = Observation()
        self._rows: DataFrame | None = None
        self._aggregates: tuple[Column, ...] = ()

    def watch(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return ``df`` with an observation that collects the named aggregates on the first action."""
        self._rows, self._aggregates = df, aggregates
        return df.observe(self._observation, *aggregates)

    def result(self) -> dict[str, Any]:
        """Return the metrics by name. Call this after the action has run."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # AQE prunes empty stages along with their observations, so aggregate directly.
            return self._rows.agg(*self._aggregates).first().asDict()
