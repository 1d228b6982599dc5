"""Sample a corpus so that its token distribution meets target shares in several columns at once.

Documents with the same values in all target columns form a cell. Iterative proportional fitting
(Deming and Stephan, 1940) scales the cells' sampling rates to each column's targets in turn, until
convergence. Fitting runs in Spark on the table of cells, so it scales to millions of sources.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm.corpus import pack, unpack
from daymark.operators.joins import lookup_join
from daymark.sinks.results import stage

log = logging.getLogger(__name__)

# Broadcast the cell table up to this estimated size; otherwise use a regular join.
MAX_BROADCAST_BYTES = 16 << 20

_EXPECTED_TOKENS = "tokens * least(rate, 1D)"


@dataclass(frozen=True)
class TemperedTarget:
    """Shares proportional to ``tokens ** exponent``: 1 preserves the mix, 0 makes it uniform."""

    exponent: float

    def admits(self, value: Column) -> Column:
        """Return a predicate that accepts every value."""
        return F.lit(True)

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the value's unnormalized target share."""
        return F.pow(tokens, self.exponent)


@dataclass(frozen=True)
class WeightedTarget:
    """Shares proportional to ``weights``. ``None`` matches null; unlisted values are excluded."""

    weights: Mapping[str | None, float]

    def admits(self, value: Column) -> Column:
        """Return a predicate that accepts only values with a positive weight."""
        return self.weight(value, F.lit(1)) > 0

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the value's unnormalized target share."""
        cases = (
            F.when(value.eqNullSafe(name), float(w)) for name, w in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


def mix_to_targets(
    documents: DataFrame,
    targets: Mapping[str, TemperedTarget | WeightedTarget],
    token_fraction: float,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> DataFrame:
    """Add each row's calibrated sampling ``probability`` and a ``kept`` flag for sampled rows.

    ``documents`` must have ``doc_id``, ``n_tokens`` and the columns in ``targets``. In expectation,
    the sample contains ``token_fraction`` of all tokens and meets every column's target shares.
    Sampling is without replacement, so a value with too few tokens is included in full and its
    shortfall is redistributed proportionally. Fitting stops when an iteration changes the expected
    token counts by less than ``tolerance`` of the sample. A warning is logged if the targets
    conflict or are not reached within ``max_iterations``.

    Sampling uses a hash of ``seed`` and ``doc_id``, so it is deterministic across retries and
    repartitioning, and rows with the same id, including null, get the same random number. Null is
    a regular value in a target column. A row without tokens has probability 0. Other columns pass
    through, unless an output column has the same name.
    """
    if not targets or not 0 < token_fraction <= 1:
        raise ValueError(
            "mixing needs a target, and a token_fraction above 0 and up to 1"
        )
    cell = F.array(*(F.col(column).cast("string") for column in targets))
    packed = pack(documents, cell=cell, tokens=F.col("n_tokens"), id=F.col("doc_id"))
    cells = (
        packed.where("tokens > 0").groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    )
    cells = stage(cells, "cells")
    total_tokens, estimated_bytes = cells.selectExpr(
        "coalesce(sum(tokens), 0)",
        "coalesce(sum(100 + octet_length(array_join(cell, ''))), 0)",
    ).first()

    budget = token_fraction * total_tokens
    rules = list(targets.values())
    cells = _rake_rates(
        _with_quotas(cells, rules, budget),
        len(rules),
        tolerance * budget,
        max_iterations,
    )
    rates = cells.selectExpr("cell", "round(least(rate, 1D), 9) AS rate")
    rates = F.broadcast(rates) if estimated_bytes <= MAX_BROADCAST_BYTES else rates
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / 2**53
    flagged = (
        lookup_join(packed, rates, "cell", "left")
        .withColumn("probability", F.expr("if(tokens > 0, coalesce(rate, 0D), 0D)"))
        .withColumn("kept", uniform_draw < F.col("probability"))
    )
    return unpack(flagged, "probability", "kept")


def _margin_key(axis: int) -> Column:
    """Build a null-safe join key from a cell's value in one target column."""
    return F.expr(f"struct({axis} AS axis, cell[{axis}] AS value)")


def _with_quotas(
    cells: DataFrame, rules: list[TemperedTarget | WeightedTarget], budget: float
) -> DataFrame:
    """Filter to eligible cells and add their values' token quotas: ``quota_0``, ``quota_1``..."""
    for axis, rule in enumerate(rules):
        cells = cells.where(rule.admits(F.col("cell")[axis]))
    margin_totals = (
        cells.groupBy(_margin_key(axis).alias("margin"))
        .agg(F.sum("tokens").alias("supply"))
        .withColumn("weight", rule.weight(F.col("margin.value"), F.col("supply")))
        for axis, rule in enumerate(rules)
    )
    quotas = _allocate_quotas(
        stage(reduce(DataFrame.union, margin_totals), "margins"), len(rules), budget
    )
    for axis in range(len(rules)):
        axis_quotas = quotas.withColumnRenamed("quota", f"quota_{axis}")
        cells = lookup_join(
            cells.withColumn("margin", _margin_key(axis)), axis_quotas, "margin"
        )
    return stage(cells.drop("margin").withColumn("rate", F.lit(1.0)), "cells")


def _allocate_quotas(margins: DataFrame, n_axes: int, budget: float) -> DataFrame:
    """Allocate the token budget by weight within each column, redistributing any shortfall."""
    scales, n_capped = [0.0] * n_axes, None
    while True:
        requested = F.lit(scales)[F.col("margin.axis")] * F.col("weight")
        is_capped = F.col("supply") <= requested
        remaining_budget = budget - F.sum(
            F.when(is_capped, F.col("supply")).otherwise(0)
        )
        scale = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        )
        axis_stats = (
            margins.groupBy("margin.axis").agg(scale, F.count_if(is_capped)).collect()
        )
        prev_n_capped = n_capped
        n_capped = sum(row[2] for row in axis_stats)
        if n_capped == prev_n_capped:
            return margins.select("margin", F.least("supply", requested).alias("quota"))
        for axis, new_scale, _ in axis_stats:
            scales[axis] = max(scales[axis], new_scale or 0.0)


def _rake_rates(
    cells: DataFrame, n_axes: int, token_tolerance: float, max_iterations: int
) -> DataFrame:
    """Rake the rates until an iteration changes expected tokens by at most ``token_tolerance``."""
    for iteration in range(1, max_iterations + 1):
        cells = cells.withColumns(
            {"before": F.expr(_EXPECTED_TOKENS), "missed": F.lit(0.0)}
        )
        for axis in range(n_axes):
            cells = _scale_to_quotas(cells, axis)
        cells = stage(cells, "cells")
        delta, residual = cells.selectExpr(
            f"coalesce(sum(abs({_EXPECTED_TOKENS} - before)), 0)",
            "coalesce(sum(missed), 0)",
        ).first()
        if delta <= token_tolerance or iteration == max_iterations:
            if residual > 10 * token_tolerance:
                log.warning(
                    "sweep %d still found the targets missed by %.0f tokens",
                    iteration,
                    residual,
                )
            break
    return cells


def _scale_to_quotas(cells: DataFrame, axis: int) -> DataFrame:
    """Scale the sampling rates to match the quotas of one target column."""
    cells = cells.withColumn("margin", _margin_key(axis))
    totals = cells.groupBy("margin").agg(F.expr(f"sum({_EXPECTED_TOKENS}) AS reached"))
    factor = F.col(f"quota_{axis}") / F.col("reached")
    residual = F.col("missed") + F.expr(_EXPECTED_TOKENS) * F.abs(factor - 1)
    updates = {"rate": F.col("rate") * factor, "missed": residual}
    return (
        lookup_join(cells, totals, "margin")
        .withColumns(updates)
        .drop("margin", "reached")
    )
