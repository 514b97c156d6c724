"""Iterative proportional fitting (raking) with each cell capped at its available supply.

Each step has two implementations with the same arithmetic: a NumPy version for cells that fit in memory, and a
DataFrame version for any number of cells and categories.
"""

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.operators.lookups import lookup_join
from tillmart.storage.scratch import materialize

MAX_ITERATIONS = 500
TOLERANCE = 1e-9
log = logging.getLogger(__name__)


def _warn_if_targets_unmet(error: float) -> None:
    if error > 1e-3:
        log.warning(
            "the targets cannot all be met: %.1f%% of the tokens are misplaced",
            50 * error,
        )


def allocate_capped_targets(
    weights: np.ndarray, supply: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, capping each category at its supply and redistributing the excess by weight."""
    targets = np.zeros(len(weights))
    is_active = (weights > 0) & (supply > 0)
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        is_capped = is_active & (targets >= supply)
        if not is_capped.any():
            break
        targets[is_capped] = supply[is_capped]
        is_active &= ~is_capped
    return targets


def with_capped_targets(categories: DataFrame, total: float) -> DataFrame:
    """Add a ``target`` column equivalent to :func:`allocate_capped_targets`, for positive ``weight`` and ``supply``.

    ``categories`` is scanned multiple times, so it should be materialized.
    """
    weight = F.col("weight")
    supply = F.col("supply")
    scale = 0.0
    while True:
        is_active = scale * weight < supply
        active_weight, allocated = categories.agg(
            F.sum(F.when(is_active, weight)), F.sum(F.when(~is_active, supply))
        ).first()
        if (
            not active_weight
            or (next_scale := (total - (allocated or 0)) / active_weight) <= scale
        ):
            return categories.withColumn("target", F.least(supply, scale * weight))
        scale = next_scale


def rake(
    supply: np.ndarray,
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
    sweeps: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Return the sampling rate for each cell's ``supply``.

    Each margin is a pair of arrays: the category index of each cell and the target of each category. If targets
    conflict, a warning is logged and the last margin takes precedence.
    """
    rates, error = np.ones(len(supply)), 0.0
    for _ in range(sweeps):
        error = 0.0
        for category_indices, target in margins:
            sampled = np.bincount(
                category_indices, supply * np.minimum(rates, 1), len(target)
            )
            error = max(error, np.abs(sampled - target).sum() / max(target.sum(), 1))
            factors = np.divide(
                target, sampled, out=np.zeros(len(target)), where=sampled > 0
            )
            rates = np.minimum(rates * factors[category_indices], 1 / tolerance)
        if error < tolerance:
            break
    _warn_if_targets_unmet(error)
    return np.minimum(rates, 1) * (supply > 0)


def with_raked_rate(
    cells: DataFrame,
    margins: Mapping[str, DataFrame],
    sweeps: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add a ``rate`` column equivalent to :func:`rake`, for cells with a positive ``supply``.

    ``margins`` maps a column of ``cells``, which must not contain nulls, to a table of its values and their ``target``.
    """
    rate = F.col("rate")
    sampled = F.col("drawn")
    target = F.col("target")
    capped_rate = F.least(rate, F.lit(1.0))
    factor = F.coalesce(F.try_divide(target, sampled), F.lit(0.0))
    cells = cells.withColumn("rate", F.lit(1.0))
    error = 0.0
    for _ in range(sweeps):
        error = 0.0
        for margin, targets in margins.items():
            totals = cells.groupBy(margin).agg(
                F.sum(F.col("supply") * capped_rate).alias("drawn")
            )
            totals = materialize(totals.join(targets.select(margin, target), margin))
            abs_error, target_total = totals.agg(
                F.sum(F.abs(sampled - target)), F.sum(target)
            ).first()
            error = max(error, (abs_error or 0) / max(target_total or 0, 1))
            rescaled = F.least(rate * factor, F.lit(1 / tolerance))
            cells = (
                lookup_join(cells, totals, [margin], "inner")
                .withColumn("rate", rescaled)
                .drop("drawn", "target")
            )
        cells = materialize(cells)
        if error < tolerance:
            break
    _warn_if_targets_unmet(error)
    return cells.withColumn("rate", capped_rate)
