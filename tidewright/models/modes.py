"""Leading spatial modes of variability (empirical orthogonal functions) for each tier.

A tier's anomaly matrix ``X`` has one row per snapshot and two columns per cell. The data stays partitioned by cell,
and neither ``X`` nor ``X X'`` is materialised. A restarted block Krylov iteration multiplies ``X X'`` by a thin basis,
using one Spark job per product for all tiers together, and usually converges in a few iterations. The basis has a
fixed number of vectors over the snapshots, so it does not grow with the number of cells or iterations, and it is
broadcast in slices of bounded size. The loadings are computed on the executors that hold the cells.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct, unix_micros

from tidewright.kernels.projection import compute_gram_products, compute_loadings
from tidewright.schemas import CELL
from tidewright.sizing import broadcast_if_small
from tidewright.sources.staging import stage

MODES = 3
SPARE_VECTORS = 21
TOLERANCE = 1e-3

# Each restart truncates the basis to this many blocks of leading Ritz vectors.
KEPT_BLOCKS = 2

# Matrix entries broadcast and collected per job: enough for a full block over about ten years of five hourly tiers.
ENTRIES_PER_JOB = 10_000_000

# A mode with less than this share of the leading mode's variance is rounding noise.
NEGLIGIBLE_SHARE = 1e-12

_PRODUCT_ENTRIES = "resolution string, entry bigint, value double"
_LOADINGS = "resolution string, mode_no int, lat float, lon float, variance double, loading_u double, loading_v double"


def compute_leading_modes(readings: DataFrame, modes: int = MODES) -> DataFrame:
    """Return loadings and explained variance ratio per tier, mode and cell present in at least half the snapshots."""
    snapshots = stage(
        readings.select("resolution", unix_micros("obs_time").alias("time")).distinct()
    )
    solvers = {
        tier: _KrylovSolver(times, modes)
        for tier, times in _collect_times_per_tier(snapshots).items()
    }
    snapshot_counts = snapshots.groupBy("resolution").agg(count("*").alias("snapshots"))
    records = stage(
        _build_cell_records(readings, broadcast_if_small(snapshot_counts, len(solvers)))
    )

    while unconverged := {
        tier: solver for tier, solver in solvers.items() if not solver.converged
    }:
        for tier, product in _multiply_gram_blocks(records, unconverged).items():
            solvers[tier].absorb(product)

    eigenpairs = {
        tier: (solver.times, solver.vectors, solver.variances)
        for tier, solver in solvers.items()
    }
    broadcast_eigenpairs = readings.sparkSession.sparkContext.broadcast(eigenpairs)
    totals = records.groupBy("resolution").agg(F.sum("sum_of_squares").alias("total"))
    return (
        records.mapInArrow(
            partial(compute_loadings, modes=broadcast_eigenpairs), _LOADINGS
        )
        .join(broadcast_if_small(totals, len(solvers)), "resolution")
        .withColumn("variance_share", col("variance") / col("total"))
        .select(
            "resolution",
            "mode_no",
            "lat",
            "lon",
            "variance_share",
            "loading_u",
            "loading_v",
        )
    )


class _KrylovSolver:
    """Block Krylov solver for the leading eigenpairs of ``X X'`` over one tier's ``times``."""

    def __init__(self, times: np.ndarray, modes: int) -> None:
        self.times = times
        self.modes = modes
        self.width = modes + SPARE_VECTORS
        self.converged = False
        self.variances = np.zeros(0)
        self.vectors = self.basis = self._products = np.zeros((len(times), 0))
        initial_block = np.random.default_rng(0).standard_normal(
            (len(times), self.width)
        )
        self.next_block = np.linalg.qr(initial_block).Q

    def absorb(self, product: np.ndarray) -> None:
        """Update the eigenpair estimates from the product ``X X' @ next_block``, then compute the next block."""
        basis = np.hstack([self.basis, self.next_block])
        products = np.hstack([self._products, product])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        top_idx = np.argsort(-eigvals)[: KEPT_BLOCKS * self.width]
        eigvals, self.basis, self._products = (
            eigvals[top_idx],
            basis @ eigvecs[:, top_idx],
            products @ eigvecs[:, top_idx],
        )

        num_modes = min(
            self.modes, np.count_nonzero(eigvals > NEGLIGIBLE_SHARE * abs(eigvals[0]))
        )
        self.variances, self.vectors = eigvals[:num_modes], self.basis[:, :num_modes]
        residuals = (self._products - self.basis * eigvals)[:, : self.width]
        residual_norms = np.linalg.norm(residuals[:, :num_modes], axis=0)
        self.next_block = np.linalg.qr(np.hstack([self.basis, residuals])).Q[
            :, len(top_idx) :
        ]
        self.converged = (
            bool((residual_norms <= TOLERANCE * self.variances).all())
            or self.next_block.size == 0
        )


def _multiply_gram_blocks(
    records: DataFrame, solvers: dict[str, _KrylovSolver]
) -> dict[str, np.ndarray]:
    """Multiply each tier's ``X X'`` by its solver's next block, summing over the partitions of ``records``."""
    products = {
        tier: np.zeros(solver.next_block.shape) for tier, solver in solvers.items()
    }
    columns_per_job = max(1, ENTRIES_PER_JOB // sum(map(len, products.values())))
    for start in range(
        0, max(product.shape[1] for product in products.values()), columns_per_job
    ):
        columns = slice(start, start + columns_per_job)
        blocks = {
            tier: (solver.times, solver.next_block[:, columns])
            for tier, solver in solvers.items()
        }
        broadcast_blocks = records.sparkSession.sparkContext.broadcast(blocks)
        entries = (
            records.mapInArrow(
                partial(compute_gram_products, bases=broadcast_blocks), _PRODUCT_ENTRIES
            )
            .groupBy("resolution", "entry")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        broadcast_blocks.destroy()
        for tier, product in products.items():
            tier_entries = entries.filter(pc.field("resolution") == tier)
            product[:, columns].flat[tier_entries["entry"].to_numpy()] = tier_entries[
                "value"
            ].to_numpy()
    return products


def _collect_times_per_tier(snapshots: DataFrame) -> dict[str, np.ndarray]:
    """Collect each tier's sorted snapshot times to the driver.

    This is safe because an hourly tier has under 10,000 snapshots a year, regardless of its number of cells.
    """
    grouped = snapshots.toArrow().group_by("resolution").aggregate([("time", "list")])
    return {
        tier.as_py(): np.sort(times.values)
        for tier, times in zip(grouped["resolution"], grouped["time_list"])
    }


def _build_cell_records(
    readings: DataFrame, snapshots_per_tier: DataFrame
) -> DataFrame:
    """Return one row per cell present in at least half the snapshots, with its full time series as ``record``.

    The array length is bounded by the number of snapshots.
    """
    cells = readings.groupBy(CELL).agg(
        collect_list(struct(unix_micros("obs_time").alias("time"), "u", "v")).alias(
            "record"
        ),
        expr("count(*) * (var_pop(u) + var_pop(v))").alias("sum_of_squares"),
    )
    return (
        cells.join(snapshots_per_tier, "resolution")
        .filter("2 * size(record) >= snapshots")
        .drop("snapshots")
    )
