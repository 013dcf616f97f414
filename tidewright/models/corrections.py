"""Forecasting and downscaling, both modelled as a learned correction to a naive baseline.

The forecast baseline is the cell's previous hour (persistence), and the downscaling baseline is the enclosing coarse
cell. The residuals of both are mostly local and tidal, so a small linear model is fitted to them per cell.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidewright.analytics.timeseries import with_offset_velocities
from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.functions.numbers import to_exact_double
from tidewright.models.tides import tidal_terms
from tidewright.operators.grouping import first_by
from tidewright.operators.regression import fit_velocity, predict
from tidewright.schemas import CELL, GRID_POSITION, OBSERVATION
from tidewright.sources.staging import stage

PARENT_TIER = "6km"

# L2 regularisation strength. Shrinks the correction toward zero for cells with few observations.
RIDGE = 1.0


class CellCorrection:
    """Per-cell linear model of the residuals of ``u`` and ``v`` against ``<baseline>_u`` and ``<baseline>_v``.

    The features are the tidal terms and the baseline values.
    """

    SCHEMA = "resolution string, lat float, lon float, u_weights array<double>, v_weights array<double>"

    def __init__(self, weights: DataFrame, baseline: str) -> None:
        self.weights = weights.select(*CELL, "u_weights", "v_weights")
        self.guess = baseline

    @classmethod
    def fit(cls, examples: DataFrame, baseline: str) -> CellCorrection:
        """Fit the model on rows that have both the baseline and the observed ``u`` and ``v``."""
        residual_u = to_exact_double("u") - to_exact_double(f"{baseline}_u")
        residual_v = to_exact_double("v") - to_exact_double(f"{baseline}_v")
        return cls(
            fit_velocity(
                examples,
                CELL,
                _feature_columns(baseline),
                residual_u,
                residual_v,
                RIDGE,
            ),
            baseline,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, baseline: str) -> CellCorrection:
        """Load a model written by :meth:`save`."""
        return cls(spark.read.schema(cls.SCHEMA).parquet(path), baseline)

    def save(self, path: str) -> None:
        """Write the weights as a Parquet table with one row per cell."""
        self.weights.write.parquet(path)

    def apply(self, df: DataFrame, output_prefix: str) -> DataFrame:
        """Add ``<output_prefix>_u`` and ``<output_prefix>_v``. Cells unseen in training fall back to the baseline."""
        features = _feature_columns(self.guess)
        return df.join(self.weights, CELL, "left").select(
            *df.columns,
            (to_exact_double(f"{self.guess}_u") + predict("u_weights", features)).alias(
                f"{output_prefix}_u"
            ),
            (to_exact_double(f"{self.guess}_v") + predict("v_weights", features)).alias(
                f"{output_prefix}_v"
            ),
        )


def with_previous_hour(readings: DataFrame) -> DataFrame:
    """Add ``last_u`` and ``last_v`` from the same cell exactly one hour earlier, dropping rows with no match."""
    lagged = with_offset_velocities(readings, last=-1).filter("last IS NOT NULL")
    return lagged.selectExpr(*OBSERVATION, "last.u AS last_u", "last.v AS last_v")


def with_parent_reading(
    readings: DataFrame, catalog: Catalog, parent_tier: str = PARENT_TIER
) -> DataFrame:
    """Join finer readings to the enclosing ``parent_tier`` cell at the same time, as ``coarse_u`` and ``coarse_v``."""
    finer_tiers = (
        catalog.tiers[: catalog.tiers.index(parent_tier)]
        if parent_tier in catalog.tiers
        else []
    )
    gridded = readings.withColumn("parent_tier", lit(parent_tier)).withColumns(
        catalog.grid_position("parent_tier")
    )
    join_keys = ["obs_time", *GRID_POSITION]
    parents = first_by(
        gridded.filter("resolution = parent_tier"), join_keys, ["u", "v"]
    )
    return (
        gridded.filter(col("resolution").isin(finer_tiers))
        .join(parents.withColumnsRenamed({"u": "coarse_u", "v": "coarse_v"}), join_keys)
        .select(*OBSERVATION, "coarse_u", "coarse_v")
    )


def forecast_next_hour(
    readings: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on readings before ``cutoff``, save the model, and forecast each remaining one from its previous hour."""
    return _train_and_predict(
        with_previous_hour(readings), "last", "forecast", cutoff, model_path
    )


def downscale(
    readings: DataFrame, catalog: Catalog, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on readings before ``cutoff``, save the model, and estimate the remaining fine ones from their parents."""
    return _train_and_predict(
        with_parent_reading(readings, catalog), "coarse", "estimate", cutoff, model_path
    )


def _train_and_predict(
    examples: DataFrame,
    baseline: str,
    output_prefix: str,
    cutoff: datetime,
    model_path: str,
) -> DataFrame:
    staged = stage(examples)
    is_train = col("obs_time") < times.timestamp_literal(cutoff)
    CellCorrection.fit(staged.filter(is_train), baseline).save(model_path)
    return CellCorrection.load(staged.sparkSession, model_path, baseline).apply(
        staged.filter(~is_train), output_prefix
    )


def _feature_columns(baseline: str) -> list[Column]:
    return [
        *tidal_terms(),
        to_exact_double(f"{baseline}_u"),
        to_exact_double(f"{baseline}_v"),
    ]
