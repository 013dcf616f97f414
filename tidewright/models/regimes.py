"""Cluster cells into flow regimes by mean velocity and variability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, stddev_pop

from tidewright.analytics.statistics import count_and_mean_aggs
from tidewright.operators.clustering import assign_clusters
from tidewright.schemas import CELL
from tidewright.sources.staging import stage

REGIMES = 4
MIN_READINGS = 100


def assign_regimes(
    readings: DataFrame, num_regimes: int = REGIMES, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Return the mean flow, variability and k-means ``regime`` of each cell with at least ``min_readings`` readings.

    Cells from all tiers are clustered together.
    """
    cell_stats = readings.groupBy(CELL).agg(
        *count_and_mean_aggs(),
        stddev_pop("u").alias("std_u"),
        stddev_pop("v").alias("std_v"),
    )
    features = stage(
        cell_stats.filter(col("readings") >= min_readings).drop("readings")
    )
    return assign_clusters(
        features, ["mean_u", "mean_v", "std_u", "std_v"], num_regimes, "regime"
    )
