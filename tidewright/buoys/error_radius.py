"""Error radius around each predicted drift position, fitted to buoy data by quantile regression.

The radius is ``factor * (hours + path_weight * path) ** exponent``, where ``path`` is the cumulative length of the
predicted track, since faster currents produce larger errors. It depends only on the prediction and never decreases
along the track.
"""

from __future__ import annotations

from datetime import datetime
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, greatest, lit, log2, posexplode

from tidewright.buoys.skill import ALL_TIERS, hours_with_data, prediction_cases
from tidewright.catalog import Catalog
from tidewright.functions import times

CONFIDENCE = 0.9

# Grid search values. For each combination, the best factor is derived from a histogram of error-to-scale ratios.
PATH_WEIGHTS = (0.0, 1.0, 4.0)
EXPONENTS = (0.6, 0.7, 0.8, 0.9, 1.0, 1.1)
BINS_PER_DOUBLING = 32
MIN_SCALE_FACTOR = 1e-3


class RadiusModel(NamedTuple):
    """Error radius parameters. The defaults (growth of half a knot) are the fallback when there is no training data."""

    factor: float = 0.5
    path_weight: float = 0.0
    exponent: float = 1.0

    def radius(self) -> Column:
        """Return the radius in nautical miles, computed from the ``horizon_hours`` and ``path_nm`` columns."""
        return self.factor * F.pow(
            col("horizon_hours") + self.path_weight * col("path_nm"), self.exponent
        )


def predict_radii(
    paths: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    split_time: datetime,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Fit on cases ending before ``split_time``; return the error and radius of each case starting at or after it."""
    case_cols = ["buoy_id", "start_time", "horizon_hours", "error_nm"]
    covered_hours = hours_with_data(paths, observations, [ALL_TIERS])
    cases = prediction_cases(
        paths, covered_hours, observations, catalog, [*case_cols, "path_nm"]
    )

    train_cases = cases.where(
        times.add_hours("start_time", col("horizon_hours"))
        < times.timestamp_literal(split_time)
    )
    test_cases = cases.where(col("start_time") >= times.timestamp_literal(split_time))
    return test_cases.select(
        *case_cols,
        fit_radius_model(train_cases, confidence).radius().alias("radius_nm"),
    )


def fit_radius_model(cases: DataFrame, confidence: float = CONFIDENCE) -> RadiusModel:
    """Return the model that minimises pinball loss over ``cases``. Only histograms are collected to the driver."""
    candidates = [
        RadiusModel(1.0, *params) for params in product(PATH_WEIGHTS, EXPONENTS)
    ]
    scales = posexplode(array(*(candidate.radius() for candidate in candidates))).alias(
        "shape", "scale"
    )
    ratio = greatest(col("error_nm") / col("scale"), lit(MIN_SCALE_FACTOR))
    histograms = (
        cases.select("error_nm", scales)
        .groupBy("shape", ceil(log2(ratio) * BINS_PER_DOUBLING).alias("bin"))
        .agg(F.sum("scale").alias("scale"), F.sum("error_nm").alias("error"))
        .toArrow()
    )

    fits = []
    for candidate_index, bins in (
        histograms.to_pandas().sort_values("bin").groupby("shape")
    ):
        factors = 2 ** (bins["bin"].to_numpy() / BINS_PER_DOUBLING)
        cum_scale, cum_error = np.cumsum(bins[["scale", "error"]].to_numpy(), axis=0).T
        overestimate = factors * cum_scale - cum_error
        underestimate = (
            cum_error[-1] - cum_error - factors * (cum_scale[-1] - cum_scale)
        )
        losses = (1 - confidence) * overestimate + confidence * underestimate
        fits.append(
            (
                losses.min(),
                candidates[candidate_index]._replace(
                    factor=float(factors[losses.argmin()])
                ),
            )
        )
    return min(fits)[1] if fits else RadiusModel()
