"""Request validation. An invalid request gets a rejection ``reason`` and never fails the job.

Every validator adds ``reason`` (null for valid requests) and the UTC timestamps ``start_time`` and ``end_time``
(null for invalid ones). Reversed ranges, inverted boxes and distant locations are valid, but may match no data.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.functions.numbers import all_finite
from tidewright.schemas import EDGES

# Limits on requests, in hours.
MAX_SERIES_HOURS = 720
MAX_DRIFT_HOURS = 120
DEFAULT_DRIFT_HOURS = 24

NO_DATA = "no_data"


def check_points(requests: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """Validate point requests. The resolution is only validated when a catalog is given."""
    return _validate_single_time_requests(requests, ["lat", "lon"], catalog)


def check_areas(requests: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """Validate area requests. The resolution is only validated when a catalog is given."""
    return _validate_single_time_requests(requests, EDGES, catalog)


def validate_series(requests: DataFrame) -> DataFrame:
    """Validate series requests. An unknown resolution is not rejected; it matches no data."""
    time_cols = {
        "start_time": times.parse_request_time("start_text"),
        "end_time": times.parse_request_time("end_text"),
    }
    rejection_rules = {
        "bad_coordinates": ~all_finite("lat", "lon"),
        "bad_time": isnull("start_time") | isnull("end_time"),
        "range_too_long": col("end_time")
        > times.add_hours("start_time", MAX_SERIES_HOURS),
    }
    return _with_rejection_reason(requests.withColumns(time_cols), rejection_rules)


def validate_drifts(requests: DataFrame) -> DataFrame:
    """Validate drift requests, filling in the default ``horizon_hours``."""
    horizon = col("horizon_hours")
    is_valid_horizon = horizon.between(1, MAX_DRIFT_HOURS)
    parsed = (
        requests.fillna(DEFAULT_DRIFT_HOURS, ["horizon_hours"])
        .withColumn("start_time", times.parse_request_time("time_text"))
        .withColumn(
            "end_time", times.add_hours("start_time", when(is_valid_horizon, horizon))
        )
    )
    rejection_rules = {
        "bad_coordinates": ~all_finite("lat", "lon"),
        "bad_horizon": ~is_valid_horizon,
        "bad_time": isnull("start_time"),
    }
    return _with_rejection_reason(parsed, rejection_rules)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter("reason IS NULL").drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid requests with their input columns and rejection reason."""
    return validated.filter("reason IS NOT NULL").drop("start_time", "end_time")


def get_unanswered_requests(validated: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the requests that have no row in ``answers``, with their rejection reason or ``no_data``."""
    unanswered = validated.join(
        answers.select("request_id").distinct(), "request_id", "left_anti"
    )
    return rejected(unanswered.fillna(NO_DATA, ["reason"]))


def union_by_kind(dfs_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Union one DataFrame per request kind, adding ``kind`` as the first column and null for missing columns."""
    labelled = [
        df.select(lit(kind).alias("kind"), "*") for kind, df in dfs_by_kind.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def _validate_single_time_requests(
    requests: DataFrame, coordinates: list[str], catalog: Catalog | None
) -> DataFrame:
    rejection_rules = {
        "bad_coordinates": ~all_finite(*coordinates),
        "bad_time": isnull("start_time"),
    }
    if catalog is not None:
        rejection_rules["unknown_resolution"] = ~col("resolution").isin(catalog.tiers)
    parsed = requests.withColumn("start_time", times.parse_request_time("time_text"))
    return _with_rejection_reason(
        parsed.withColumn("end_time", col("start_time")), rejection_rules
    )


def _with_rejection_reason(
    requests: DataFrame, rejection_rules: Mapping[str, Column]
) -> DataFrame:
    first_reason = coalesce(
        *[when(condition, reason) for reason, condition in rejection_rules.items()]
    )
    times_if_valid = {
        name: when(isnull("reason"), col(name)) for name in ("start_time", "end_time")
    }
    return requests.withColumn("reason", first_reason).withColumns(times_if_valid)
