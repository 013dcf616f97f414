"""Report of coverage gaps: locations where point requests have no nearby data in the archive.

A point answer comes from the requested tier or the finest with data anywhere, regardless of distance. Distant answers
look like any other, so this report counts them. It shows where a new station would serve the most callers, and how
many would be better served by a coarser tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_if,
    exists,
    get,
    nvl2,
    struct,
)

from tidewright.catalog import Catalog
from tidewright.functions import geo
from tidewright.lookups import points, validation

SHORTFALL_TILES_PER_DEGREE = 8


def build_shortfall_map(
    validated: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    radius: float = points.COVERAGE_RADIUS_DEGREES,
) -> DataFrame:
    """Count the valid point ``requests`` in each map tile by coverage status.

    ``covered``: the answer is strictly within ``radius`` degrees. ``far``: it is not. ``no_data``: there is no answer.
    ``covered_by_coarser`` counts the ``far`` and ``no_data`` requests for which a tier coarser than the requested one
    has a reading within the radius. ``farthest_nm`` is the maximum distance to an answer.
    """
    nearest = points.find_nearest_per_tier(validated, observations, catalog)
    is_near = (col("distance_deg") < radius).alias("is_near")
    candidate = struct(catalog.tier_rank().alias("rank"), is_near, "distance_nm")
    candidates = nearest.groupBy("request_id").agg(
        collect_list(candidate).alias("offers")
    )

    requested_rank = col("asked_rank")
    answer = col("answer")
    requests = (
        validation.filter_valid(validated)
        .join(candidates, "request_id", "left")
        .withColumn(
            "asked_rank",
            nvl2("resolution", catalog.tier_rank(), array_min("offers.rank")),
        )
        .withColumn(
            "answer",
            get(F.filter("offers", lambda tier: tier["rank"] == requested_rank), 0),
        )
        .withColumns(geo.tile_columns(SHORTFALL_TILES_PER_DEGREE))
    )
    coarser_is_near = exists(
        "offers", lambda tier: tier["is_near"] & (tier["rank"] > requested_rank)
    )
    return requests.groupBy("tile_row", "tile_col").agg(
        count("*").alias("requests"),
        count_if(answer["is_near"]).alias("covered"),
        count_if(~answer["is_near"]).alias("far"),
        count_if(answer.isNull()).alias("no_data"),
        count_if(coarser_is_near & ~answer["is_near"].eqNullSafe(True)).alias(
            "covered_by_coarser"
        ),
        F.max(answer["distance_nm"]).alias("farthest_nm"),
    )
