"""Distance, displacement, bounding box and map tile expressions. Coordinates are in degrees north and east."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, expr, floor, radians, sin, sqrt, when

from tidewright.functions.numbers import to_exact_double

# Great-circle distances use a spherical Earth; drift and gradients use a planar approximation.
EARTH_RADIUS_NM = 3440.065
METRES_PER_DEGREE = 111_000

Coordinate = Column | str


def squared_distance(
    lat: Coordinate, lon: Coordinate, to_lat: Coordinate, to_lon: Coordinate
) -> Column:
    """Return the squared Euclidean distance in raw degrees, the metric for all nearest-neighbour lookups."""
    d_lat = to_exact_double(to_lat) - to_exact_double(lat)
    d_lon = to_exact_double(to_lon) - to_exact_double(lon)
    return d_lat * d_lat + d_lon * d_lon


def planar_distance(
    lat: Coordinate, lon: Coordinate, to_lat: Coordinate, to_lon: Coordinate
) -> Column:
    """Return the Euclidean distance in raw degrees."""
    return sqrt(squared_distance(lat, lon, to_lat, to_lon))


def great_circle_nm(
    lat: Coordinate, lon: Coordinate, to_lat: Coordinate, to_lon: Coordinate
) -> Column:
    """Return the haversine distance in nautical miles."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    lat1 = to_exact_double(lat)
    lat2 = to_exact_double(to_lat)
    cos_product = cos(radians(lat1)) * cos(radians(lat2))
    half_chord = sqrt(
        F.abs(
            haversine(lat2 - lat1)
            + cos_product * haversine(to_exact_double(to_lon) - to_exact_double(lon))
        )
    )
    return 2 * EARTH_RADIUS_NM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def metres_per_degree_east(lat: Coordinate) -> Column:
    """Return the length in metres of one degree of longitude at ``lat``."""
    return METRES_PER_DEGREE * cos(radians(to_exact_double(lat)))


def displaced(
    lat: Coordinate,
    lon: Coordinate,
    u: Column | str,
    v: Column | str,
    seconds: int = 3600,
) -> tuple[Column, Column]:
    """Return the position after drifting in a constant current. Longitude is scaled at the starting latitude."""
    return (
        to_exact_double(lat) + to_exact_double(v) * seconds / METRES_PER_DEGREE,
        to_exact_double(lon)
        + to_exact_double(u) * seconds / metres_per_degree_east(lat),
    )


def is_inside_box(lat: Coordinate = "lat", lon: Coordinate = "lon") -> Column:
    """Check whether a position is within the row's ``south``, ``north``, ``west`` and ``east`` bounds, inclusive."""
    return to_exact_double(lat).between(col("south"), col("north")) & to_exact_double(
        lon
    ).between(col("west"), col("east"))


def is_valid_box() -> Column:
    """Check that the row's bounding box is non-empty. An inverted box is empty, even across the antimeridian."""
    return expr("south <= north AND west <= east")


def expand_box(
    lat_margin: Column | float, lon_margin: Column | float
) -> dict[str, Column]:
    """Return the row's bounding box edges, expanded by the given margins."""
    return {
        "south": col("south") - lat_margin,
        "north": col("north") + lat_margin,
        "west": col("west") - lon_margin,
        "east": col("east") + lon_margin,
    }


def bounding_box_aggs(lat: Coordinate = "lat", lon: Coordinate = "lon") -> list[Column]:
    """Return aggregate expressions for the bounding box of a group's positions."""
    return [
        F.min(lat).alias("south"),
        F.max(lat).alias("north"),
        F.min(lon).alias("west"),
        F.max(lon).alias("east"),
    ]


def enclosing_box_aggs() -> list[Column]:
    """Return aggregate expressions for the bounding box that encloses all boxes in a group."""
    agg_by_edge = {"south": F.min, "north": F.max, "west": F.min, "east": F.max}
    return [agg_fn(edge).alias(edge) for edge, agg_fn in agg_by_edge.items()]


def tile_index(coordinate: Coordinate, tiles_per_degree: float) -> Column:
    """Return the row or column index of the square map tile containing a coordinate."""
    return floor(to_exact_double(coordinate) * tiles_per_degree)


def tile_columns(tiles_per_degree: float, dtype: str = "bigint") -> dict[str, Column]:
    """Return the ``tile_row`` and ``tile_col`` of the map tile containing ``lat`` and ``lon``."""
    return {
        "tile_row": tile_index("lat", tiles_per_degree).cast(dtype),
        "tile_col": tile_index("lon", tiles_per_degree).cast(dtype),
    }
