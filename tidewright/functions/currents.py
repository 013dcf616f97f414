"""Column expressions for current speed, direction and display labels, from eastward ``u`` and northward ``v`` in m/s."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, coalesce, floor, get, lit, pmod, sqrt, when

from tidewright.functions.numbers import column, to_exact_double

# Conversion factor from m/s to knots, decimal places in labels, and the speed at which map arrow intensity saturates.
KNOTS_PER_MS = 1.944
KNOT_DIGITS = 2
FULL_INTENSITY_KNOTS = 3

# Compass sector labels and arrows, clockwise from north, and the placeholder for a null direction.
COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)
COMPASS_ARROWS = ("↑", "↗", "→", "↘", "↓", "↙", "←", "↖")
NO_COMPASS_POINT = "—"


def speed(u: Column | str = "u", v: Column | str = "v") -> Column:
    """Return the magnitude of the velocity vector, computed in double precision."""
    east = to_exact_double(u)
    north = to_exact_double(v)
    return sqrt(east * east + north * north)


def direction(u: Column | str = "u", v: Column | str = "v") -> Column:
    """Return the bearing the current flows toward, in degrees clockwise from north in [0, 360); 0 for still water."""
    return pmod(F.degrees(atan2(to_exact_double(u), to_exact_double(v))), lit(360.0))


def knots(speed_ms: Column | str) -> Column:
    """Convert a speed from m/s to knots."""
    return column(speed_ms) * KNOTS_PER_MS


def intensity(speed_knots: Column | str) -> Column:
    """Normalise speed to [0, 1] for colouring map arrows, preserving nulls."""
    ratio = column(speed_knots) / FULL_INTENSITY_KNOTS
    return when(ratio > 1, 1.0).otherwise(ratio)


def compass_point(degrees: Column | str) -> Column:
    """Return the nearest of the 16 compass points, or a dash if the direction is null."""
    return coalesce(_sector_label(degrees, COMPASS_POINTS), lit(NO_COMPASS_POINT))


def compass_arrow(degrees: Column | str) -> Column:
    """Return the nearest of the 8 compass arrows, or an empty string if the direction is null."""
    return coalesce(_sector_label(degrees, COMPASS_ARROWS), lit(""))


def _sector_label(degrees: Column | str, labels: Sequence[str]) -> Column:
    sector = pmod(floor(column(degrees) / (360 / len(labels)) + 0.5), lit(len(labels)))
    return get(lit(list(labels)), sector.cast("int"))
