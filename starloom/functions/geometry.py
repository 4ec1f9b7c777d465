"""Areas of 2D shapes from their lengths ``a`` and ``b`` and height ``h``, and great-circle distances."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    cos,
    radians,
    sin,
    sqrt,
    when,
    zeroifnull,
)

# Circle areas use pi rounded to two decimal places.
PI = 3.14
EARTH_RADIUS_KM = 6371.0


class Shape(NamedTuple):
    """A shape's required dimensions and the formula that computes its area from them."""

    lengths: tuple[str, ...]
    area: Callable[..., Column]


SHAPES = {
    "square": Shape(("a",), lambda a: a * a),
    "rectangle": Shape(("a", "b"), lambda a, b: a * b),
    "triangle": Shape(("a", "h"), lambda a, h: a * h / 2),
    "circle": Shape(("a",), lambda a: PI * a * a),
    "trapezoid": Shape(("a", "b", "h"), lambda a, b, h: h * (a + b) / 2),
}


def area_by_shape(kind: Column, **lengths: Column) -> Column:
    """Return the area as a double, or null for an unknown shape or a missing length. Lengths may be negative."""
    areas = [
        when(
            kind == name,
            shape.area(
                *[lengths[dimension].cast("double") for dimension in shape.lengths]
            ),
        )
        for name, shape in SHAPES.items()
    ]
    return coalesce(*areas)


def sum_areas(area: Column) -> Column:
    """Sum areas independently of row order, returning 0 if there are none.

    Integer lengths give areas with at most two decimal places, so those below 1e24 in magnitude are summed exactly.
    """
    fits_decimal = F.abs(area) < 1e24
    decimal_sum = F.sum(when(fits_decimal, area.cast("decimal(26,2)")))
    overflow_sum = F.sum(when(~fits_decimal, area))
    return zeroifnull(decimal_sum).cast("double") + zeroifnull(overflow_sum)


def distance_km(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance between two structs with ``latitude`` and ``longitude`` in degrees."""
    sin_half_dlat, sin_half_dlon = (
        sin(radians(destination[name] - origin[name]) / 2)
        for name in ("latitude", "longitude")
    )
    haversine = sin_half_dlat * sin_half_dlat + sin_half_dlon * sin_half_dlon * cos(
        radians(origin.latitude)
    ) * cos(radians(destination.latitude))
    return (
        atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine))) * 2 * EARTH_RADIUS_KM
    )
