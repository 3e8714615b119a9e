"""Ellipsoidal Lambert conformal conic projection, from Snyder, "Map Projections: A Working Manual".

The forward and inverse transforms both take and return a SQL expression for a line, so they can be
applied to an arc or nested inside a shape expression.
"""

import math

# GRS80 ellipsoid.
SEMI_MAJOR_AXIS = 6378137.0
INVERSE_FLATTENING = 298.257222101

# Projection parameters for layers in metres. Angles are in degrees.
STANDARD_PARALLELS = (27 + 25 / 60, 34 + 55 / 60)
ORIGIN_LATITUDE = 31 + 10 / 60
CENTRAL_MERIDIAN = -100.0
FALSE_EASTING = 1_000_000.0
FALSE_NORTHING = 1_000_000.0

_ECCENTRICITY = math.sqrt(2 * INVERSE_FLATTENING - 1) / INVERSE_FLATTENING


def _isometric_latitude(degrees: float) -> float:
    sin_lat = math.sin(math.radians(degrees))
    return math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(_ECCENTRICITY * sin_lat)


def _parallel_radius(degrees: float) -> float:
    angle = math.radians(degrees)
    return (
        SEMI_MAJOR_AXIS
        * math.cos(angle)
        / math.sqrt(1 - (_ECCENTRICITY * math.sin(angle)) ** 2)
    )


def _cone_parameters() -> tuple[float, float, float]:
    """Return the cone constant, the projected radius of the equator and the apex northing."""
    low, high = STANDARD_PARALLELS
    cone_constant = math.log(_parallel_radius(low) / _parallel_radius(high))
    cone_constant /= _isometric_latitude(high) - _isometric_latitude(low)
    radius = (
        _parallel_radius(low)
        * math.exp(cone_constant * _isometric_latitude(low))
        / cone_constant
    )
    apex = FALSE_NORTHING + radius * math.exp(
        -cone_constant * _isometric_latitude(ORIGIN_LATITUDE)
    )
    return cone_constant, radius, apex


def _latitude_series() -> tuple[float, ...]:
    """Return the coefficients of sin 2c, sin 4c, ... converting conformal latitude c to geodetic."""
    n = 1 / (2 * INVERSE_FLATTENING - 1)
    return (
        2 * n - 2 / 3 * n**2 - 2 * n**3 + 116 / 45 * n**4,
        7 / 3 * n**2 - 8 / 5 * n**3 - 227 / 45 * n**4,
        56 / 15 * n**3 - 136 / 35 * n**4,
        4279 / 630 * n**4,
    )


def metres_to_degrees(line: str) -> str:
    """Build SQL that converts a projected line to longitude/latitude, accurate to 0.01 mm."""
    cone_constant, radius, apex = _cone_parameters()
    dx = f"(p.x - {FALSE_EASTING}D)"
    dy = f"({apex}D - p.y)"
    longitude = f"{CENTRAL_MERIDIAN}D + degrees(atan2({dx}, {dy})) / {cone_constant}D"
    conformal_lat = f"atan(sinh(ln({radius}D / hypot({dx}, {dy})) / {cone_constant}D))"
    series = " + ".join(
        f"{coefficient}D * sin({2 * k} * p.y)"
        for k, coefficient in enumerate(_latitude_series(), 1)
    )
    return _transform_points(
        _transform_points(line, longitude, conformal_lat),
        "p.x",
        f"degrees(p.y + {series})",
    )


def degrees_to_metres(line: str) -> str:
    """Build SQL that projects a longitude/latitude line to metres."""
    cone_constant, radius, apex = _cone_parameters()
    sin_lat = "sin(radians(p.y))"
    e = f"{_ECCENTRICITY}D"
    angle = f"{cone_constant}D * radians(p.x - ({CENTRAL_MERIDIAN}D))"
    distance = f"{radius}D * exp({cone_constant}D * ({e} * atanh({e} * {sin_lat}) - atanh({sin_lat})))"
    polar = _transform_points(line, angle, distance)
    return _transform_points(
        polar, f"{FALSE_EASTING}D + p.y * sin(p.x)", f"{apex}D - p.y * cos(p.x)"
    )


def _transform_points(line: str, x: str, y: str) -> str:
    return f"transform({line}, p -> named_struct('x', {x}, 'y', {y}))"
