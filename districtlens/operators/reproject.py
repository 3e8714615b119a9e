"""Reproject layers and topologies between projected (metre) and geographic (degree) coordinates.

No datum shift is applied, because the NAD83 to WGS84 difference is below the maps' resolution.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from districtlens.functions.crs import (
    GEOGRAPHIC_CRS,
    LCC,
    PER_ROW,
    WGS84,
    get_crs,
    with_shape,
)
from districtlens.functions.geometry import GEOM
from districtlens.functions.projection import degrees_to_metres, metres_to_degrees
from districtlens.operators.topology import Topology


def to_wgs84(layer: DataFrame) -> DataFrame:
    """Reproject a layer to WGS84. Geographic coordinates pass through; an unknown CRS raises."""
    geometry = _convert_by_crs(
        get_crs(layer), _transform_rings_sql(metres_to_degrees("ring")), GEOM
    )
    return with_shape(layer, geometry, WGS84)


def to_lcc(layer: DataFrame) -> DataFrame:
    """Reproject a layer to LCC metres. LCC coordinates pass through; an unknown CRS raises."""
    geometry = _convert_by_crs(
        get_crs(layer), GEOM, _transform_rings_sql(degrees_to_metres("ring"))
    )
    return with_shape(layer, geometry, LCC)


def topology_to_wgs84(topology: Topology) -> Topology:
    """Reproject a topology to WGS84, preserving arc ids."""
    points = _convert_by_crs(topology.crs, metres_to_degrees("points"), "points")
    return replace(topology, arcs=topology.arcs.withColumn("points", points), crs=WGS84)


def _transform_rings_sql(ring_sql: str) -> str:
    return f"transform({GEOM}, rings -> transform(rings, ring -> {ring_sql}))"


def _convert_by_crs(crs: str, from_metres_sql: str, from_degrees_sql: str) -> Column:
    if crs != PER_ROW:
        return expr(from_metres_sql if crs == LCC else from_degrees_sql)
    return expr(
        f"""
        CASE WHEN crs = '{LCC}' THEN {from_metres_sql}
             WHEN crs IN {GEOGRAPHIC_CRS} THEN {from_degrees_sql}
             ELSE raise_error(concat('unknown coordinate system ', coalesce(crs, 'null'))) END"""
    )
