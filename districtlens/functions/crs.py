"""Coordinate reference systems (CRS): layer metadata and detection from WKT definitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from districtlens.functions import projection
from districtlens.functions.geometry import GEOM

LCC = "lcc"
NAD83 = "nad83"
WGS84 = "wgs84"
GEOGRAPHIC_CRS = (NAD83, WGS84)
SUPPORTED_CRS = (LCC, *GEOGRAPHIC_CRS)

# Metadata value for layers that store a CRS per row, in the `crs` column.
PER_ROW = "per_row"

# Maximum deviation from a parameter's expected value; publishers round to different precisions.
TOLERANCE = 1e-6

_PARALLELS = ("Standard_Parallel_1", "Standard_Parallel_2")
_LCC_PARAMETERS = {
    "False_Easting": projection.FALSE_EASTING,
    "False_Northing": projection.FALSE_NORTHING,
    "Central_Meridian": projection.CENTRAL_MERIDIAN,
    "Latitude_Of_Origin": projection.ORIGIN_LATITUDE,
}


class CoordinateSystemError(ValueError):
    """Raised when a layer's CRS is missing, unknown or unsuitable for the operation."""


def with_shape(layer: DataFrame, shape: Column, crs: str | None = None) -> DataFrame:
    """Set the geometry column and tag it with `crs`, defaulting to the layer's current CRS."""
    return layer.withColumn(
        GEOM, shape.alias(GEOM, metadata={"crs": crs or get_crs(layer)})
    )


def with_crs(layer: DataFrame, crs: str) -> DataFrame:
    """Set the CRS metadata on the geometry column without reprojecting."""
    return layer.withMetadata(GEOM, {"crs": crs})


def get_crs(layer: DataFrame) -> str:
    """Return the CRS of the geometry column, raising if it is missing or unknown."""
    crs = layer.schema[GEOM].metadata.get("crs")
    if crs not in (*SUPPORTED_CRS, PER_ROW):
        raise CoordinateSystemError(
            f"unknown coordinate system {crs!r}; expected one of {SUPPORTED_CRS}"
        )
    return crs


def crs_to_wkt(crs: str) -> str:
    """Return the WKT definition of a supported CRS, as stored in a .prj file."""
    if crs == WGS84:
        return _geographic_wkt("WGS_1984", "WGS_1984", 298.257223563)
    if crs == NAD83:
        return _geographic_wkt(
            "North_American_1983", "GRS_1980", projection.INVERSE_FLATTENING
        )
    if crs != LCC:
        raise CoordinateSystemError(f"there is no single definition of {crs!r}")
    values = _LCC_PARAMETERS | dict(zip(_PARALLELS, projection.STANDARD_PARALLELS))
    parameters = ",".join(
        f'PARAMETER["{name}",{value}]' for name, value in values.items()
    )
    return (
        f'PROJCS["NAD_1983_Lambert_Conformal_Conic",{crs_to_wkt(NAD83)},'
        f'PROJECTION["Lambert_Conformal_Conic"],{parameters},UNIT["Meter",1.0]]'
    )


def describe_wkt(column: str) -> dict[str, Column]:
    """Parse a WKT column into crs, parallel_low, parallel_high and unit_metres columns.

    The CRS is identified by its datum and parameters, regardless of its name or formatting. `crs`
    is a supported CRS, 'unsupported' or 'missing'.
    """
    normalized = f"regexp_replace(lower(`{column}`), r'[\\s\\ufeff]', '')"

    def extract_parameter(name: str) -> str:
        pattern = rf'parameter\["{name.lower()}",([^,\]]+)'
        return f"try_cast(regexp_extract({normalized}, r'{pattern}') AS double)"

    def matches(pattern: str) -> str:
        return f"{normalized} RLIKE r'{pattern}'"

    parallels = ", ".join(map(extract_parameter, _PARALLELS))
    low = f"least({parallels})"
    high = f"greatest({parallels})"
    # Skip the first unit: in a projected CRS it is the angular unit of the base geographic CRS.
    units = rf"""regexp_extract_all({normalized}, r'unit\["[^"]*",([^,\]]+)')"""
    unit = f"try_cast(get({units}, 1) AS double)"

    expected = {
        extract_parameter(name): value for name, value in _LCC_PARAMETERS.items()
    }
    expected |= dict(zip((low, high), projection.STANDARD_PARALLELS)) | {unit: 1.0}
    checks = [
        f"abs({actual} - ({value}D)) <= {TOLERANCE}"
        for actual, value in expected.items()
    ]
    is_lcc = matches(r'projection\["lambert_conformal_conic(_2sp)?"')
    is_nad83 = matches(r'datum\["(d_)?north_american_1983"')
    is_wgs84 = matches(r'datum\["(d_)?wgs_1984"')
    is_geographic = matches(r"^geogcs\[")
    crs = f"""
        CASE WHEN `{column}` IS NULL THEN 'missing'
             WHEN {is_lcc} AND {is_nad83} AND {" AND ".join(checks)} THEN '{LCC}'
             WHEN {is_geographic} AND {is_nad83} THEN '{NAD83}'
             WHEN {is_geographic} AND {is_wgs84} THEN '{WGS84}'
             ELSE 'unsupported' END"""
    columns = {
        "crs": crs,
        "parallel_low": low,
        "parallel_high": high,
        "unit_metres": unit,
    }
    return {name: expr(sql) for name, sql in columns.items()}


def _geographic_wkt(datum: str, ellipsoid: str, inverse_flattening: float) -> str:
    spheroid = (
        f'SPHEROID["{ellipsoid}",{projection.SEMI_MAJOR_AXIS},{inverse_flattening}]'
    )
    return (
        f'GEOGCS["GCS_{datum}",DATUM["D_{datum}",{spheroid}],'
        'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
    )
