"""Great-circle distances and conversion between WGS 84 degrees and UTM metres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonesense.functions.numeric import double_literal, weighted_sum

# The Earth's equatorial radius, used for all distances between towers.
EQUATORIAL_RADIUS_KM = 6378.137

# The WGS 84 ellipsoid and the constants of the northern UTM zones.
_FLATTENING = 1 / 298.257223563
_UTM_SCALE_FACTOR = 0.9996
_FALSE_EASTING = 500_000

# Krueger series in the third flattening (Karney 2011), accurate to 1 mm within 30 degrees of the central meridian.
_THIRD_FLATTENING = _FLATTENING / (2 - _FLATTENING)
_ECCENTRICITY = double_literal(2 * _THIRD_FLATTENING**0.5 / (1 + _THIRD_FLATTENING))
_METRES_PER_RADIAN = double_literal(
    _UTM_SCALE_FACTOR
    * 1000
    * EQUATORIAL_RADIUS_KM
    / (1 + _THIRD_FLATTENING)
    * (1 + _THIRD_FLATTENING**2 / 4 + _THIRD_FLATTENING**4 / 64)
)
_FORWARD_COEFFS = (
    _THIRD_FLATTENING / 2
    - 2 * _THIRD_FLATTENING**2 / 3
    + 5 * _THIRD_FLATTENING**3 / 16
    + 41 * _THIRD_FLATTENING**4 / 180,
    13 * _THIRD_FLATTENING**2 / 48
    - 3 * _THIRD_FLATTENING**3 / 5
    + 557 * _THIRD_FLATTENING**4 / 1440,
    61 * _THIRD_FLATTENING**3 / 240 - 103 * _THIRD_FLATTENING**4 / 140,
    49561 * _THIRD_FLATTENING**4 / 161280,
)
_INVERSE_COEFFS = (
    _THIRD_FLATTENING / 2
    - 2 * _THIRD_FLATTENING**2 / 3
    + 37 * _THIRD_FLATTENING**3 / 96
    - _THIRD_FLATTENING**4 / 360,
    _THIRD_FLATTENING**2 / 48
    + _THIRD_FLATTENING**3 / 15
    - 437 * _THIRD_FLATTENING**4 / 1440,
    17 * _THIRD_FLATTENING**3 / 480 - 37 * _THIRD_FLATTENING**4 / 840,
    4397 * _THIRD_FLATTENING**4 / 161280,
)
_LATITUDE_COEFFS = (
    2 * _THIRD_FLATTENING
    - 2 * _THIRD_FLATTENING**2 / 3
    - 2 * _THIRD_FLATTENING**3
    + 116 * _THIRD_FLATTENING**4 / 45,
    7 * _THIRD_FLATTENING**2 / 3
    - 8 * _THIRD_FLATTENING**3 / 5
    - 227 * _THIRD_FLATTENING**4 / 45,
    56 * _THIRD_FLATTENING**3 / 15 - 136 * _THIRD_FLATTENING**4 / 35,
    4279 * _THIRD_FLATTENING**4 / 630,
)


def haversine_km(
    lat1: str, lon1: str, lat2: str, lon2: str, radius: float = EQUATORIAL_RADIUS_KM
) -> str:
    """Return the great-circle distance between two points given in degrees; null if any coordinate is null."""
    haversine = f"""pow(sin(radians({lat2} - {lat1}) / 2), 2)
                    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    # least and greatest skip nulls, so check for null coordinates before clamping.
    return f"""CASE WHEN {lat1} + {lon1} + {lat2} + {lon2} IS NOT NULL
               THEN {double_literal(2 * radius)} * asin(sqrt(least(1D, greatest(0D, {haversine})))) END"""


def with_utm(points_df: DataFrame, utm_zone: int) -> DataFrame:
    """Add easting ``x`` and northing ``y`` in a northern UTM zone, from ``latitude`` and ``longitude``."""
    sin_lat = "sin(radians(latitude))"
    conformal_df = points_df.selectExpr(
        "*",
        f"sinh(atanh({sin_lat}) - {_ECCENTRICITY} * atanh({_ECCENTRICITY} * {sin_lat})) AS _tangent",
        f"radians(longitude - ({central_meridian(utm_zone)})) AS _offset",
    )
    spherical_df = conformal_df.selectExpr(
        "*",
        "atan2(_tangent, cos(_offset)) AS _north",
        "atanh(sin(_offset) / hypot(1, _tangent)) AS _east",
    )
    east_correction, north_correction = _corrections(_FORWARD_COEFFS)
    return spherical_df.selectExpr(
        *points_df.columns,
        f"{_FALSE_EASTING} + {_METRES_PER_RADIAN} * (_east + {east_correction}) AS x",
        f"{_METRES_PER_RADIAN} * (_north + {north_correction}) AS y",
    )


def with_lat_lon(points_df: DataFrame, utm_zone: int) -> DataFrame:
    """Add ``latitude`` and ``longitude``, from easting ``x`` and northing ``y`` in a northern UTM zone."""
    planar_df = points_df.selectExpr(
        "*",
        f"(x - {_FALSE_EASTING}) / {_METRES_PER_RADIAN} AS _east",
        f"y / {_METRES_PER_RADIAN} AS _north",
    )
    east_correction, north_correction = _corrections(_INVERSE_COEFFS)
    spherical_df = planar_df.selectExpr(
        *points_df.columns,
        f"_east - {east_correction} AS _east",
        f"_north - {north_correction} AS _north",
    )
    conformal_df = spherical_df.selectExpr(
        "*", "asin(sin(_north) / cosh(_east)) AS _conformal"
    )
    lat_correction = weighted_sum(
        {
            f"sin({2 * k} * _conformal)": coeff
            for k, coeff in enumerate(_LATITUDE_COEFFS, 1)
        }
    )
    return conformal_df.selectExpr(
        *points_df.columns,
        f"degrees(_conformal + {lat_correction}) AS latitude",
        f"{central_meridian(utm_zone)} + degrees(atan2(sinh(_east), cos(_north))) AS longitude",
    )


def central_meridian(utm_zone: int) -> int:
    """Return the longitude of a UTM zone's central meridian."""
    if not 1 <= utm_zone <= 60:
        raise ValueError(f"UTM zones are numbered 1 to 60, got {utm_zone}")
    return 6 * utm_zone - 183


def _corrections(series: Sequence[float]) -> tuple[str, str]:
    """Return the ellipsoidal correction terms for the ``_east`` and ``_north`` coordinates."""
    terms = [(2 * k, coeff) for k, coeff in enumerate(series, 1)]
    return (
        weighted_sum(
            {f"cos({k} * _north) * sinh({k} * _east)": coeff for k, coeff in terms}
        ),
        weighted_sum(
            {f"sin({k} * _north) * cosh({k} * _east)": coeff for k, coeff in terms}
        ),
    )
