"""Geospatial functions using a spherical Earth model. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, conv, cos, floor, least, lit, radians, sin, sqrt

from rentspark.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371

_Z_ORDER_STEPS_PER_DEGREE = 5_000_000


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether latitude and longitude are in range. Null, NaN and infinite values do not pass."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def grid_cell(degrees: ColumnOrName, cells_per_degree: Column | int) -> Column:
    """Return the row or column index of the grid cell containing the coordinate."""
    return floor(as_column(degrees) * cells_per_degree).cast("int")


def distance_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Compute the haversine great-circle distance, which is exactly 0 for identical coordinates."""
    lat_term = F.pow(
        sin(radians(as_column(other_latitude) - as_column(latitude)) / 2), 2
    )
    lon_term = F.pow(
        sin(radians(as_column(other_longitude) - as_column(longitude)) / 2), 2
    )
    haversine = (
        lat_term + cos(radians(latitude)) * cos(radians(other_latitude)) * lon_term
    )
    return asin(least(sqrt(haversine), lit(1.0))) * (2 * EARTH_RADIUS_KM)


def cartesian_km(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, which need no special handling at the poles or the antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_KM,
    }


def z_order(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Compute the Z-order (Morton) code at a resolution of about two centimetres."""
    return _spread_bits(latitude) * 2 + _spread_bits(longitude)


def _spread_bits(degrees: ColumnOrName) -> Column:
    """Spread a coordinate's bits for interleaving. Parsing binary digits as base 4 puts a zero bit between them."""
    quantized = floor((as_column(degrees) + 180) * _Z_ORDER_STEPS_PER_DEGREE)
    return conv(F.bin(quantized), 4, 10).cast("bigint")
