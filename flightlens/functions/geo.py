"""Airport coordinate checks and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_coordinates(prefix: str = "") -> Column:
    """Return whether ``<prefix>latitude`` and ``<prefix>longitude`` are known. Exactly 0 is a sentinel for unknown."""
    return (col(f"{prefix}latitude") != 0) & (col(f"{prefix}longitude") != 0)


def route_distance_km() -> Column:
    """Return the great-circle distance between the ``origin_`` and ``dest_`` coordinates, or null if any is unknown."""
    origin_lat = radians("origin_latitude")
    dest_lat = radians("dest_latitude")
    delta_lon = radians("dest_longitude") - radians("origin_longitude")
    haversine = (
        sin((dest_lat - origin_lat) / 2) ** 2
        + cos(origin_lat) * cos(dest_lat) * sin(delta_lon / 2) ** 2
    )
    distance = 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
    return when(has_coordinates("origin_") & has_coordinates("dest_"), distance)
