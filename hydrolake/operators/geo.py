"""Positions on the globe: distances, and cubes that make nearness an equality.

A radius search needs an equality to join on.  Latitude and longitude cells serve badly near the poles and
the date line, so points are placed in space instead and dealt to cubes of a given side: two points closer
than the side lie in the same cube or in neighbouring ones, wherever on the globe they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
POINT = ["x", "y", "z"]


def located(station: DataFrame, *columns: str) -> DataFrame:
    """``station_id``, the given columns, ``lat`` and ``lon`` in degrees, and the point ``x, y, z`` in km.

    Stations at (0, 0), the mark of an unknown position, or off the globe have no row.
    """
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    known = ~((lat == 0) & (lon == 0)) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return station.where(known).select("station_id", *columns, lat.alias("lat"), lon.alias("lon")).select(
        "*",
        (EARTH_KM * F.cos(F.radians("lat")) * F.cos(F.radians("lon"))).alias("x"),
        (EARTH_KM * F.cos(F.radians("lat")) * F.sin(F.radians("lon"))).alias("y"),
        (EARTH_KM * F.sin(F.radians("lat"))).alias("z"),
    )


def distance_km(lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str) -> Column:
    """Great-circle distance of two positions in degrees (haversine, exact for small distances too)."""
    up = F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2)
    across = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    h = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def cubes_around(middle: Column) -> Column:
    """The cube itself and its 26 neighbours."""
    steps = F.array(*[F.lit(s).cast("long") for s in (-1, 0, 1)])
    return F.flatten(F.transform(steps, lambda i: F.flatten(F.transform(steps, lambda j: F.transform(
        steps, lambda k: F.struct((middle.x + i).alias("x"), (middle.y + j).alias("y"), (middle.z + k).alias("z")))))))
