"""Rain as maps and storms see it: one value per gauge and quarter hour, storms in space and time, and map grids."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.functions import hour_floor
from hydrolake.operators.components import components
from hydrolake.operators.geo import POINT, distance_km, located
from hydrolake.operators.timeseries import MICROS_PER_HOUR, epoch_micros
from hydrolake.session import stored

QUARTERS = 4
HEAVY_MM = 10
STORM_REACH_KM = 25.0
GRID_REACH_KM = 50.0
CELLS_PER_DEGREE = 4


def gauge_hours(rain: DataFrame, station: DataFrame, quality_flag: DataFrame) -> DataFrame:
    """``station_id, report_hour, rain_mm, quarters``: usable rain of each hour, every quarter hour counted once.

    Readings that break the table's constraints don't count: unknown time, arrival, station or quality code, or
    negative rain.  Of the others stamped in a quarter hour the latest arrival speaks for it, ties to the largest
    id.  ``quarters`` counts the quarter hours that hold a usable value.  The four winners of an hour are picked
    in one aggregate, which reduces a gauge that replays its readings before the shuffle.
    """
    valid = rain.where(F.col("received_at").isNotNull() & F.col("observed_at").isNotNull()
                       & (F.col("rainfall_mm").isNull() | (F.col("rainfall_mm") >= 0)))
    known = (valid.join(quality_flag.select("quality_code", "usable_for_report"), "quality_code")
             .join(station.select("station_id"), "station_id", "left_semi"))
    reading = F.struct("received_at", "rainfall_id", "rainfall_mm", "usable_for_report")
    quarter = F.floor(F.minute("observed_at") / 15)
    latest = known.groupBy("station_id", hour_floor("observed_at").alias("report_hour")).agg(
        *[F.max(F.when(quarter == i, reading)).alias(f"q{i}") for i in range(QUARTERS)])
    values = F.array(*[F.when(F.col(f"q{i}.usable_for_report"), F.col(f"q{i}.rainfall_mm")) for i in range(QUARTERS)])
    held = latest.select("station_id", "report_hour", F.array_compact(values).alias("held")).where(F.size("held") > 0)
    zero = F.lit(0).cast(S.RAIN_HOURLY)
    total = F.aggregate("held", zero, lambda a, b: (a + b).cast(S.RAIN_HOURLY))
    return held.select("station_id", "report_hour", total.alias("rain_mm"), F.size("held").alias("quarters"))


# --- storms ---

# Any two points of a cube with this side lie within STORM_REACH_KM of each other.
_TILE_KM = 0.577 * STORM_REACH_KM
_AXIS_BITS = 10  # the globe is under 2**10 tiles wide
_HOUR = 1 << 3 * _AXIS_BITS
# Tiles more than two apart along an axis lie out of reach of each other.
_AROUND = [(x << 2 * _AXIS_BITS) + (y << _AXIS_BITS) + z for x, y, z in product(range(-2, 3), repeat=3)]


def _tile() -> Column:
    """The station's tile as one number below ``_HOUR``."""
    x, y, z = [F.floor(F.col(c) / _TILE_KM) + (1 << _AXIS_BITS - 1) for c in POINT]
    return F.shiftleft(x, 2 * _AXIS_BITS) + F.shiftleft(y, _AXIS_BITS) + z


def storm_events(hours: DataFrame, station: DataFrame, heavy_mm: float = HEAVY_MM) -> DataFrame:
    """Heavy hours of nearby gauges in adjoining hours, joined into storms; one row per storm.

    Heavy hours are linked when at most one hour and ``STORM_REACH_KM`` apart; whatever links reach is one storm.
    All gauges of a tile are within reach of each other, so a tile's heavy gauges in one hour are a single node
    from the start.  Gauges of different tiles are compared only where both have heavy rain in adjoining hours, so
    a denser network does not mean a table of all its neighbours.
    """
    places = located(station).withColumn("tile", _tile())
    number = F.floor(epoch_micros("report_hour") / MICROS_PER_HOUR)
    heavy = stored(
        hours.where(F.col("rain_mm") >= heavy_mm).join(places.select("station_id", "lat", "lon", "tile"), "station_id")
        .select("station_id", "report_hour", "rain_mm", "lat", "lon", "tile", (number * _HOUR + F.col("tile")).alias("node")), "heavy-hours")
    nodes = heavy.select("node").distinct()
    onward = nodes.select(F.col("node").alias("a"), (F.col("node") + _HOUR).alias("node")).join(nodes, "node").select("a", F.col("node").alias("b"))
    tiles = places.select("tile").distinct()
    beside = (tiles.select("tile", F.explode(F.array(*[F.lit(d).cast("long") for d in _AROUND if d > 0])).alias("way"))
              .join(tiles.select(F.col("tile").alias("other")), F.col("tile") + F.col("way") == F.col("other")).select("tile", "way"))
    steps = F.array(*[F.lit(s * _HOUR).cast("long") for s in (-1, 0, 1)])
    across = (heavy.select("tile", F.col("node").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a")).join(beside, "tile")
              .select("a", "lat_a", "lon_a", F.explode(F.transform(steps, lambda s: F.col("a") + F.col("way") + s)).alias("b"))
              .join(heavy.select(F.col("node").alias("b"), "lat", "lon"), "b")
              .where(distance_km("lat_a", "lon_a", "lat", "lon") <= STORM_REACH_KM).select("a", "b").distinct())
    storm = components(onward.union(across)).select(F.col("id").alias("node"), "component")
    first = F.min(F.struct("report_hour", "station_id"))
    per_station = (heavy.join(storm, "node", "left").withColumn("storm", F.coalesce("component", "node"))
                   .groupBy("storm", "station_id")
                   .agg(first.alias("first"), F.max("report_hour").alias("last"), F.count(F.lit(1)).alias("hours"),
                        F.sum("rain_mm").alias("total"), F.max("rain_mm").alias("peak")))
    return per_station.groupBy("storm").agg(
        F.min("first").alias("first"), F.max("last").alias("end_hour"), F.count(F.lit(1)).alias("stations"),
        F.sum("hours").alias("station_hours"), F.sum("total").cast(S.RAIN_HOURLY).alias("total_rain_mm"),
        F.max("peak").cast(S.RAIN_HOURLY).alias("peak_rain_mm"),
    ).select(F.col("first.report_hour").alias("start_hour"), F.col("first.station_id").alias("first_station_id"),
             "end_hour", "stations", "station_hours", "total_rain_mm", "peak_rain_mm")


# --- map grid ---


def cells_in_reach(station: DataFrame, reach_km: float = GRID_REACH_KM) -> DataFrame:
    """``station_id, cell_latitude, cell_longitude, weight``: map cells whose centre a gauge speaks for.

    The candidates are the rows and columns of cells that a circle around the gauge can touch.  Columns wrap at
    the date line; where the circle holds a pole it touches all of them.
    """
    reach = reach_km / 6371.0
    rows = range(-90 * CELLS_PER_DEGREE, 90 * CELLS_PER_DEGREE)
    columns = 360 * CELLS_PER_DEGREE
    height = F.lit(reach) * 180 / F.lit(3.141592653589793)
    touched = lambda degrees: F.floor(degrees * CELLS_PER_DEGREE)
    polar = F.abs("lat") + height >= 90
    width = F.when(polar, 180.0).otherwise(F.degrees(F.asin(F.least(F.sin(F.lit(reach)) / F.cos(F.radians("lat")), F.lit(1.0)))))
    row = F.sequence(F.greatest(touched(F.col("lat") - height), F.lit(rows.start)), F.least(touched(F.col("lat") + height), F.lit(rows.stop - 1)))
    column = F.sequence(touched(F.col("lon") - F.col("width")), touched(F.col("lon") + F.col("width")))
    wrapped = lambda c: F.pmod(c + columns // 2, F.lit(columns)) - columns // 2
    centre = lambda index: (F.col(index) + 0.5) / CELLS_PER_DEGREE
    cells = (located(station).withColumn("width", width)
             .select("station_id", "lat", "lon", F.explode(row).alias("row"), F.array_distinct(F.transform(column, wrapped)).alias("columns"))
             .select("station_id", "lat", "lon", "row", F.explode("columns").alias("column"))
             .withColumn("km", distance_km("lat", "lon", centre("row"), centre("column"))))
    km = F.greatest("km", F.lit(1.0))
    return cells.where(F.col("km") <= reach_km).select(
        "station_id", centre("row").cast("decimal(6,3)").alias("cell_latitude"),
        centre("column").cast("decimal(6,3)").alias("cell_longitude"), (1 / (km * km)).alias("weight"))


def rainfall_grid(hours: DataFrame, station: DataFrame) -> DataFrame:
    """Hourly rain of each map cell: the mean of the complete gauges in reach, weighted by their inverse squared distance.

    Each gauge-hour is dealt to the few cells it speaks for and combined before the shuffle.  The mean is held
    between its smallest and largest value, which rounding could otherwise overstep.
    """
    rain = F.col("rain_mm").cast("double")
    mean = F.sum(F.col("weight") * rain) / F.sum("weight")
    return (hours.where(F.col("quarters") == QUARTERS).join(cells_in_reach(station), "station_id")
            .groupBy("cell_latitude", "cell_longitude", "report_hour")
            .agg(F.count(F.lit(1)).alias("stations"), F.greatest(F.min(rain), F.least(F.max(rain), mean)).alias("rain_mm")))
