"""Water levels converted between vertical datums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def datum_corrected_levels(levels: DataFrame, station: DataFrame, datum_offset: DataFrame) -> DataFrame:
    """Each level on its station's own datum, as ``corrected_level_m``, and how it got there (``correction``).

    ``none_needed``: the reading is on the station's datum.  ``converted``: both datums have a known zero
    height at the station, and their difference was added.  ``not_convertible``: anything else, with a NULL
    level.  Datums compare exactly.  A station's few zero heights travel with its row, so the levels are joined once.
    """
    zeros = (
        datum_offset.where(F.col("station_id").isNotNull() & F.col("vertical_datum").isNotNull())
        .groupBy("station_id", "vertical_datum").agg(F.max("zero_height_m").alias("zero"))
        .groupBy("station_id").agg(F.map_from_entries(F.collect_list(F.struct("vertical_datum", "zero"))).alias("zeros"))
    )
    stations = station.select("station_id", F.col("vertical_datum").alias("station_datum")).join(zeros, "station_id", "left")
    own, foreign = F.try_element_at("zeros", F.col("station_datum")), F.try_element_at("zeros", F.col("vertical_datum"))
    correction = (
        F.when(F.col("vertical_datum") == F.col("station_datum"), "none_needed")
        .when(own.isNotNull() & foreign.isNotNull(), "converted")
        .otherwise("not_convertible")
    )
    level = F.col("water_level_m_msl")
    return levels.join(stations, "station_id", "left").withColumn("correction", correction).select(
        "water_level_id", "station_id", "observed_at", "water_level_m_msl", "vertical_datum", "station_datum",
        F.when(F.col("correction") == "none_needed", level)
        .when(F.col("correction") == "converted", level + foreign - own)
        .cast("decimal(9,3)").alias("corrected_level_m"),
        "correction",
    )
