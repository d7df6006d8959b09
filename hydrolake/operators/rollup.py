"""Quality-aware rollup of 15-minute rain to station-hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolake import schemas as S
from hydrolake.functions import hour_floor, quality_mask
from hydrolake.operators.joins import attach_quality

HOURLY_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("report_hour", T.TimestampNTZType()),
    T.StructField("rainfall_1h_mm", S.RAIN_HOURLY), T.StructField("reading_count", T.LongType()),
    T.StructField("usable_count", T.LongType()),
])


def hourly_rainfall(rain: DataFrame, quality_flag: DataFrame, rain_type=S.RAIN_HOURLY) -> DataFrame:
    """Roll rain up to one row per station and hour.

    Rows take part when station and time are known and the quality code matches
    a policy code exactly.  ``rainfall_1h_mm`` sums usable values (NULL when no
    usable value is known: missing is not zero), ``reading_count`` counts the
    rows taking part and ``usable_count`` the usable non-NULL values.  Repeated
    and re-sent rows each count.

    The three aggregates run in one hash aggregate with a map-side partial
    step, so a station with a large share of rows is pre-combined per task
    before the shuffle on (station, hour).
    """
    usable_mm = quality_mask("rainfall_mm", "usable_for_report")
    return (
        attach_quality(
            rain.where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull())
            .select("station_id", "observed_at", "rainfall_mm", "quality_code"),
            quality_flag,
        )
        .groupBy("station_id", hour_floor("observed_at").alias("report_hour"))
        .agg(
            F.sum(usable_mm).cast(rain_type).alias("rainfall_1h_mm"),
            F.count(F.lit(1)).alias("reading_count"),
            F.count(usable_mm).alias("usable_count"),
        )
    )


def summed_hours(partials: DataFrame, rain_type=S.RAIN_HOURLY) -> DataFrame:
    """Hourly rain of all readings from that of parts of them: sums and counts add up per station-hour."""
    return partials.groupBy("station_id", "report_hour").agg(
        F.sum("rainfall_1h_mm").cast(rain_type).alias("rainfall_1h_mm"),
        F.sum("reading_count").alias("reading_count"), F.sum("usable_count").alias("usable_count"))
