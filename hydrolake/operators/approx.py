"""Approximate aggregates over the report and the raw readings.

Sketch states are fixed-size per group (a quantile summary, a HyperLogLog++
register array), so their cost does not grow with the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake import schemas as S

# Quantile summary accuracy: rank error at most rows / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (2% bound is four deviations).
DISTINCT_RSD = 0.005
# Share of all rows above which a station is reported as heavy.
HEAVY_SHARE = 0.01


def approx_hourly_rain_quantiles(report: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 95th percentile of complete hourly rain per province, from a quantile summary."""
    q = F.percentile_approx("rainfall_1h_mm", [0.5, 0.95], accuracy)
    return (report.where(F.col("is_complete"))
            .groupBy("province_name")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("province_name", "rows", F.col("q")[0].cast(S.RAIN_HOURLY).alias("p50_mm"),
                    F.col("q")[1].cast(S.RAIN_HOURLY).alias("p95_mm")))


def approx_reporting_stations(report: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct stations reporting each hour, from a HyperLogLog++ sketch per hour."""
    return (report.where(F.col("report_hour").isNotNull())
            .groupBy("report_hour")
            .agg(F.approx_count_distinct("station_code", rsd).cast("long").alias("stations_estimate")))


def approx_heavy_stations(rain: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Stations sending more than ``share`` of all rain rows.

    Per-station counts are combined map-side, so each task ships one row per
    station it saw; the counts are exact, which is within any error bound.
    """
    rows = rain.where(F.col("station_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
            .where(F.col("estimated_rows") > total * F.lit(share))
            .select("station_id", "estimated_rows", (F.col("estimated_rows") / total).cast("double").alias("share")))
