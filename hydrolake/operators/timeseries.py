"""Time-series analytics per station: daily totals, rolling sums, changes, runs and volumes.

Per-station windows only ever see one row per station and time (hourly
rollups, latest versions or unique report keys), so a window partition is
bounded by the length of the period, however many raw rows a station sends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.functions import seconds_between
from hydrolake.operators.versions import latest_version

_EPOCH = dt.datetime(1970, 1, 1)
HOUR_S = 3600
MICROS_PER_HOUR = 3_600_000_000


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less stamp, independent of the session zone."""
    return (seconds_between(F.lit(_EPOCH).cast("timestamp_ntz"), ts) * 1_000_000).cast("long")


def station_daily_rainfall(hourly: DataFrame, expected_readings: int = 4) -> DataFrame:
    """Daily usable rain per station from the hourly rollup, with hours seen and fully observed."""
    full = (F.col("reading_count") == expected_readings) & (F.col("usable_count") == expected_readings)
    return (hourly.groupBy("station_id", F.to_date("report_hour").alias("day"))
            .agg(F.sum("rainfall_1h_mm").cast(S.RAIN_HOURLY).alias("rain_mm"),
                 F.count(F.lit(1)).alias("rain_hours"),
                 F.count_if(full).alias("full_hours"),
                 F.max("rainfall_1h_mm").cast(S.RAIN_HOURLY).alias("max_hour_mm")))


def rolling_rainfall_accumulation(hourly: DataFrame, windows_h: tuple[int, ...] = (3, 24)) -> DataFrame:
    """Trailing rain sums over (h - w hours, h] at every station-hour, by time not row count."""
    hour_index = F.floor(epoch_micros("report_hour") / MICROS_PER_HOUR)
    base = hourly.select("station_id", "report_hour", "rainfall_1h_mm", hour_index.alias("_h"))
    ordered = Window.partitionBy("station_id").orderBy("_h")
    sums = [F.sum("rainfall_1h_mm").over(ordered.rangeBetween(-(w - 1), 0)).cast(S.RAIN_HOURLY).alias(f"rain_{w}h_mm")
            for w in windows_h]
    return base.select("station_id", "report_hour", "rainfall_1h_mm", *sums)


def usable_latest_levels(levels: DataFrame, quality_flag: DataFrame, measure: str) -> DataFrame:
    """Latest version per (station, time) whose ``measure`` is known and quality usable."""
    usable = quality_flag.where(F.col("usable_for_report")).select("quality_code")
    latest = latest_version(levels, ["station_id", "observed_at"], "water_level_id")
    return latest.where(F.col(measure).isNotNull()).join(usable, "quality_code")


def level_rate_of_rise(levels: DataFrame, quality_flag: DataFrame) -> DataFrame:
    """Hour-on-hour change of the level: each kept reading against the one exactly an hour before.

    An equi-join on (station, time + 1 hour) rather than a lag, so a reading
    stamped between the two hours cannot stand in for the previous hour.
    """
    kept = usable_latest_levels(levels, quality_flag, "water_level_m_msl").select(
        "station_id", "observed_at", "water_level_m_msl")
    previous = kept.select("station_id", (F.col("observed_at") + F.expr("INTERVAL 1 HOUR")).alias("observed_at"),
                           F.col("water_level_m_msl").alias("previous_level_m_msl"))
    return (kept.join(previous, ["station_id", "observed_at"], "left")
            .select("station_id", "observed_at", "water_level_m_msl", "previous_level_m_msl",
                    (F.col("water_level_m_msl") - F.col("previous_level_m_msl")).cast("decimal(8,3)").alias("rise_m")))


def unique_report_rows(audit: DataFrame) -> DataFrame:
    """Audit report rows whose (station, hour) key is held once and whose hour is known."""
    return (audit.where(F.col("report_hour").isNotNull())
            .groupBy("station_code", "report_hour")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("water_situation").alias("water_situation"),
                 F.max("water_level_m_msl").alias("water_level_m_msl"))
            .where(F.col("_n") == 1).drop("_n"))


def situation_transitions(audit: DataFrame) -> DataFrame:
    """Rows where a station's situation differs from its previous unique report row."""
    rows = unique_report_rows(audit)
    w = Window.partitionBy("station_code").orderBy("report_hour")
    prev = rows.select("station_code", "report_hour", "water_situation",
                       F.lag("water_situation").over(w).alias("from_situation"),
                       F.lag("report_hour").over(w).alias("prev_hour"))
    gap_h = seconds_between("prev_hour", "report_hour").cast("double") / HOUR_S
    return (prev.where(F.col("from_situation").isNotNull() & (F.col("from_situation") != F.col("water_situation")))
            .select("station_code", "report_hour", "from_situation",
                    F.col("water_situation").alias("to_situation"), gap_h.alias("hours_since_previous")))


def over_bank_episodes(audit: DataFrame) -> DataFrame:
    """Maximal runs of OVER_BANK rows at exact one-hour steps, per station.

    Gaps and islands: within a station and a position inside the hour, the
    hour index minus the row number is constant along a run.
    """
    rows = unique_report_rows(audit).where(F.col("water_situation") == "OVER_BANK")
    micros = epoch_micros("report_hour")
    rows = rows.select("*", F.floor(micros / MICROS_PER_HOUR).alias("_h"),
                       F.pmod(micros, F.lit(MICROS_PER_HOUR)).alias("_phase"))
    w = Window.partitionBy("station_code", "_phase").orderBy("_h")
    islands = rows.select("*", (F.col("_h") - F.row_number().over(w)).alias("_island"))
    return (islands.groupBy("station_code", "_phase", "_island")
            .agg(F.min("report_hour").alias("start_hour"), F.max("report_hour").alias("end_hour"),
                 F.count(F.lit(1)).alias("hours"), F.max("water_level_m_msl").alias("peak_level_m_msl"))
            .select("station_code", "start_hour", "end_hour", "hours", "peak_level_m_msl"))


def daily_flow_volume(levels: DataFrame, quality_flag: DataFrame) -> DataFrame:
    """Daily volume through each station from the latest usable hourly discharges."""
    kept = usable_latest_levels(levels, quality_flag, "discharge_cms")
    return (kept.groupBy("station_id", F.to_date("observed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.sum(F.col("discharge_cms") * F.lit(3600)).cast(S.RAIN_HOURLY).alias("volume_m3"),
                 F.avg(F.col("discharge_cms").cast("double")).alias("mean_discharge_cms")))


# Trailing rain at or above which a station-hour is on alert, in mm.
ALERT_3H_MM = 30
ALERT_24H_MM = 60


def _runs(rows: DataFrame, partition: str, time_col: str, step_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Adds ``_run``: rows of one partition at consecutive ``step`` times share a run number."""
    idx = F.floor(epoch_micros(time_col) / step_micros)
    w = Window.partitionBy(partition).orderBy("_idx")
    return rows.withColumn("_idx", idx).withColumn("_run", F.col("_idx") - F.row_number().over(w))


def rain_intensity_alerts(rolling: DataFrame, warn_3h_mm: float = ALERT_3H_MM,
                          warn_24h_mm: float = ALERT_24H_MM) -> DataFrame:
    """Runs of consecutive station-hours whose trailing 3-hour or 24-hour rain reaches a warning level.

    One row per run: its first and last hour, length and peak trailing sums.
    The per-station window sees one row per alert hour only.
    """
    alert = rolling.where((F.col("rain_3h_mm") >= warn_3h_mm) | (F.col("rain_24h_mm") >= warn_24h_mm))
    return (_runs(alert, "station_id", "report_hour")
            .groupBy("station_id", "_run")
            .agg(F.min("report_hour").alias("start_hour"), F.max("report_hour").alias("end_hour"),
                 F.count(F.lit(1)).alias("hours"), F.max("rain_3h_mm").alias("peak_3h_mm"),
                 F.max("rain_24h_mm").alias("peak_24h_mm"))
            .drop("_run"))


def station_reporting_gaps(missing_hours: DataFrame) -> DataFrame:
    """Outages: runs of consecutive hours in which a station sent no level reading at all."""
    return (_runs(missing_hours, "station_id", "hour_start")
            .groupBy("station_id", "_run")
            .agg(F.min("hour_start").alias("gap_start"), F.max("hour_start").alias("gap_end"),
                 F.count(F.lit(1)).alias("missing_hours"))
            .drop("_run"))
