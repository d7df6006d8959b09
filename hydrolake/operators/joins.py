"""Joins of the station snowflake, the quality policy and effective-dated rules.

Join strategies are left to the optimizer, which plans each table scanned
from files at its file size: lookups, and the station and rule tables while
they are small, are broadcast; large inputs are shuffled, with adaptive skew
splitting for hot stations.  Every rule join keeps the station equality, so it
is a hash join with a residual time condition, never a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_quality(fact: DataFrame, quality_flag: DataFrame) -> DataFrame:
    """Inner join on the exact quality code, adding ``usable_for_report``.

    Facts with a NULL or unknown code drop out.
    """
    policy = quality_flag.select("quality_code", "usable_for_report")
    return fact.join(policy, "quality_code")


def station_directory(station: DataFrame, basin: DataFrame, province: DataFrame, agency: DataFrame) -> DataFrame:
    """One row per station whose three lookup codes are non-NULL and known, with their names."""
    return (
        station.join(basin.select("basin_code", "basin_name"), "basin_code")
        .join(province.select("province_code", "province_name"), "province_code")
        .join(agency.select("agency_code", "agency_name"), "agency_code")
        .select(
            "station_id", "station_code", "station_name", "basin_name", "province_name",
            "agency_name", "latitude", "longitude", "vertical_datum",
        )
    )


def enrich_station(fact: DataFrame, station: DataFrame, basin: DataFrame, province: DataFrame,
                   agency: DataFrame) -> DataFrame:
    """Inner joins of a fact to its station and the station's three lookups.

    The fact meets the raw station table first, whose planned size is that of
    its files, so the optimizer broadcasts it while it is small; the lookups
    follow as broadcasts.  Joining the fact to a pre-joined directory instead
    would hide the station table's size behind the join estimate and force a
    shuffle of the fact.  Adds station_code, station_name, the three lookup
    names and ``station_datum``.
    """
    st = station.select("station_id", "station_code", "station_name", "basin_code", "province_code",
                        "agency_code", F.col("vertical_datum").alias("station_datum"))
    return (fact.join(st, "station_id")
            .join(basin.select("basin_code", "basin_name"), "basin_code")
            .join(province.select("province_code", "province_name"), "province_code")
            .join(agency.select("agency_code", "agency_name"), "agency_code")
            .drop("basin_code", "province_code", "agency_code"))


def _rule_columns(rules: DataFrame) -> DataFrame:
    return rules.select(
        F.col("station_id").alias("rule_station_id"),
        "effective_from",
        "effective_to",
        "riverbed_level_m_msl",
        "bank_level_m_msl",
        "rule_version",
    )


def rule_started(t: Column) -> Column:
    """Rule has started at ``t`` (its end is ignored)."""
    return F.col("effective_from") <= t


def rule_in_force(t: Column) -> Column:
    """``t`` lies in the rule's half-open interval [from, to); a NULL end is open."""
    return (F.col("effective_from") <= t) & (F.col("effective_to").isNull() | (t < F.col("effective_to")))


def rule_join(readings: DataFrame, rules: DataFrame, interval: bool, time_col: str = "observed_at") -> DataFrame:
    """Inner join of readings to their station's rules matching at ``time_col``.

    ``interval=False`` matches every rule that has started, so each rule
    version repeats the reading; ``interval=True`` matches rules whose
    half-open validity interval holds the time.  Rule columns are added.
    """
    r = _rule_columns(rules)
    t = F.col(time_col)
    cond = (F.col("station_id") == F.col("rule_station_id")) & (rule_in_force(t) if interval else rule_started(t))
    return readings.join(r, cond).drop("rule_station_id")


def align_hourly(levels: DataFrame, hourly_rain: DataFrame) -> DataFrame:
    """Left join of levels to hourly rain on station and ``report_hour = observed_at``.

    Levels with no rain hour, or stamped off the hour, keep NULL rain columns.
    """
    rain = hourly_rain.withColumnRenamed("station_id", "rain_station_id")
    cond = (F.col("station_id") == F.col("rain_station_id")) & (F.col("report_hour") == F.col("observed_at"))
    return levels.join(rain, cond, "left").drop("rain_station_id", "report_hour")
