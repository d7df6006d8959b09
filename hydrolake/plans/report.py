"""The station-hour situation report: rain beside levels, capacity, situation, completeness.

Plan shape: rain is rolled up to station-hours first (a partial and a final
hash aggregate around one shuffle), levels pass through the inner joins to the
quality policy, the station directory and the rules, and the two meet in one
left join on (station, hour).  Rolling rain up before the join keeps one row
per level; joining raw 15-minute rain would repeat each level four times.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.functions import channel_capacity, classify_situation, completeness_flag, hour_floor
from hydrolake.operators.ingest import curate_fact
from hydrolake.operators.joins import align_hourly, attach_quality, enrich_station, rule_join
from hydrolake.operators.rollup import hourly_rainfall
from hydrolake.session import settled
from hydrolake.sources.storage import read_layout
from hydrolake.sources.tables import Dataset

# Name under which ``publish_report`` exposes the report to ad hoc SQL.
REPORT_VIEW = "hourly_situation"


def report_levels(ds: Dataset, interval_rules: bool) -> DataFrame:
    """Level readings that survive the inner joins, with station names, policy and rule."""
    levels = ds.water_level.select(
        "station_id", "observed_at", "water_level_m_msl", "discharge_cms", "vertical_datum", "quality_code",
    )
    levels = enrich_station(attach_quality(levels, ds.quality_flag), ds.station, ds.basin, ds.province, ds.agency)
    return rule_join(levels, ds.station_rule, interval=interval_rules)


def _situation_report(ds: Dataset, interval_rules: bool, rain_type, strict: bool = False, rain: DataFrame | None = None) -> DataFrame:
    if rain is None:
        rain = hourly_rainfall(ds.rainfall, ds.quality_flag, rain_type)
    rows = align_hourly(report_levels(ds, interval_rules), rain)
    level, bed, bank = "water_level_m_msl", "riverbed_level_m_msl", "bank_level_m_msl"
    return rows.select(
        "station_id",
        F.col("observed_at").alias("report_hour"),
        "station_code", "station_name", "basin_name", "province_name", "agency_name",
        "rainfall_1h_mm", "reading_count", "usable_count", level, "discharge_cms",
        channel_capacity(level, bed, bank).alias("channel_capacity_percent"),
        classify_situation("usable_for_report", "vertical_datum", "station_datum", level, bed, bank, strict)
        .alias("water_situation"),
        "rule_version",
        completeness_flag(
            "reading_count", "usable_count", "usable_for_report", "vertical_datum", "station_datum",
            level=level if strict else None,
        ).alias("is_complete"),
    )


def hourly_situation_audit_keyed(ds: Dataset, rain: DataFrame) -> DataFrame:
    """The audit report with the level's ``station_id`` appended, for stores keyed by station; ``rain`` is rolled up already."""
    return _situation_report(ds, interval_rules=True, rain_type=S.RAIN_HOURLY_AUDIT, rain=rain).select(
        *S.AUDIT_COLUMNS, "station_id")


def hourly_situation(ds: Dataset, strict: bool = False) -> DataFrame:
    """The certified 12-column report.

    One row per level reading and per rule of its station that has started by
    the reading (rule ends are ignored, so each rule version repeats the row).
    Levels with an unknown station, lookup code, quality code or no started
    rule have no row.  Hourly rain is decimal(38,2).  ``strict=True`` reports a
    NULL level as NO_DATA and incomplete instead of CRITICAL_LOW.
    """
    return _situation_report(ds, False, S.RAIN_HOURLY, strict).select(*S.REPORT_COLUMNS)


def hourly_situation_audit(ds: Dataset, strict: bool = False) -> DataFrame:
    """The 15-column audit report: interval rule matching, rain counts and the rule version.

    A rule matches when the reading lies in its half-open validity interval, so
    readings before any rule or in a gap have no row and overlapping rules give
    one row each.  Hourly rain is decimal(10,2); a larger sum is an error.
    """
    return _situation_report(ds, True, S.RAIN_HOURLY_AUDIT, strict).select(*S.AUDIT_COLUMNS)


def situation_for_period(ds: Dataset, layout: str, start: dt.datetime, end: dt.datetime, stations: DataFrame) -> DataFrame:
    """The certified report's rows of ``[start, end)`` for the ``station_id`` values in ``stations``.

    The facts are read from ``layout``, where ``station_time_layout`` wrote them by date, so other dates stay
    unread.  Rain is read for whole hours, also where the period begins or ends within one.  Rules are not
    cut to the period.  Unknown stations add nothing.
    """
    spark = stations.sparkSession
    first_hour = start.replace(minute=0, second=0, microsecond=0)
    last_hour = (end + dt.timedelta(hours=1, microseconds=-1)).replace(minute=0, second=0, microsecond=0)
    chosen = stations.select("station_id").distinct()
    rain = read_layout(spark, f"{layout}/{S.RAINFALL.name}", S.RAINFALL, start=first_hour, end=last_hour)
    levels = read_layout(spark, f"{layout}/{S.WATER_LEVEL.name}", S.WATER_LEVEL, start=start, end=end)
    return hourly_situation(ds.with_tables(
        rainfall_15min=rain.join(chosen, "station_id", "left_semi"),
        water_level_hourly=levels.join(chosen, "station_id", "left_semi"),
    ))


COMPARED = ("rainfall_1h_mm", "water_level_m_msl", "water_situation", "is_complete")


def situation_revisions(ds: Dataset, known_after: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Station-hours whose published values changed: the report as known ``known_after`` each hour began, beside the final one.

    Both editions are audit reports over the curated facts; the first sees only readings that had arrived in time.
    They can differ only in hours that a reading reached late, so just those hours are curated and reported again.
    Station-hours that the final edition holds more than once are left out.
    """
    in_time = F.col("received_at") < hour_floor("observed_at") + F.lit(known_after)
    hour = hour_floor("observed_at").alias("hour")
    late = [f.where(f.received_at.isNotNull() & ~in_time).select("station_id", hour) for f in (ds.rainfall, ds.water_level)]
    codes = ds.station.select("station_id", "station_code")
    # A key is a station's code, so stations that share one are looked at together.
    touched = settled(late[0].union(late[1]).distinct().join(codes, "station_id").select("station_code", "hour").distinct()
                      .join(codes, "station_code").select("station_id", "hour"))
    chosen = lambda fact: fact.withColumn("hour", hour_floor("observed_at")).join(touched, ["station_id", "hour"], "left_semi").select(*fact.columns)
    rain, levels = chosen(ds.rainfall), chosen(ds.water_level)

    def edition(name: str, arrived: Column) -> DataFrame:
        seen = ds.with_tables(
            rainfall=curate_fact(rain.where(arrived), ds.station, ds.quality_flag, S.RAINFALL),
            water_level=curate_fact(levels.where(arrived), ds.station, ds.quality_flag, S.WATER_LEVEL))
        return hourly_situation_audit(seen).select("station_code", "report_hour", *[F.col(c).alias(f"{name}_{c}") for c in COMPARED])

    final = edition("final", F.lit(True))
    once = (final.groupBy("station_code", "report_hour")
            .agg(F.count(F.lit(1)).alias("held"), *[F.max(f"final_{c}").alias(f"final_{c}") for c in COMPARED])
            .where("held = 1").drop("held"))
    both = once.join(edition("first", in_time).withColumn("published", F.lit(True)), ["station_code", "report_hour"], "left")
    same = reduce(lambda a, b: a & b, [F.col(f"first_{c}").eqNullSafe(F.col(f"final_{c}")) for c in COMPARED])
    return both.where(F.col("published").isNull() | ~same).select(
        "station_code", "report_hour", *[f"{name}_{c}" for c in COMPARED for name in ("first", "final")])


def publish_report(spark: SparkSession, report: DataFrame, name: str = REPORT_VIEW) -> DataFrame:
    """Expose a report to ad hoc SQL under ``name`` and return the view as a DataFrame."""
    report.createOrReplaceTempView(name)
    return spark.table(name)


def complete_station_hours(report: DataFrame) -> DataFrame:
    """Keep the report's complete station-hours, as reports needing full data require."""
    return report.where(F.col("is_complete"))
