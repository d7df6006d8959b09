"""Declared schemas of the eight network tables and of the station-hour reports.

Each ``TableSpec`` carries the table's Spark schema, its keys, the columns the
strict and lenient schemas require, and the declared string lengths that a
typed store would enforce.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LEVEL = T.DecimalType(7, 3)
RAIN = T.DecimalType(8, 2)
DISCHARGE = T.DecimalType(10, 2)
DEGREES = T.DecimalType(9, 6)
PERCENT = T.DecimalType(8, 2)
RAIN_HOURLY = T.DecimalType(38, 2)
RAIN_HOURLY_AUDIT = T.DecimalType(10, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    strict_required: tuple[str, ...]
    lenient_required: tuple[str, ...]
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


AGENCY = TableSpec(
    "agency",
    _struct(("agency_code", T.StringType()), ("agency_name", T.StringType())),
    ("agency_code",),
    ("agency_code", "agency_name"),
    ("agency_code", "agency_name"),
    {"agency_code": 10, "agency_name": 200},
)
BASIN = TableSpec(
    "basin",
    _struct(("basin_code", T.StringType()), ("basin_name", T.StringType())),
    ("basin_code",),
    ("basin_code", "basin_name"),
    ("basin_code", "basin_name"),
    {"basin_code": 2, "basin_name": 100},
)
PROVINCE = TableSpec(
    "province",
    _struct(("province_code", T.StringType()), ("province_name", T.StringType())),
    ("province_code",),
    ("province_code", "province_name"),
    ("province_code", "province_name"),
    {"province_code": 2, "province_name": 100},
)
QUALITY_FLAG = TableSpec(
    "quality_flag",
    _struct(
        ("quality_code", T.StringType()),
        ("quality_name", T.StringType()),
        ("usable_for_report", T.BooleanType()),
    ),
    ("quality_code",),
    ("quality_code", "quality_name", "usable_for_report"),
    ("quality_code", "quality_name", "usable_for_report"),
    {"quality_code": 1, "quality_name": 100},
)
STATION = TableSpec(
    "station",
    _struct(
        ("station_id", T.LongType()),
        ("station_code", T.StringType()),
        ("station_name", T.StringType()),
        ("basin_code", T.StringType()),
        ("province_code", T.StringType()),
        ("agency_code", T.StringType()),
        ("latitude", DEGREES),
        ("longitude", DEGREES),
        ("vertical_datum", T.StringType()),
    ),
    ("station_id",),
    (
        "station_id", "station_code", "station_name", "basin_code", "province_code",
        "agency_code", "latitude", "longitude", "vertical_datum",
    ),
    ("station_id", "station_code", "station_name", "latitude", "longitude", "vertical_datum"),
    {
        "station_code": 20, "station_name": 200, "basin_code": 2, "province_code": 2,
        "agency_code": 10, "vertical_datum": 20,
    },
)
STATION_RULE = TableSpec(
    "station_rule",
    _struct(
        ("station_id", T.LongType()),
        ("effective_from", T.TimestampNTZType()),
        ("effective_to", T.TimestampNTZType()),
        ("riverbed_level_m_msl", LEVEL),
        ("bank_level_m_msl", LEVEL),
        ("rule_version", T.StringType()),
    ),
    ("station_id", "effective_from"),
    ("station_id", "effective_from", "riverbed_level_m_msl", "bank_level_m_msl", "rule_version"),
    ("station_id", "effective_from"),
    {"rule_version": 40},
)
RAINFALL = TableSpec(
    "rainfall_15min",
    _struct(
        ("rainfall_id", T.LongType()),
        ("station_id", T.LongType()),
        ("observed_at", T.TimestampNTZType()),
        ("rainfall_mm", RAIN),
        ("quality_code", T.StringType()),
        ("received_at", T.TimestampNTZType()),
    ),
    ("rainfall_id",),
    ("rainfall_id", "station_id", "observed_at", "quality_code", "received_at"),
    ("rainfall_id",),
    {"quality_code": 1},
)
WATER_LEVEL = TableSpec(
    "water_level_hourly",
    _struct(
        ("water_level_id", T.LongType()),
        ("station_id", T.LongType()),
        ("observed_at", T.TimestampNTZType()),
        ("water_level_m_msl", LEVEL),
        ("discharge_cms", DISCHARGE),
        ("vertical_datum", T.StringType()),
        ("quality_code", T.StringType()),
        ("received_at", T.TimestampNTZType()),
    ),
    ("water_level_id",),
    (
        "water_level_id", "station_id", "observed_at", "vertical_datum", "quality_code",
        "received_at",
    ),
    ("water_level_id",),
    {"vertical_datum": 20, "quality_code": 1},
)
# Read only by the datum conversion; the other jobs work without this table.
DATUM_OFFSET = TableSpec(
    "datum_offset",
    _struct(
        ("station_id", T.LongType()),
        ("vertical_datum", T.StringType()),
        ("zero_height_m", LEVEL),
    ),
    ("station_id", "vertical_datum"),
    ("station_id", "vertical_datum", "zero_height_m"),
    ("station_id", "vertical_datum"),
    {"vertical_datum": 20},
)

LOOKUPS = (AGENCY, BASIN, PROVINCE, QUALITY_FLAG)
DIMENSIONS = LOOKUPS + (STATION, STATION_RULE)
FACTS = (RAINFALL, WATER_LEVEL)
ALL_TABLES = DIMENSIONS + FACTS
BY_NAME = {spec.name: spec for spec in ALL_TABLES}

# Column order of the certified station-hour report.
REPORT_COLUMNS = (
    "report_hour", "station_code", "station_name", "basin_name", "province_name",
    "agency_name", "rainfall_1h_mm", "water_level_m_msl", "discharge_cms",
    "channel_capacity_percent", "water_situation", "is_complete",
)
# Column order of the audit report, which adds rain counts and the rule version.
AUDIT_COLUMNS = (
    "report_hour", "station_code", "station_name", "basin_name", "province_name",
    "agency_name", "rainfall_1h_mm", "reading_count", "usable_count", "water_level_m_msl",
    "discharge_cms", "channel_capacity_percent", "water_situation", "rule_version",
    "is_complete",
)

# River situations, in the order the classification tests them.
SITUATIONS = (
    "NO_DATA", "DATUM_MISMATCH", "OVER_BANK", "HIGH", "NORMAL", "LOW", "CRITICAL_LOW",
)
