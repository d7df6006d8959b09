"""Deterministic generators of a network's tables, run as distributed Spark jobs.

Rows are produced on the executors from ``spark.range`` or from per-station
``sequence``/``explode``; the row number ``n`` of the grid fixes every value,
so the output does not depend on partitioning.  Values that must be exact
(heights, coordinates, rain) are built with decimal arithmetic.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.operators.ranking import with_global_rank

# Default start of generated readings and rules, and default span in hours.
DEFAULT_START = dt.datetime(2026, 7, 21)
DEFAULT_HOURS = 84

# Lookup codes of the generated network, in round-robin order.
AGENCY_CODES = ("HII", "RID", "DWR", "TMD")
BASIN_CODES = ("01", "02", "03", "04", "05", "06")
PROVINCE_CODES = ("10", "20", "30", "40", "50", "60", "70", "80", "90", "95", "96", "99")
# Quality policy: code, label, usable for reports.
QUALITY_POLICY = (("V", "verified", True), ("P", "provisional", True), ("S", "suspect", False), ("M", "missing", False))
STATION_DATUM = "MSL1915"
FOREIGN_DATUM = "LOCAL"


def _d(text: str) -> Column:
    return F.lit(Decimal(text))


def _dec(c: Column, precision: int = 20) -> Column:
    return c.cast(f"decimal({precision},0)")


def _minutes(c: Column) -> Column:
    return F.make_dt_interval(mins=c.cast("int"))


def _ts(t: dt.datetime) -> Column:
    return F.lit(t).cast("timestamp_ntz")


def lookup_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The four lookup tables of a generated network, from fixed rows."""
    return {
        "agency": spark.createDataFrame([(c, f"Agency {c}") for c in AGENCY_CODES], S.AGENCY.schema),
        "basin": spark.createDataFrame([(c, f"Basin {c}") for c in BASIN_CODES], S.BASIN.schema),
        "province": spark.createDataFrame([(c, f"Province {c}") for c in PROVINCE_CODES], S.PROVINCE.schema),
        "quality_flag": spark.createDataFrame(list(QUALITY_POLICY), S.QUALITY_FLAG.schema),
    }


def lookup_listing(tables: dict[str, DataFrame]) -> DataFrame:
    """The lookup tables as one listing of (table_name, code, name, usable_for_report)."""
    frames = []
    for name, df in tables.items():
        code, label = df.columns[0], df.columns[1]
        usable = F.col("usable_for_report") if name == "quality_flag" else F.lit(None).cast("boolean")
        frames.append(df.select(F.lit(name).alias("table_name"), F.col(code).alias("code"),
                                F.col(label).alias("name"), usable.alias("usable_for_report")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def generate_stations(spark: SparkSession, count: int = 120) -> DataFrame:
    """Stations 1..count with round-robin lookup codes and formula coordinates."""
    n = F.col("id")
    return spark.range(1, count + 1).select(
        n.alias("station_id"),
        F.format_string("TW%03d", n).alias("station_code"),
        F.format_string("Station %03d", n).alias("station_name"),
        F.format_string("%02d", (n - 1) % 6 + 1).alias("basin_code"),
        F.element_at(F.array(*[F.lit(c) for c in PROVINCE_CODES]), ((n - 1) % 12 + 1).cast("int")).alias("province_code"),
        F.element_at(F.array(*[F.lit(c) for c in AGENCY_CODES]), ((n - 1) % 4 + 1).cast("int")).alias("agency_code"),
        (_d("6") + _dec((n * 83) % 1400) / 100).cast(S.DEGREES).alias("latitude"),
        (_d("98") + _dec((n * 47) % 700) / 100).cast(S.DEGREES).alias("longitude"),
        F.lit(STATION_DATUM).alias("vertical_datum"),
    )


def generate_rules(station: DataFrame, start: dt.datetime = DEFAULT_START, version: str = "generated-v1") -> DataFrame:
    """One open-ended rule per station: bed 4 + 0.1 (id mod 20), bank 4 above the bed."""
    bed = (_d("4") + _d("0.1") * _dec(F.pmod(F.col("station_id"), F.lit(20)))).cast(S.LEVEL)
    return station.select(
        "station_id", _ts(start).alias("effective_from"), F.lit(None).cast("timestamp_ntz").alias("effective_to"),
        bed.alias("riverbed_level_m_msl"), (bed + _d("4")).cast(S.LEVEL).alias("bank_level_m_msl"),
        F.lit(version).alias("rule_version"))


def station_time_grid(station: DataFrame, start: dt.datetime, step_minutes: int, slots: int) -> DataFrame:
    """Row ``n = slot * N + (rank - 1)`` for every ranked station and slot.

    Stations are ranked 1..N by id; each expands to its ``slots`` rows with
    ``sequence``/``explode`` on the executors.  Columns: n, station_id, rank
    (``s``), slot and slot_time.
    """
    ranked = with_global_rank(station.select("station_id"), "station_id", "s")
    total = station.agg(F.count(F.lit(1))).scalar()
    grid = ranked.select("station_id", "s", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    return grid.select(
        (F.col("slot").cast("long") * total + F.col("s") - 1).alias("n"), "station_id", "s", "slot",
        (_ts(start) + _minutes(F.col("slot") * step_minutes)).alias("slot_time"))


def generate_rainfall(station: DataFrame, start: dt.datetime = DEFAULT_START, hours: int = DEFAULT_HOURS) -> DataFrame:
    """15-minute rain with periodic missing, suspect and provisional readings and arrival delays."""
    g = station_time_grid(station, start, 15, 4 * hours)
    n, s = F.col("n"), F.col("s")
    missing = n % 997 == 0
    value = (F.when(missing, F.lit(None))
             .when(n % 29 < 4, _dec((s * 7 + n) % 180) / 10)
             .otherwise(_d("0.00"))).cast(S.RAIN)
    quality = F.when(missing, "M").when(n % 389 == 0, "S").when(n % 17 == 0, "P").otherwise("V")
    return g.select(
        (n + 1).alias("rainfall_id"), "station_id", F.col("slot_time").alias("observed_at"),
        value.alias("rainfall_mm"), quality.alias("quality_code"),
        (F.col("slot_time") + _minutes(n % 8 + 2)).alias("received_at"))


def generate_water_levels(station: DataFrame, start: dt.datetime = DEFAULT_START,
                          hours: int = DEFAULT_HOURS) -> DataFrame:
    """Hourly levels on a 48-hour sawtooth and discharges, with quality and datum defects."""
    g = station_time_grid(station, start, 60, hours)
    n, s, slot = F.col("n"), F.col("s"), F.col("slot")
    missing = n % 1301 == 0
    level = (_d("6.5") + _d("0.1") * _dec(s % 20) + _d("0.035") * _dec(slot % 48)).cast(S.LEVEL)
    discharge = (_d("20") + _dec((s * 13 + n) % 2500) / 10).cast(S.DISCHARGE)
    quality = F.when(missing, "M").when(n % 503 == 0, "S").when(n % 19 == 0, "P").otherwise("V")
    return g.select(
        (n + 1).alias("water_level_id"), "station_id", F.col("slot_time").alias("observed_at"),
        F.when(~missing, level).alias("water_level_m_msl"), F.when(~missing, discharge).alias("discharge_cms"),
        F.when(n % 4093 == 0, F.lit(FOREIGN_DATUM)).otherwise(F.lit(STATION_DATUM)).alias("vertical_datum"),
        quality.alias("quality_code"),
        (F.col("slot_time") + _minutes(n % 12 + 4)).alias("received_at"))
