"""Validation and curation of landed readings and master data.

A landed reading is valid when the declared constraints hold; repeats of an
id are one reading; among valid readings of one (station, time) the latest
arrival is kept.  Everything else goes to quarantine with its reason.  All
readings of one (station, time) meet in one sorted group, copies included, so
each reading is shuffled once and no group is held in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.operators.versions import latest_version


@dataclass(frozen=True)
class Curated:
    rows: DataFrame
    quarantine: DataFrame


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _flag_references(fact: DataFrame, station: DataFrame, quality_flag: DataFrame) -> DataFrame:
    ids = station.select("station_id", F.lit(True).alias("_station_ok")).dropDuplicates(["station_id"])
    codes = quality_flag.select("quality_code", F.lit(True).alias("_quality_ok"))
    return fact.join(ids, "station_id", "left").join(codes, "quality_code", "left")


def fact_reason(spec: S.TableSpec, extra: list[tuple[str, Column]]) -> Column:
    """First broken rule of a fact row, or NULL when the row is valid."""
    required = [c for c in spec.strict_required if c != spec.primary_key[0]]
    reason = F.when(~_all([F.col(c).isNotNull() for c in required]), F.lit("missing_required"))
    reason = reason.when(F.col("_station_ok").isNull(), F.lit("unknown_station"))
    reason = reason.when(F.col("_quality_ok").isNull(), F.lit("unknown_quality"))
    for name, broken in extra:
        reason = reason.when(broken, F.lit(name))
    return reason


def labelled_readings(raw: DataFrame, station: DataFrame, quality_flag: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Every distinct reading once, with the ``reason`` it is left out for, or NULL where it is kept.

    Kept is the latest arrival per (station, time) among the valid readings; the others are ``superseded``.
    """
    id_col = spec.primary_key[0]
    extra = [("negative_rain", F.col("rainfall_mm") < 0)] if spec is S.RAINFALL else []
    flagged = _flag_references(raw, station, quality_flag).select(*spec.columns, fact_reason(spec, extra).alias("reason"))
    # Copies of a row come one after the other, and the valid reading that is kept comes first.
    others = [c for c in spec.columns if c not in ("station_id", "observed_at", "received_at", id_col)]
    slot = Window.partitionBy("station_id", "observed_at").orderBy(
        F.asc_nulls_first("reason"), F.desc("received_at"), F.desc(id_col), *others)
    # Plain columns only: any expression over them within the window would be shuffled beside them.
    same = [F.col(c).eqNullSafe(F.lag(c).over(slot)) for c in spec.columns]
    ranked = flagged.withColumns({"_copy": _all([F.row_number().over(slot) > 1, *same]), "_kept": F.first(id_col).over(slot)})
    superseded = F.when(F.col(id_col) == F.col("_kept"), F.lit(None)).otherwise("superseded")
    return ranked.where(~F.col("_copy")).select(*spec.columns, F.coalesce("reason", superseded).alias("reason"))


def curate_fact(raw: DataFrame, station: DataFrame, quality_flag: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Valid readings, one kept version per (station, time)."""
    extra = [F.col("rainfall_mm") < 0] if spec is S.RAINFALL else []
    required = [F.col(c).isNotNull() for c in spec.strict_required if c != spec.primary_key[0]]
    valid = (raw.where(_all([*required, *[F.coalesce(~broken, F.lit(True)) for broken in extra]]))
             .join(station.select("station_id"), "station_id", "left_semi")
             .join(quality_flag.select("quality_code"), "quality_code", "left_semi"))
    return latest_version(valid.select(*spec.columns), ["station_id", "observed_at"], spec.primary_key[0])


def _too_long(c: str, n: int) -> Column:
    return F.char_length(c) > n


def curate_stations(station: DataFrame, basin: DataFrame, province: DataFrame, agency: DataFrame) -> Curated:
    """Stations whose three codes resolve exactly and whose code and name fit their lengths."""
    flagged = (station
               .join(basin.select("basin_code", F.lit(True).alias("_b")), "basin_code", "left")
               .join(province.select("province_code", F.lit(True).alias("_p")), "province_code", "left")
               .join(agency.select("agency_code", F.lit(True).alias("_a")), "agency_code", "left"))
    reason = (F.when(F.col("_b").isNull() | F.col("_p").isNull() | F.col("_a").isNull(), "unknown_lookup")
              .when(_too_long("station_code", 20), "code_too_long")
              .when(_too_long("station_name", 200), "name_too_long"))
    flagged = flagged.withColumn("reason", reason)
    cols = S.STATION.columns
    return Curated(flagged.where(F.col("reason").isNull()).select(*cols),
                   flagged.where(F.col("reason").isNotNull()).select(*cols, "reason"))


def curate_rules(rules: DataFrame, valid_stations: DataFrame) -> Curated:
    """Rules of valid stations with both heights, bed below bank, a later end and a short version."""
    bed, bank = F.col("riverbed_level_m_msl"), F.col("bank_level_m_msl")
    flagged = rules.join(valid_stations.select("station_id", F.lit(True).alias("_s")), "station_id", "left")
    reason = (F.when(F.col("_s").isNull(), "unknown_station")
              .when(bed.isNull() | bank.isNull() | F.col("rule_version").isNull(), "missing_required")
              .when(bed >= bank, "bed_not_below_bank")
              .when(F.col("effective_to").isNotNull() & (F.col("effective_to") <= F.col("effective_from")),
                    "end_not_after_start")
              .when(_too_long("rule_version", 40), "version_too_long"))
    flagged = flagged.withColumn("reason", reason)
    cols = S.STATION_RULE.columns
    return Curated(flagged.where(F.col("reason").isNull()).select(*cols).distinct(),
                   flagged.where(F.col("reason").isNotNull()).select(*cols, "reason"))
