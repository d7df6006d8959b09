"""Diagnostics of the raw readings: stamps, arrivals, versions, gaps and dropped rows.

Each diagnostic is a filter or aggregate over the facts, joined to the small
dimensions only after the facts are reduced to one row per key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.functions import on_hour_grid, on_quarter_hour_grid, seconds_between
from hydrolake.operators.joins import rule_in_force
from hydrolake.operators.rollup import hourly_rainfall
from hydrolake.operators.versions import dealt
from hydrolake.sources.tables import Dataset

# Delay beyond which a reading counts as late, in seconds.
LATE_AFTER_S = 3600
# Lateness bound of the streaming jobs, in seconds.
STREAM_LATENESS_S = 86400


def _facts(ds: Dataset) -> list[tuple[str, DataFrame, str]]:
    return [("rainfall_15min", ds.rainfall, "rainfall_id"), ("water_level_hourly", ds.water_level, "water_level_id")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def off_grid_readings(ds: Dataset) -> DataFrame:
    """Distinct readings stamped off their grid: rain off the quarter hour, levels off the hour."""
    grids = {"rainfall_15min": on_quarter_hour_grid, "water_level_hourly": on_hour_grid}
    return _union([
        df.where(F.col("observed_at").isNotNull() & ~grids[name]("observed_at"))
        .select(F.lit(name).alias("fact"), F.col(id_col).alias("row_id"), "station_id", "observed_at")
        .distinct()
        for name, df, id_col in _facts(ds)
    ])


def conflicting_readings(rain: DataFrame) -> DataFrame:
    """Rain slots delivered more than once with differing values or quality codes.

    A slot conflicts exactly when its versions hold at least two distinct
    (value, code) pairs, NULL counting as a value, so one hash aggregate over
    (slot, value, code) with a distinct count of ids, then one over the slot,
    finds the conflicts.  ``latest_rainfall_id`` (latest arrival, unknown
    arrivals earliest, ties to the largest id) is then chosen among the rows of
    conflicting slots only.  All of it happens where a slot's readings were dealt to.
    """
    slot = ["station_id", "observed_at"]
    keyed = dealt(rain.where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull()), slot)
    pairs = keyed.groupBy(*slot, "rainfall_mm", "quality_code").agg(F.count_distinct("rainfall_id").alias("ids"))
    conflicts = (pairs.groupBy(*slot)
                 .agg(F.count(F.lit(1)).alias("pairs"), F.sum("ids").cast("long").alias("versions"),
                      F.min("rainfall_mm").alias("min_mm"), F.max("rainfall_mm").alias("max_mm"))
                 .where(F.col("pairs") >= 2).drop("pairs"))
    latest = (keyed.join(conflicts.select(*slot), slot, "left_semi")
              .groupBy(*slot)
              .agg(F.max(F.struct(F.col("received_at").isNotNull(), F.col("received_at"), F.col("rainfall_id")))
                   .alias("latest")))
    return (conflicts.join(latest, slot)
            .select(*slot, "versions", "min_mm", "max_mm", F.col("latest.rainfall_id").alias("latest_rainfall_id")))


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull()
                    & F.col("received_at").isNotNull())


def arrival_latency_profile(ds: Dataset) -> DataFrame:
    """Per fact and station: readings, mean and largest arrival delay, late and early rows."""
    frames = []
    for name, df, _ in _facts(ds):
        delay = seconds_between("observed_at", "received_at")
        frames.append(
            _timed(df).select("station_id", delay.alias("d"))
            .groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("d").cast("double").alias("mean_delay_s"),
                 F.max("d").cast("double").alias("max_delay_s"),
                 F.count_if(F.col("d") > LATE_AFTER_S).alias("late_rows"),
                 F.count_if(F.col("d") < 0).alias("early_rows"))
            .select(F.lit(name).alias("fact"), "*"))
    return _union(frames)


def late_readings(ds: Dataset, bound_s: int = STREAM_LATENESS_S) -> DataFrame:
    """Distinct readings that arrived more than ``bound_s`` seconds after observation."""
    frames = []
    for name, df, id_col in _facts(ds):
        delay = seconds_between("observed_at", "received_at")
        frames.append(
            df.where(F.col("observed_at").isNotNull() & F.col("received_at").isNotNull() & (delay > bound_s))
            .select(F.lit(name).alias("fact"), F.col(id_col).alias("row_id"), "station_id", "observed_at",
                    "received_at", delay.cast("double").alias("delay_s"))
            .distinct())
    return _union(frames)


def quality_code_profile(ds: Dataset) -> DataFrame:
    """Rows per stored quality code of each fact, its policy and NULL measures."""
    measures = {"rainfall_15min": "rainfall_mm", "water_level_hourly": "water_level_m_msl"}
    counts = _union([
        df.groupBy("quality_code")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(measures[name]).isNull()).alias("null_measure_rows"))
        .select(F.lit(name).alias("fact"), "*")
        for name, df, _ in _facts(ds)
    ])
    policy = ds.quality_flag.select("quality_code", "usable_for_report")
    return (counts.join(policy, "quality_code", "left")
            .select("fact", "quality_code", "usable_for_report", "row_count", "null_measure_rows"))


def rain_total_reconciliation(ds: Dataset) -> DataFrame:
    """Per station: usable raw rain, the sum of its hourly totals, and their difference (always 0.00)."""
    zero = F.lit(0).cast(S.RAIN_HOURLY)
    hourly = (hourly_rainfall(ds.rainfall, ds.quality_flag).groupBy("station_id")
              .agg(F.coalesce(F.sum("rainfall_1h_mm"), zero).cast(S.RAIN_HOURLY).alias("hourly_mm")))
    usable = ds.quality_flag.where(F.col("usable_for_report")).select("quality_code")
    raw = (ds.rainfall.where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull())
           .join(usable, "quality_code").groupBy("station_id")
           .agg(F.sum("rainfall_mm").alias("raw")))
    raw_mm = F.coalesce(F.col("raw"), zero).cast(S.RAIN_HOURLY)
    return (hourly.join(raw, "station_id", "left")
            .select("station_id", raw_mm.alias("raw_usable_mm"), "hourly_mm",
                    (F.col("hourly_mm") - raw_mm).cast(S.RAIN_HOURLY).alias("difference")))


def datum_mismatch_stations(ds: Dataset) -> DataFrame:
    """Stations with level readings on a datum other than their own."""
    st = ds.station.select("station_id", "station_code", F.col("vertical_datum").alias("station_datum"))
    levels = ds.water_level.select("station_id", "observed_at", "vertical_datum")
    return (levels.join(st, "station_id")
            .where(F.col("vertical_datum").isNotNull() & (F.col("vertical_datum") != F.col("station_datum")))
            .groupBy("station_id", "station_code", "station_datum")
            .agg(F.count(F.lit(1)).alias("mismatch_rows"),
                 F.count_distinct("vertical_datum").alias("distinct_datums"),
                 F.min("observed_at").alias("first_observed_at")))


def dropped_level_rows(ds: Dataset) -> DataFrame:
    """Level rows that yield no row of the certified report, with the first reason that applies."""
    basin = ds.basin.select("basin_code", F.lit(True).alias("b_ok"))
    province = ds.province.select("province_code", F.lit(True).alias("p_ok"))
    agency = ds.agency.select("agency_code", F.lit(True).alias("a_ok"))
    stations = (ds.station.join(basin, "basin_code", "left").join(province, "province_code", "left")
                .join(agency, "agency_code", "left")
                .select("station_id",
                        F.coalesce(F.col("b_ok") & F.col("p_ok") & F.col("a_ok"), F.lit(False)).alias("lookups_ok")))
    first_rule = ds.station_rule.groupBy(F.col("station_id").alias("r_station")).agg(
        F.min("effective_from").alias("first_from"))
    policy = ds.quality_flag.select("quality_code", F.lit(True).alias("q_ok"))
    rows = (ds.water_level.select("water_level_id", "station_id", "observed_at", "quality_code")
            .join(stations, "station_id", "left")
            .join(policy, "quality_code", "left")
            .join(first_rule, F.col("station_id") == F.col("r_station"), "left"))
    reason = (F.when(F.col("station_id").isNull(), "null_station")
              .when(F.col("lookups_ok").isNull(), "unknown_station")
              .when(~F.col("lookups_ok"), "station_lookup")
              .when(F.col("q_ok").isNull(), "quality")
              .when(F.col("observed_at").isNull() | F.col("first_from").isNull()
                    | (F.col("first_from") > F.col("observed_at")), "no_rule"))
    return (rows.select("water_level_id", "station_id", "observed_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unmatched_rain_hours(ds: Dataset) -> DataFrame:
    """Hourly rain rows with no level reading stamped exactly at their hour."""
    level_keys = (ds.water_level.where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull())
                  .select("station_id", F.col("observed_at").alias("report_hour")).distinct())
    return hourly_rainfall(ds.rainfall, ds.quality_flag).join(level_keys, ["station_id", "report_hour"], "left_anti")


def distinct_rules(rules: DataFrame) -> DataFrame:
    return rules.distinct()


def rule_overlaps(rules: DataFrame) -> DataFrame:
    """Pairs of distinct rules of one station whose half-open intervals share an instant.

    Output-sensitive, without testing every pair of a station's rules: rules
    are ranked by start within their station; a sweep over start and end
    events (ends before starts at equal times) counts, for each rule, the rules
    starting before it ends.  Rule ``i`` then overlaps exactly the rules ranked
    ``i + 1`` to that count, which are fetched by an equi-join on (station, rank).
    """
    r = distinct_rules(rules).where(F.col("effective_to").isNull() | (F.col("effective_to") > F.col("effective_from")))
    by_start = Window.partitionBy("station_id").orderBy("effective_from")
    ranked = r.select("station_id", "effective_from", "effective_to", F.row_number().over(by_start).alias("rank"),
                      F.count(F.lit(1)).over(Window.partitionBy("station_id")).alias("rules"))
    events = (ranked.select("station_id", F.col("effective_from").alias("t"), F.lit(1).alias("kind"),
                            F.lit(None).cast("long").alias("owner"))
              .unionByName(ranked.where(F.col("effective_to").isNotNull())
                           .select("station_id", F.col("effective_to").alias("t"), F.lit(0).alias("kind"),
                                   F.col("rank").cast("long").alias("owner"))))
    sweep = Window.partitionBy("station_id").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    started_before_end = (events.select("station_id", "owner", F.sum("kind").over(sweep).alias("started"))
                          .where(F.col("owner").isNotNull())
                          .select("station_id", F.col("owner").alias("rank"), "started"))
    reach = (ranked.join(started_before_end, ["station_id", "rank"], "left")
             .select("station_id", "rank", F.col("effective_from").alias("first_from"),
                     F.col("effective_to").alias("first_to"),
                     F.coalesce(F.col("started"), F.col("rules")).alias("last_rank")))
    pairs = (reach.where(F.col("last_rank") > F.col("rank"))
             .select("station_id", "first_from", "first_to",
                     F.explode(F.sequence(F.col("rank") + 1, F.col("last_rank").cast("int"))).alias("rank")))
    second = ranked.select("station_id", "rank", F.col("effective_from").alias("second_from"),
                           F.col("effective_to").alias("second_to"))
    return pairs.join(second, ["station_id", "rank"]).select(
        "station_id", "first_from", "first_to", "second_from", "second_to")


def rule_fanout_levels(ds: Dataset) -> DataFrame:
    """Distinct level readings matched by more than one started rule row.

    Each station's rule starts (repeats included) become one sorted array, so
    a reading meets its station once and counts the starts at or before its
    time; no reading-rule pairs are formed.
    """
    levels = (ds.water_level.where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull())
              .select("water_level_id", "station_id", "observed_at").distinct())
    starts = ds.station_rule.groupBy(F.col("station_id").alias("r_station")).agg(
        F.sort_array(F.collect_list("effective_from")).alias("starts"))
    matching = F.size(F.filter("starts", lambda s: s <= F.col("observed_at"))).cast("long")
    return (levels.join(starts, F.col("station_id") == F.col("r_station"))
            .select("water_level_id", "station_id", "observed_at", matching.alias("matching_rules"))
            .where(F.col("matching_rules") > 1))


def rules_in_force(rules: DataFrame, at: dt.datetime = dt.datetime(2025, 10, 13)) -> DataFrame:
    """Distinct rule rows whose validity interval holds the instant ``at``."""
    return distinct_rules(rules).where(rule_in_force(F.lit(at).cast("timestamp_ntz")))


def missing_slots(station: DataFrame, fact: DataFrame, start: dt.datetime, step_minutes: int, count: int,
                  slot_col: str) -> DataFrame:
    """(station, slot) pairs of a regular grid that no fact row is stamped at exactly.

    Station ids are unique, so each station's slots are generated on the executors with ``sequence`` and
    ``explode``; the facts are reduced to their distinct stamps before the anti
    join, which is keyed on both station and slot.
    """
    t0 = F.lit(start).cast("timestamp_ntz")
    last = t0 + F.make_dt_interval(mins=F.lit(step_minutes * (count - 1)))
    slots = station.select(
        "station_id", F.explode(F.sequence(t0, last, F.make_dt_interval(mins=F.lit(step_minutes)))).alias(slot_col))
    seen = (fact.where(F.col("station_id").isNotNull() & F.col("observed_at").between(t0, last))
            .select("station_id", F.col("observed_at").alias(slot_col)).distinct())
    return slots.join(seen, ["station_id", slot_col], "left_anti")


def missing_rain_slots(ds: Dataset, start: dt.datetime = dt.datetime(2025, 10, 6), count: int = 1344) -> DataFrame:
    return missing_slots(ds.station, ds.rainfall, start, 15, count, "slot_start")


def missing_level_hours(ds: Dataset, start: dt.datetime = dt.datetime(2025, 10, 6), count: int = 336) -> DataFrame:
    return missing_slots(ds.station, ds.water_level, start, 60, count, "hour_start")
