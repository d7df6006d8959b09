"""Summaries of the station-hour report and of the raw tables.

All are aggregations with a map-side partial step; where a summary needs a
whole-table scalar (a period, a total) it is attached as a scalar subquery,
so nothing passes through the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.functions import hour_floor
from hydrolake.operators.rollup import hourly_rainfall
from hydrolake.sources.tables import Dataset

# Label attached to results computed from generated rather than measured data.
SYNTHETIC = "synthetic"
# Salted buckets per group for two-stage top-k rankings.
RANK_SALT_BUCKETS = 64


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def labelled_counts(tables: list[tuple[str, DataFrame]], label: str = "object_name") -> DataFrame:
    """One row per (label, DataFrame) with the DataFrame's row count."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
                   for name, df in tables])


def fact_row_counts(ds: Dataset, report: DataFrame) -> DataFrame:
    return labelled_counts([
        ("rainfall_15min", ds.rainfall), ("water_level_hourly", ds.water_level), ("hourly_situation", report),
    ])


def master_row_counts(ds: Dataset) -> DataFrame:
    return labelled_counts([(name, ds.table(name)) for name in
                            ("agency", "basin", "province", "quality_flag", "station", "station_rule")])


def situation_distribution(report: DataFrame) -> DataFrame:
    """Complete station-hours per situation, largest first, ties by name."""
    return (report.where(F.col("is_complete"))
            .groupBy("water_situation").agg(F.count(F.lit(1)).alias("station_hours"))
            .orderBy(F.desc("station_hours"), F.asc("water_situation")))


def completeness_breakdown(report: DataFrame) -> DataFrame:
    return report.groupBy("is_complete").agg(F.count(F.lit(1)).alias("station_hours"))


def grain_guard(report: DataFrame, keys=("station_code", "report_hour")) -> DataFrame:
    """Keys held by more than one report row; empty when the grain holds."""
    return (report.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def dataset_profile(ds: Dataset, report: DataFrame) -> DataFrame:
    """Fact and report counts, complete and incomplete hours and repeated report keys.

    The report is grouped once by its key; every report figure comes from that
    single aggregate.
    """
    per_key = report.groupBy("station_code", "report_hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_complete")).alias("c"))
    rep = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("report_rows"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("complete_hours"),
        F.count_if(F.col("n") > 1).alias("duplicate_report_keys"),
    ).select("*", (F.col("report_rows") - F.col("complete_hours")).alias("incomplete_hours"))
    metrics = rep.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
        for m in ("report_rows", "complete_hours", "incomplete_hours", "duplicate_report_keys")
    ])).alias("m")).select("m.*")
    facts = labelled_counts([("rainfall_rows", ds.rainfall), ("water_level_rows", ds.water_level)], "metric")
    return _union([facts.withColumnRenamed("row_count", "value"), metrics])


def situation_coverage(spark: SparkSession, report: DataFrame) -> DataFrame:
    """All seven situations with their station-hours (0 when absent) and whether they occur."""
    states = spark.createDataFrame([(s,) for s in S.SITUATIONS], "water_situation string")
    counts = report.groupBy("water_situation").agg(F.count(F.lit(1)).alias("n"))
    hours = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return (F.broadcast(states).join(counts, "water_situation", "left")
            .select("water_situation", hours.alias("station_hours"), (hours > 0).alias("occurs")))


def top_rainfall_provinces(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` provinces (by name) with the highest hourly rain over complete hours."""
    return (report.where(F.col("is_complete"))
            .groupBy("province_name").agg(F.max("rainfall_1h_mm").alias("max_rainfall_1h_mm"))
            .orderBy(F.desc_nulls_last("max_rainfall_1h_mm"), F.asc("province_name"))
            .limit(k))


def top_rainfall_stations_per_basin(report: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` stations with the highest hourly rain per basin over complete hours.

    Ranked in two stages: first within salted sub-groups of each basin, then
    among the at most ``k`` survivors of each sub-group, so no single task has
    to sort every station of a large basin.
    """
    per_station = (report.where(F.col("is_complete"))
                   .groupBy("basin_name", "station_code")
                   .agg(F.max("rainfall_1h_mm").alias("max_rainfall_1h_mm")))
    order = [F.desc_nulls_last("max_rainfall_1h_mm"), F.asc("station_code")]
    salt = F.abs(F.xxhash64("station_code")) % RANK_SALT_BUCKETS
    first = (per_station.withColumn("salt", salt)
             .withColumn("r", F.row_number().over(Window.partitionBy("basin_name", "salt").orderBy(*order)))
             .where(F.col("r") <= k).drop("r", "salt"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("basin_name").orderBy(*order)))
            .where(F.col("rank") <= k)
            .select("basin_name", F.col("rank").cast("int").alias("rank"), "station_code", "max_rainfall_1h_mm"))


def source_period(levels: DataFrame) -> tuple[Column, Column]:
    """First and last observation of a fact table, as scalar-subquery columns."""
    return (levels.agg(F.min("observed_at")).scalar(), levels.agg(F.max("observed_at")).scalar())


def report_with_provenance(report: DataFrame, levels: DataFrame, origin: str = SYNTHETIC) -> DataFrame:
    """Every report row plus the period its level source covers and a data-origin label."""
    start, end = source_period(levels)
    return report.select("*", start.alias("period_start"), end.alias("period_end"),
                         F.lit(origin).alias("data_origin"))


def period_guard(ds: Dataset) -> DataFrame:
    return _union([
        df.agg(F.min("observed_at").alias("min_time"), F.max("observed_at").alias("max_time"))
        .select(F.lit(name).alias("object_name"), "min_time", "max_time")
        for name, df in (("rainfall_15min", ds.rainfall), ("water_level_hourly", ds.water_level))
    ])


def foreign_datum_levels(ds: Dataset) -> DataFrame:
    """Level rows whose known datum differs exactly from their station's datum."""
    st = ds.station.select("station_id", F.col("vertical_datum").alias("station_datum"))
    return (ds.water_level.join(st, "station_id")
            .where(F.col("vertical_datum").isNotNull() & F.col("station_datum").isNotNull()
                   & (F.col("vertical_datum") != F.col("station_datum"))))


def required_cases(ds: Dataset, report: DataFrame) -> DataFrame:
    """One witness each of NULL rain, suspect rain, a foreign datum and an incomplete hour."""
    def smallest_id(df: DataFrame, cond: Column, id_col: str, name: str) -> DataFrame:
        return (df.where(cond).agg(F.min(id_col).alias("w"))
                .where(F.col("w").isNotNull())
                .select(F.lit(name).alias("case_name"), F.col("w").cast("string").alias("witness")))

    incomplete = (report.where(~F.col("is_complete"))
                  .orderBy(F.asc_nulls_last("station_code"), F.asc_nulls_last("report_hour"))
                  .limit(1)
                  .select(F.lit("incomplete_hour").alias("case_name"),
                          F.concat_ws(" ", "station_code",
                                      F.date_format("report_hour", "yyyy-MM-dd HH:mm:ss")).alias("witness")))
    return _union([
        smallest_id(ds.rainfall, F.col("rainfall_mm").isNull(), "rainfall_id", "null_rain"),
        smallest_id(ds.rainfall, F.col("quality_code") == "S", "rainfall_id", "suspect_rain"),
        smallest_id(foreign_datum_levels(ds), F.lit(True), "water_level_id", "foreign_datum"),
        incomplete,
    ])


def join_fanout(ds: Dataset, report: DataFrame) -> DataFrame:
    """Row counts of the report, of levels left-joined to hourly rain and to raw rain.

    The raw join count is obtained without materialising the fan-out: each
    level contributes the number of raw rain rows in its station-hour, or one
    when there are none, which is exactly the row count of the raw left join.
    """
    levels = ds.water_level.select("station_id", "observed_at")
    hourly = hourly_rainfall(ds.rainfall, ds.quality_flag).select(
        F.col("station_id").alias("h_station"), F.col("report_hour"))
    aggregated_first = levels.join(
        hourly, (F.col("station_id") == F.col("h_station")) & (F.col("observed_at") == F.col("report_hour")), "left")
    raw_per_hour = (ds.rainfall.where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull())
                    .groupBy(F.col("station_id").alias("r_station"), hour_floor("observed_at").alias("r_hour"))
                    .agg(F.count(F.lit(1)).alias("k")))
    raw = (levels.join(raw_per_hour, (F.col("station_id") == F.col("r_station"))
                       & (F.col("observed_at") == F.col("r_hour")), "left")
           .agg(F.coalesce(F.sum(F.coalesce(F.col("k"), F.lit(1))), F.lit(0)).cast("long").alias("row_count"))
           .select(F.lit("raw_join").alias("method"), "row_count"))
    return _union([
        labelled_counts([("report", report), ("aggregated_first", aggregated_first)], "method"),
        raw,
    ])


def station_completeness(report: DataFrame) -> DataFrame:
    return (report.groupBy("station_code")
            .agg(F.count(F.lit(1)).alias("report_rows"), F.count_if(F.col("is_complete")).alias("complete_rows"))
            .select("*", (F.col("complete_rows") / F.col("report_rows")).cast("double").alias("complete_share")))


def basin_hourly_summary(report: DataFrame) -> DataFrame:
    def count_state(state: str) -> Column:
        return F.count_if(F.col("water_situation") == state)

    return report.groupBy("basin_name", "report_hour").agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.count_distinct("station_code").alias("stations"),
        count_state("OVER_BANK").alias("over_bank_hours"),
        count_state("HIGH").alias("high_hours"),
        count_state("NO_DATA").alias("no_data_hours"),
        F.max("channel_capacity_percent").alias("max_percent"),
        F.sum("rainfall_1h_mm").cast(S.RAIN_HOURLY).alias("total_rain_mm"),
    )


def province_situation_counts(report: DataFrame) -> DataFrame:
    return report.groupBy("province_name", "water_situation").agg(
        F.count(F.lit(1)).alias("station_hours"), F.count_if(F.col("is_complete")).alias("complete_hours"))


def station_peak_levels(report: DataFrame) -> DataFrame:
    """Highest trustworthy level per station and the earliest hour it occurs.

    One aggregate: the minimum of (negated level, hour-is-null, hour) picks the
    highest level and, among its rows, the earliest known hour.
    """
    trusted = report.where(F.col("water_level_m_msl").isNotNull()
                           & ~F.col("water_situation").isin("NO_DATA", "DATUM_MISMATCH"))
    best = F.min(F.struct((-F.col("water_level_m_msl")).alias("neg"),
                          F.col("report_hour").isNull().alias("no_hour"),
                          F.col("report_hour").alias("hour")))
    return (trusted.groupBy("station_code")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("usable_rows"))
            .select("station_code", (-F.col("b.neg")).cast(S.LEVEL).alias("peak_level_m_msl"),
                    F.col("b.hour").alias("peak_hour"), "usable_rows"))


# Expected first and last observation of each fact for the acceptance checks.
EXPECTED_RAIN_PERIOD = (dt.datetime(2025, 10, 6, 0, 0), dt.datetime(2025, 10, 19, 23, 45))
EXPECTED_LEVEL_PERIOD = (dt.datetime(2025, 10, 6, 0, 0), dt.datetime(2025, 10, 19, 23, 0))


def acceptance_suite(ds: Dataset, report: DataFrame,
                     rain_period: tuple[dt.datetime, dt.datetime] = EXPECTED_RAIN_PERIOD,
                     level_period: tuple[dt.datetime, dt.datetime] = EXPECTED_LEVEL_PERIOD) -> DataFrame:
    """One pass/fail row per acceptance check, with what was observed."""
    def count_check(name: str, df: DataFrame, cond: Column | None = None, passes=lambda n: n > 0) -> DataFrame:
        n = F.count_if(cond) if cond is not None else F.count(F.lit(1))
        return df.agg(n.alias("n")).select(F.lit(name).alias("check_name"), passes(F.col("n")).alias("passed"),
                                          F.col("n").cast("string").alias("observed"))

    def period_check(name: str, df: DataFrame, expected: tuple[dt.datetime, dt.datetime]) -> DataFrame:
        fmt = "yyyy-MM-dd HH:mm:ss"
        lo, hi = (F.lit(t).cast("timestamp_ntz") for t in expected)
        agg = df.agg(F.min("observed_at").alias("lo"), F.max("observed_at").alias("hi"))
        return agg.select(F.lit(name).alias("check_name"),
                          F.coalesce((F.col("lo") == lo) & (F.col("hi") == hi), F.lit(False)).alias("passed"),
                          F.concat_ws("/", F.date_format("lo", fmt), F.date_format("hi", fmt)).alias("observed"))

    repeated = grain_guard(report)
    st = ds.station.select("station_id", F.col("vertical_datum").alias("station_datum"))
    return _union([
        count_check("rain_rows", ds.rainfall),
        count_check("level_rows", ds.water_level),
        count_check("report_rows", report),
        count_check("grain_guard", repeated, passes=lambda n: n == 0),
        count_check("null_rain", ds.rainfall, F.col("rainfall_mm").isNull()),
        count_check("suspect_rain", ds.rainfall, F.col("quality_code") == "S"),
        count_check("foreign_datum", foreign_datum_levels(ds), F.lit(True)),
        count_check("incomplete_hour", report, ~F.col("is_complete")),
        period_check("rain_period", ds.rainfall, rain_period),
        period_check("level_period", ds.water_level, level_period),
    ])


CUBE = ("basin_name", "province_name", "report_date")


def situation_cube(report: DataFrame) -> DataFrame:
    """Report totals for every combination of basin, province and day, with subtotals and a grand total.

    A NULL in ``CUBE`` columns means all.  The report is first reduced to one row per station and day, and the
    subtotals are formed from those rows; a station is then one row of its total, so counting distinct stations
    is counting rows.
    """
    complete, over = F.col("is_complete"), F.col("water_situation") == "OVER_BANK"
    daily = (report.withColumn("report_date", F.to_date("report_hour")).groupBy(*CUBE, "station_code")
             .agg(F.count(F.lit(1)).alias("hours"), F.count_if(complete).alias("full"), F.count_if(over).alias("over"),
                  F.max(F.when(complete, F.col("rainfall_1h_mm"))).alias("peak")))
    sets = [[c for i, c in enumerate(CUBE) if mask >> i & 1] for mask in range(1 << len(CUBE))]
    per_station = (daily.groupingSets([[F.col(c) for c in (*s, "station_code")] for s in sets], *CUBE, "station_code")
                   .agg(F.grouping_id(*CUBE, "station_code").alias("subset"), F.sum("hours").alias("hours"),
                        F.sum("full").alias("full"), F.sum("over").alias("over"), F.max("peak").alias("peak")))
    return (per_station.groupBy("subset", *CUBE)
            .agg(F.sum("hours").alias("station_hours"), F.sum("full").alias("complete_hours"),
                 F.count(F.lit(1)).alias("stations"), F.count_if(F.col("over") > 0).alias("over_bank_stations"),
                 F.max("peak").cast(S.RAIN_HOURLY).alias("peak_rainfall_1h_mm"))
            .drop("subset"))
