"""Named jobs: each reads a network's tables from a folder and returns its result.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet file or
folder per table (``<root>/station.parquet`` and so on).  These are the entry
points a scheduler or notebook calls; the logic lives in the operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hydrolake import schemas as S
from hydrolake.operators import approx, checks, datums, diagnostics, flow, generate, models, rollup, storms, timeseries
from hydrolake.operators.joins import station_directory as _station_directory
from hydrolake.operators.versions import latest_version
from hydrolake.plans import maintenance, report, summaries
from hydrolake.session import fresh_work_dir
from hydrolake.sources import storage
from hydrolake.sources.tables import load_dataset, table_path, typed_scan
from hydrolake.streaming import alarms
from hydrolake.streaming import jobs as stream_jobs


def hourly_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Usable 15-minute rain rolled up to station-hours with reading counts."""
    ds = load_dataset(spark, root)
    return rollup.hourly_rainfall(ds.rainfall, ds.quality_flag)


def hourly_situation(spark: SparkSession, root: str) -> DataFrame:
    """The certified station-hour report, also published as a temporary view."""
    ds = load_dataset(spark, root)
    return report.publish_report(spark, report.hourly_situation(ds))


def hourly_situation_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit station-hour report with interval rules, rain counts and rule version."""
    return report.hourly_situation_audit(load_dataset(spark, root))


def complete_station_hours(spark: SparkSession, root: str) -> DataFrame:
    """Report rows whose hour is fully observed."""
    return report.complete_station_hours(report.hourly_situation(load_dataset(spark, root)))


def station_directory(spark: SparkSession, root: str) -> DataFrame:
    """Stations with their basin, province and agency names."""
    ds = load_dataset(spark, root)
    return _station_directory(ds.station, ds.basin, ds.province, ds.agency)


def _with_report(spark: SparkSession, root: str):
    ds = load_dataset(spark, root)
    return ds, report.hourly_situation(ds)


def fact_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of both fact tables and of the certified report."""
    ds, rep = _with_report(spark, root)
    return summaries.fact_row_counts(ds, rep)


def master_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the six dimension tables."""
    return summaries.master_row_counts(load_dataset(spark, root))


def situation_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Complete station-hours per river situation, largest first."""
    return summaries.situation_distribution(_with_report(spark, root)[1])


def completeness_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Report station-hours per completeness value."""
    return summaries.completeness_breakdown(_with_report(spark, root)[1])


def grain_guard(spark: SparkSession, root: str) -> DataFrame:
    """Report keys that break the one-row-per-station-hour grain."""
    return summaries.grain_guard(_with_report(spark, root)[1])


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fact and report counts, complete and incomplete hours, repeated keys."""
    ds, rep = _with_report(spark, root)
    return summaries.dataset_profile(ds, rep)


def situation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which of the seven river situations occur in the report."""
    return summaries.situation_coverage(spark, _with_report(spark, root)[1])


def top_rainfall_provinces(spark: SparkSession, root: str) -> DataFrame:
    """Ten provinces with the highest hourly rain over complete hours."""
    return summaries.top_rainfall_provinces(_with_report(spark, root)[1])


def top_rainfall_stations_per_basin(spark: SparkSession, root: str) -> DataFrame:
    """Three wettest stations per basin over complete hours."""
    return summaries.top_rainfall_stations_per_basin(_with_report(spark, root)[1])


def report_with_provenance(spark: SparkSession, root: str) -> DataFrame:
    """The certified report with its source period and a synthetic-data label."""
    ds, rep = _with_report(spark, root)
    return summaries.report_with_provenance(rep, ds.water_level)


def period_guard(spark: SparkSession, root: str) -> DataFrame:
    """First and last observation time of each fact table."""
    return summaries.period_guard(load_dataset(spark, root))


def required_cases(spark: SparkSession, root: str) -> DataFrame:
    """One witness each of NULL rain, suspect rain, a foreign datum and an incomplete hour."""
    ds, rep = _with_report(spark, root)
    return summaries.required_cases(ds, rep)


def join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Why rain is rolled up before joining: report, aggregate-first and raw join row counts."""
    ds, rep = _with_report(spark, root)
    return summaries.join_fanout(ds, rep)


def station_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of complete station-hours per station."""
    return summaries.station_completeness(_with_report(spark, root)[1])


def basin_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per basin and hour: stations reporting, situation counts, top percent, total rain."""
    return summaries.basin_hourly_summary(_with_report(spark, root)[1])


def province_situation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Station-hours per province and situation, all and complete."""
    return summaries.province_situation_counts(_with_report(spark, root)[1])


def station_peak_levels(spark: SparkSession, root: str) -> DataFrame:
    """Highest trustworthy level per station and when it first occurred."""
    return summaries.station_peak_levels(_with_report(spark, root)[1])


def rainfall_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rain ids and repeated (station, slot) pairs."""
    return checks.rainfall_key_violations(load_dataset(spark, root).rainfall)


def water_level_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated level ids and repeated (station, hour) pairs."""
    return checks.water_level_key_violations(load_dataset(spark, root).water_level)


def station_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated station ids and station codes."""
    return checks.station_key_violations(load_dataset(spark, root).station)


def rule_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rule keys held by more than one rule row."""
    return checks.rule_key_violations(load_dataset(spark, root).station_rule)


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned child rows over the eight foreign-key relationships."""
    return checks.orphan_rows(load_dataset(spark, root))


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in the columns the strict schema requires."""
    return checks.null_violations(load_dataset(spark, root))


def check_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking bed < bank, end > start and rain >= 0."""
    return checks.check_violations(load_dataset(spark, root))


def type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values longer than their declared string lengths."""
    return checks.type_violations(load_dataset(spark, root))


def off_grid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings stamped off their quarter-hour or hourly grid."""
    return diagnostics.off_grid_readings(load_dataset(spark, root))


def conflicting_readings(spark: SparkSession, root: str) -> DataFrame:
    """Rain slots delivered more than once with differing content, and the latest version."""
    return diagnostics.conflicting_readings(load_dataset(spark, root).rainfall)


def arrival_latency_profile(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delays per fact table and station."""
    return diagnostics.arrival_latency_profile(load_dataset(spark, root))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that arrived more than a day after observation."""
    return diagnostics.late_readings(load_dataset(spark, root))


def quality_code_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored quality code with the policy and NULL measures."""
    return diagnostics.quality_code_profile(load_dataset(spark, root))


def rain_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per station, hourly rain totals against the usable raw rain."""
    return diagnostics.rain_total_reconciliation(load_dataset(spark, root))


def datum_mismatch_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose levels were reported on a foreign datum."""
    return diagnostics.datum_mismatch_stations(load_dataset(spark, root))


def dropped_level_rows(spark: SparkSession, root: str) -> DataFrame:
    """Level rows missing from the certified report, with the reason."""
    return diagnostics.dropped_level_rows(load_dataset(spark, root))


def unmatched_rain_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rain that has no level reading and so leaves the report."""
    return diagnostics.unmatched_rain_hours(load_dataset(spark, root))


def rule_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of rules of one station with overlapping validity."""
    return diagnostics.rule_overlaps(load_dataset(spark, root).station_rule)


def rule_fanout_levels(spark: SparkSession, root: str) -> DataFrame:
    """Level readings matched by several started rule rows."""
    return diagnostics.rule_fanout_levels(load_dataset(spark, root))


def rules_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Rules in force at the middle of the reporting period."""
    return diagnostics.rules_in_force(load_dataset(spark, root).station_rule)


def missing_rain_slots(spark: SparkSession, root: str) -> DataFrame:
    """Quarter-hour slots of each station with no rain reading."""
    return diagnostics.missing_rain_slots(load_dataset(spark, root))


def missing_level_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours of each station with no level reading."""
    return diagnostics.missing_level_hours(load_dataset(spark, root))


def station_daily_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Daily usable rain per station, with hours seen and fully observed."""
    ds = load_dataset(spark, root)
    return timeseries.station_daily_rainfall(rollup.hourly_rainfall(ds.rainfall, ds.quality_flag))


def rolling_rainfall_accumulation(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 3-hour and 24-hour rain at every station-hour."""
    ds = load_dataset(spark, root)
    return timeseries.rolling_rainfall_accumulation(rollup.hourly_rainfall(ds.rainfall, ds.quality_flag))


def level_rate_of_rise(spark: SparkSession, root: str) -> DataFrame:
    """Hour-on-hour change of the latest usable water levels."""
    ds = load_dataset(spark, root)
    return timeseries.level_rate_of_rise(ds.water_level, ds.quality_flag)


def situation_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Changes of each station's river situation."""
    return timeseries.situation_transitions(report.hourly_situation_audit(load_dataset(spark, root)))


def over_bank_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive over-bank hours per station."""
    return timeseries.over_bank_episodes(report.hourly_situation_audit(load_dataset(spark, root)))


def daily_flow_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily water volume through each station."""
    ds = load_dataset(spark, root)
    return timeseries.daily_flow_volume(ds.water_level, ds.quality_flag)


# --- jobs that write: targets are fresh folders below the session's shared checkpoint folder ---


def _target(spark: SparkSession, job: str) -> str:
    return fresh_work_dir(spark, job)


def ingest_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Validate, deduplicate and write the curated rain table; returns it as written."""
    ds = load_dataset(spark, root)
    return maintenance.ingest_fact(spark, ds, "rainfall_15min", _target(spark, "ingest_rainfall"))


def ingest_water_levels(spark: SparkSession, root: str) -> DataFrame:
    """Validate, deduplicate and write the curated level table; returns it as written."""
    ds = load_dataset(spark, root)
    return maintenance.ingest_fact(spark, ds, "water_level_hourly", _target(spark, "ingest_water_levels"))


def ingest_master_data(spark: SparkSession, root: str) -> DataFrame:
    """Validate and write the six dimension tables; returns rows read, written and quarantined."""
    return maintenance.ingest_master_data(spark, load_dataset(spark, root), _target(spark, "ingest_master_data"))


def rebuild_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every curated table and the audit report as one atomically visible set."""
    return maintenance.rebuild_dataset(spark, load_dataset(spark, root), _target(spark, "rebuild_dataset"))


def bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the rain table to an empty store only if it keeps every constraint."""
    ds = load_dataset(spark, root)
    return storage.bulk_load(spark, ds.rainfall, _target(spark, "bulk_load") + "/rainfall_15min",
                             ds.station, ds.quality_flag)


def station_time_layout(spark: SparkSession, root: str) -> DataFrame:
    """Lay both facts out by date and station; returns the rain rows read back."""
    return maintenance.station_time_layout(spark, load_dataset(spark, root), _target(spark, "station_time_layout"))


def situation_for_period(
    spark: SparkSession, root: str, start: dt.datetime = dt.datetime(2025, 10, 13),
    end: dt.datetime = dt.datetime(2025, 10, 16, 12), stations: DataFrame | None = None,
) -> DataFrame:
    """The certified report for a period and a set of stations (default: basin B1), from facts laid out by date."""
    ds = load_dataset(spark, root)
    layout = _target(spark, "situation_for_period")
    maintenance.station_time_layout(spark, ds, layout)
    chosen = ds.station.where("basin_code = 'B1'") if stations is None else stations
    return report.situation_for_period(ds, layout, start, end, chosen)


def datum_corrected_levels(spark: SparkSession, root: str) -> DataFrame:
    """The latest level per station and time, converted to the station's own datum where possible."""
    ds = load_dataset(spark, root)
    levels = latest_version(ds.water_level, ["station_id", "observed_at"], "water_level_id")
    return datums.datum_corrected_levels(levels, ds.station, typed_scan(spark, table_path(root, "datum_offset"), S.DATUM_OFFSET))


def rainfall_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the rain table into a keyed store in arrival batches, latest arrival winning."""
    ds = load_dataset(spark, root)
    return maintenance.upsert(spark, ds.rainfall, "rainfall_15min", _target(spark, "rainfall_upsert"))


def water_level_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the level table into a keyed store in arrival batches, latest arrival winning."""
    ds = load_dataset(spark, root)
    return maintenance.upsert(spark, ds.water_level, "water_level_hourly", _target(spark, "water_level_upsert"))


def regeneration_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rain rows that differ between the raw table and its curated rebuild."""
    ds = load_dataset(spark, root)
    curated = maintenance.ingest_fact(spark, ds, "rainfall_15min", _target(spark, "regeneration_diff"))
    return checks.regeneration_diff(ds.rainfall, curated)


def acceptance_suite(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail of each acceptance check on the tables and the report."""
    ds, rep = _with_report(spark, root)
    return summaries.acceptance_suite(ds, rep)


def generate_stations(spark: SparkSession, root: str) -> DataFrame:
    """Generate as many stations as the given table holds and write them in its place."""
    ds = load_dataset(spark, root)
    count = ds.station.count()
    return maintenance.write_generated(spark, {"station": generate.generate_stations(spark, count)},
                                       _target(spark, "generate_stations"))["station"]


def generate_rules(spark: SparkSession, root: str) -> DataFrame:
    """One open-ended bed and bank rule per given station."""
    return generate.generate_rules(load_dataset(spark, root).station)


def generate_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Generated 15-minute rain for the given stations over the default span."""
    return generate.generate_rainfall(load_dataset(spark, root).station)


def generate_water_levels(spark: SparkSession, root: str) -> DataFrame:
    """Generated hourly levels and discharges for the given stations over the default span."""
    return generate.generate_water_levels(load_dataset(spark, root).station)


def station_time_grid(spark: SparkSession, root: str) -> DataFrame:
    """The quarter-hour grid of the given stations over the fourteen-day period."""
    grid = generate.station_time_grid(load_dataset(spark, root).station, summaries.EXPECTED_RAIN_PERIOD[0], 15, 1344)
    return grid.select("n", "station_id", "slot_time")


def install_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Generate and install a whole network as large as the given station table; publish its report."""
    count = load_dataset(spark, root).station.count()
    return maintenance.install_dataset(spark, _target(spark, "install_dataset"), count)


def approx_hourly_rain_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of complete hourly rain per province."""
    return approx.approx_hourly_rain_quantiles(_with_report(spark, root)[1])


def approx_reporting_stations(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct stations reporting each hour."""
    return approx.approx_reporting_stations(_with_report(spark, root)[1])


def approx_heavy_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations sending more than one percent of all rain rows."""
    return approx.approx_heavy_stations(load_dataset(spark, root).rainfall)


def rating_curve_fit(spark: SparkSession, root: str) -> DataFrame:
    """Stage-discharge rating curve per station."""
    ds = load_dataset(spark, root)
    return models.rating_curve_fit(ds.water_level, ds.station_rule, ds.quality_flag)


def station_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Stations clustered by their daily pattern of channel capacity."""
    return models.station_profile_clusters(_with_report(spark, root)[1])


def level_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Level and situation forecast three hours after each station's latest reading."""
    ds = load_dataset(spark, root)
    return models.level_forecast(ds.water_level, ds.rainfall, ds.station, ds.station_rule, ds.quality_flag)


def _stream_source(root: str, table: str) -> str:
    # A glob matches the table whether it is landed as one file or as a folder of files.
    return f"{root.rstrip('/')}/{table}.parque[t]"


def stream_hourly_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Hourly usable rain maintained from the rain table read as a stream."""
    ds = load_dataset(spark, root)
    work = _target(spark, "stream_hourly_rainfall")
    return stream_jobs.stream_hourly_rainfall(spark, _stream_source(root, "rainfall_15min"), ds.quality_flag,
                                              f"{work}/sink", f"{work}/checkpoint")


def stream_reading_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First arrival per station and slot of the rain table read as a stream."""
    work = _target(spark, "stream_reading_dedup")
    return stream_jobs.stream_reading_dedup(spark, _stream_source(root, "rainfall_15min"), f"{work}/store",
                                            f"{work}/checkpoint")


def stream_hourly_situation(spark: SparkSession, root: str) -> DataFrame:
    """The audit report maintained from both fact tables read as streams."""
    ds = load_dataset(spark, root)
    return stream_jobs.stream_hourly_situation(spark, _stream_source(root, "rainfall_15min"),
                                               _stream_source(root, "water_level_hourly"), ds,
                                               _target(spark, "stream_hourly_situation"))


def hourly_situation_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The audit report kept current batch by batch as fact rows arrive."""
    ds = load_dataset(spark, root)
    return stream_jobs.refresh_report(spark, ds, _target(spark, "hourly_situation_refresh"))


def rain_intensity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Runs of station-hours whose trailing 3-hour or 24-hour rain reaches a warning level."""
    ds = load_dataset(spark, root)
    # A gauge that replays its readings must not raise an alert: each slot counts once.
    rain = latest_version(ds.rainfall, ["station_id", "observed_at"], "rainfall_id")
    rolling = timeseries.rolling_rainfall_accumulation(rollup.hourly_rainfall(rain, ds.quality_flag))
    return timeseries.rain_intensity_alerts(rolling)


def station_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Level-reporting outages per station: runs of hours without any level reading."""
    return timeseries.station_reporting_gaps(diagnostics.missing_level_hours(load_dataset(spark, root)))


def storm_events(spark: SparkSession, root: str) -> DataFrame:
    """Storms: heavy rain at nearby gauges in adjoining hours, with their duration, extent and rain."""
    ds = load_dataset(spark, root)
    return storms.storm_events(storms.gauge_hours(ds.rainfall, ds.station, ds.quality_flag), ds.station)


def rainfall_grid(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rain on a quarter-degree map grid, from the gauges around each cell."""
    ds = load_dataset(spark, root)
    return storms.rainfall_grid(storms.gauge_hours(ds.rainfall, ds.station, ds.quality_flag), ds.station)


def continuous_flow_series(spark: SparkSession, root: str) -> DataFrame:
    """A gap-free hourly discharge per station: measured, rated or interpolated."""
    ds = load_dataset(spark, root)
    return flow.continuous_flow_series(ds.water_level, ds.station, ds.station_rule, ds.quality_flag)


def situation_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Published station-hours that late or corrected readings changed afterwards."""
    return report.situation_revisions(load_dataset(spark, root))


def flood_wave_travel_time(spark: SparkSession, root: str) -> DataFrame:
    """Hours that flood waves take between neighbouring stations of a basin."""
    ds = load_dataset(spark, root)
    return flow.flood_wave_travel_time(ds.water_level, ds.station, ds.quality_flag)


def level_change_points(spark: SparkSession, root: str) -> DataFrame:
    """When a gauge or riverbed shifted, and how much more water then passed at equal depth."""
    ds = load_dataset(spark, root)
    return flow.level_change_points(ds.water_level, ds.station_rule, ds.quality_flag)


def situation_cube(spark: SparkSession, root: str) -> DataFrame:
    """Situation totals for every combination of basin, province and day."""
    return summaries.situation_cube(_with_report(spark, root)[1])


def stream_over_bank_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Flood alarms kept from the level table read as a stream."""
    work = _target(spark, "stream_over_bank_sessions")
    return alarms.stream_over_bank_sessions(spark, _stream_source(root, "water_level_hourly"), load_dataset(spark, root),
                                            f"{work}/sink", f"{work}/checkpoint")
