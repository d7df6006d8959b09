"""Laws the queries promise, checked on the sf0.01 and odd tables."""

import pytest
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.operators import diagnostics, rollup, timeseries
from hydrolake.plans import report, summaries
from hydrolake.sources.tables import load_dataset
from tests.conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ds(spark, request):
    return load_dataset(spark, sf_dir(request.param))


def test_hourly_rain_adds_up(ds):
    rec = diagnostics.rain_total_reconciliation(ds)
    assert rec.where(F.col("difference") != 0).count() == 0
    hourly = rollup.hourly_rainfall(ds.rainfall, ds.quality_flag)
    assert hourly.groupBy("station_id", "report_hour").count().where("count > 1").count() == 0


def test_every_level_row_is_reported_or_explained(ds):
    from hydrolake.operators.joins import attach_quality, enrich_station, rule_join
    # Rows with equal ids are copies, so the id identifies a level row's content.
    yielded = rule_join(enrich_station(attach_quality(ds.water_level, ds.quality_flag), ds.station, ds.basin,
                                       ds.province, ds.agency), ds.station_rule, interval=False)
    yielded_ids = yielded.select("water_level_id").distinct()
    dropped = diagnostics.dropped_level_rows(ds)
    dropped_ids = dropped.select("water_level_id").distinct()
    assert dropped_ids.join(yielded_ids, "water_level_id").count() == 0
    all_ids = ds.water_level.select("water_level_id").distinct()
    assert all_ids.subtract(dropped_ids.union(yielded_ids)).count() == 0
    kept_rows = ds.water_level.join(yielded_ids, "water_level_id", "left_semi").count()
    assert dropped.count() + kept_rows == ds.water_level.count()


def test_completeness_counts_add_up(ds):
    rep = report.hourly_situation(ds)
    prof = {r.metric: r.value for r in summaries.dataset_profile(ds, rep).collect()}
    assert prof["complete_hours"] + prof["incomplete_hours"] == prof["report_rows"]
    share = summaries.station_completeness(rep).agg(F.min("complete_share"), F.max("complete_share")).first()
    assert 0 <= share[0] <= share[1] <= 1


def test_complete_rows_have_rain(ds):
    rep = report.complete_station_hours(report.hourly_situation(ds))
    assert rep.where(F.col("rainfall_1h_mm").isNull()).count() == 0


def test_rolling_sums_nest(ds):
    # The nesting holds where rain is never negative; the tables carry a few
    # negative readings, whose stations are left out of the check.
    hourly = rollup.hourly_rainfall(ds.rainfall, ds.quality_flag)
    negative = hourly.where("rainfall_1h_mm < 0").select("station_id").distinct()
    roll = timeseries.rolling_rainfall_accumulation(hourly).join(negative, "station_id", "left_anti")
    bad = roll.where((F.col("rain_24h_mm") < F.col("rain_3h_mm")) | (F.col("rain_3h_mm") < F.col("rainfall_1h_mm")))
    assert bad.count() == 0


def test_curated_keys_are_unique(ds):
    from hydrolake.operators import ingest
    kept = ingest.curate_fact(ds.rainfall, ds.station, ds.quality_flag, S.RAINFALL)
    assert kept.groupBy("rainfall_id").count().where("count > 1").count() == 0
    assert kept.groupBy("station_id", "observed_at").count().where("count > 1").count() == 0
    labelled = ingest.labelled_readings(ds.rainfall, ds.station, ds.quality_flag, S.RAINFALL)
    same = labelled.where("reason is null").drop("reason")
    assert kept.exceptAll(same).count() == 0 and same.exceptAll(kept).count() == 0
    assert labelled.count() == ds.rainfall.distinct().count()


def test_session_time_zone_does_not_move_hours(spark, ds):
    before = rollup.hourly_rainfall(ds.rainfall, ds.quality_flag).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # A zone with a daylight-saving gap: stamps in the gap must not shift.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = rollup.hourly_rainfall(ds.rainfall, ds.quality_flag).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_hour_floor_in_a_dst_gap(spark):
    import datetime as dt
    from hydrolake.functions import hour_floor, seconds_between
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 45, 30), dt.datetime(2024, 3, 10, 1, 0))],
                                   "a timestamp_ntz, b timestamp_ntz")
        r = df.select(hour_floor("a").alias("h"), seconds_between("b", "a").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.h == dt.datetime(2024, 3, 10, 2) and float(r.s) == 6330.0


def test_report_does_not_depend_on_partitioning(spark, ds):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = report.hourly_situation_audit(ds).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = report.hourly_situation_audit(
            ds.with_tables(rainfall_15min=ds.rainfall.repartition(11), water_level_hourly=ds.water_level.repartition(7))
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(map(str, few)) == sorted(map(str, many))
