"""Aggregates over keys that nearly every row has for itself keep all their tasks."""

import datetime as dt

from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.operators import checks, diagnostics, flow, ingest, models
from hydrolake.operators.versions import latest_version

START = dt.datetime(2025, 10, 6)


def _tasks(df) -> int:
    """Tasks that hold rows of ``df``."""
    return df.select(F.spark_partition_id().alias("p")).distinct().count()


def _rain(spark, versions):
    """64 slots, each read once per ``(id offset, rain)`` given; the readings are made up for the test."""
    rows = [(offset + i, i % 4, START + dt.timedelta(minutes=15 * (i // 4)), rain, "V", START + dt.timedelta(days=1, seconds=offset))
            for i in range(64) for offset, rain in versions]
    return spark.createDataFrame(rows, "rainfall_id long, station_id long, observed_at timestamp_ntz, rainfall_mm double, quality_code string, received_at timestamp_ntz").select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in S.RAINFALL.schema.fields])


def test_repeated_keys_are_counted_by_all_tasks(spark):
    found = checks.rainfall_key_violations(_rain(spark, [(0, 1.0), (0, 1.0)]))
    assert found.groupBy("key_name").agg(F.count("*"), F.sum("row_count")).orderBy("key_name").collect() == [("rainfall_id", 64, 128), ("station_slot", 64, 128)]
    assert _tasks(found.where("key_name = 'rainfall_id'")) > 1
    assert _tasks(found.where("key_name = 'station_slot'")) > 1


def test_versions_are_compared_by_all_tasks(spark):
    found = checks.regeneration_diff(_rain(spark, [(0, 1.0), (0, 1.0)]), _rain(spark, [(0, 1.0), (100, 2.0)]))
    assert found.groupBy("side").count().orderBy("side").collect() == [("only_in_a", 64), ("only_in_b", 64)]
    assert _tasks(found) > 1


def test_conflicts_are_found_by_all_tasks(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        _check_conflicts(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _check_conflicts(spark):
    found = diagnostics.conflicting_readings(_rain(spark, [(0, 1.0), (100, 2.0)]))
    assert found.where("versions = 2 and min_mm = 1 and max_mm = 2 and latest_rainfall_id >= 100").count() == 64
    assert _tasks(found) > 1


def test_rating_pairs_are_matched_by_all_tasks(spark, monkeypatch):
    dealt = []
    whole = models.rating_pairs
    monkeypatch.setattr(models, "rating_pairs", lambda levels, *others: dealt.append(levels) or whole(levels, *others))
    levels = spark.range(64).coalesce(1).select(
        F.lit(1).cast("long").alias("station_id"), (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id"))).alias("observed_at"),
        (F.col("id") + 1).cast(S.LEVEL).alias("water_level_m_msl"), (2 * (F.col("id") + 1)).cast(S.DISCHARGE).alias("discharge_cms"), F.lit("V").alias("quality_code"))
    rules = spark.createDataFrame([(1, START, None, 0.0)], "station_id long, effective_from timestamp_ntz, effective_to timestamp_ntz, riverbed_level_m_msl double")
    flags = spark.createDataFrame([("V", True)], "quality_code string, usable_for_report boolean")
    curve = models.rating_curve_fit(levels, rules, flags).first()
    assert (curve.pairs, round(curve.coef_a, 6), round(curve.exponent_b, 6)) == (64, 2, 1)
    assert _tasks(dealt[0]) > 1


def test_latest_version_shuffles_each_column_once(spark, capsys):
    latest = latest_version(_rain(spark, [(0, 1.0), (100, 2.0)]), ["station_id", "observed_at"], "rainfall_id")
    assert latest.columns == list(S.RAINFALL.columns)
    assert latest.where("rainfall_id >= 100 and rainfall_mm = 2").count() == 64
    latest.explain()
    plan = capsys.readouterr().out
    assert "rainfall_mm, rainfall_mm#" in plan  # in the struct that is shuffled
    assert not any(f"{c}, {c}#" in plan for c in ("rainfall_id", "station_id", "observed_at", "received_at"))


def test_flow_series_are_chosen_and_filled_by_all_tasks(spark, monkeypatch):
    chosen = []
    whole = flow.latest_version
    monkeypatch.setattr(flow, "latest_version", lambda levels, *others: chosen.append(levels) or whole(levels, *others))
    levels = spark.range(64).coalesce(1).select(
        F.col("id").alias("water_level_id"), (F.col("id") % 8).alias("station_id"),
        (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(hours=F.floor(F.col("id") / 8).cast("int"))).alias("observed_at"),
        F.lit(2).cast(S.LEVEL).alias("water_level_m_msl"), F.lit(3).cast(S.DISCHARGE).alias("discharge_cms"), F.lit("V").alias("quality_code"),
        F.lit(START).cast("timestamp_ntz").alias("received_at"))
    rules = spark.createDataFrame([(1, START, None, 0.0)], "station_id long, effective_from timestamp_ntz, effective_to timestamp_ntz, riverbed_level_m_msl double")
    flags = spark.createDataFrame([("V", True)], "quality_code string, usable_for_report boolean")
    series = flow.continuous_flow_series(levels, spark.range(8).toDF("station_id"), rules, flags, START, 8)
    assert series.where("origin = 'measured' and discharge_cms = 3").count() == 64
    assert _tasks(series) > 1
    assert flow.level_change_points(levels, rules, flags).isEmpty()
    assert len(chosen) == 2 and all(_tasks(c) > 1 for c in chosen)


def test_an_empty_reading_is_no_copy_of_another(spark):
    rain = spark.createDataFrame([(None,) * 6], S.RAINFALL.schema)
    station, flags = spark.range(1).toDF("station_id"), spark.createDataFrame([("V",)], "quality_code string")
    assert [r.reason for r in ingest.labelled_readings(rain.union(rain), station, flags, S.RAINFALL).collect()] == ["missing_required"]
