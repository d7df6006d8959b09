"""Hand-built cases: identical stations, stopped rebuilds, unreadable stores, replaying gauges, busy stations."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.operators.checks import regeneration_diff
from hydrolake.operators.models import station_profile_clusters
from hydrolake.plans import jobs, maintenance, report
from hydrolake.sources.storage import station_time_layout
from hydrolake.sources.batches import published
from hydrolake.sources.tables import load_dataset, read_if_present

from .conftest import sf_dir

DAY = dt.datetime(2025, 10, 6)


def _profiles(spark, levels):
    rows = [(code, DAY + dt.timedelta(hours=h), Decimal(v)) for code, v in levels.items() for h in range(24)]
    return spark.createDataFrame(rows, "station_code string, report_hour timestamp_ntz, channel_capacity_percent decimal(8,2)")


def test_identical_stations_fill_every_cluster(spark):
    rows = station_profile_clusters(_profiles(spark, {"a": 10, "b": 10, "c": 10, "d": 90})).collect()
    assert {r.cluster for r in rows} == {0, 1, 2, 3} and all(r.distance == 0 for r in rows)


def test_clusters_are_a_fixed_point(spark):
    rows = {r.station_code: r.cluster for r in station_profile_clusters(
        _profiles(spark, {"a": 10, "b": 12, "c": 50, "d": 52, "e": 90}), max_k=3).collect()}
    assert rows["a"] == rows["b"] != rows["c"] == rows["d"] != rows["e"]


def test_a_rebuild_stopped_before_the_audit_keeps_the_old_set(spark, tmp_path, monkeypatch):
    ds, target = load_dataset(spark, sf_dir("sf0.001")), str(tmp_path / "set")
    maintenance.rebuild_dataset(spark, ds, target).collect()
    before = published(spark, maintenance.CURATED_SET, "station").inputFiles()

    def stop(*_):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(report, "hourly_situation_audit", stop)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        maintenance.rebuild_dataset(spark, ds, target)
    assert published(spark, maintenance.CURATED_SET, "station").inputFiles() == before
    assert published(spark, maintenance.CURATED_SET, "hourly_situation_audit").count() > 0


def test_only_an_absent_path_is_an_empty_table(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none"), S.RAINFALL.schema).count() == 0
    os.makedirs(tmp_path / "broken")
    (tmp_path / "broken" / "part-0.parquet").write_text("corrupted on purpose for this test")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "broken"), S.RAINFALL.schema).count()


def _rain(spark, root, readings):
    rows = [(i, 1, at, Decimal(mm), "V", at) for i, (at, mm) in enumerate(readings)]
    spark.createDataFrame(rows, S.RAINFALL.schema).write.parquet(f"{root}/rainfall_15min.parquet")
    for name in ("agency", "basin", "province", "quality_flag", "station", "station_rule", "water_level_hourly"):
        os.symlink(f"{sf_dir('sf0.001')}/{name}.parquet", f"{root}/{name}.parquet")


@pytest.mark.parametrize("readings, alerts", [
    ([(DAY, "2.00")] * 40, 0),  # one slot sent forty times
    ([(DAY + dt.timedelta(minutes=15 * i), "8.00") for i in range(8)], 1),  # a storm
])
def test_replayed_readings_raise_no_rain_alert(spark, tmp_path, readings, alerts):
    _rain(spark, str(tmp_path), readings)
    assert len({r.station_id for r in jobs.rain_intensity_alerts(spark, str(tmp_path)).collect()}) == alerts


def test_a_busy_stations_day_is_spread_over_tasks(spark, tmp_path):
    rain = spark.range(4000).select(
        F.col("id").alias("rainfall_id"), F.lit(1).cast("long").alias("station_id"),
        F.expr("timestamp_ntz '2025-10-06 00:00:00' + make_dt_interval(0, 0, 0, id * 20)").alias("observed_at"))
    station_time_layout(rain, str(tmp_path / "laid"), tasks=4)
    assert len(list((tmp_path / "laid").rglob("*.parquet"))) > 1


def test_difference_of_two_versions_counts_copies(spark):
    a = spark.createDataFrame([(1, "x")] * 3 + [(2, None)] * 5000 + [(3, "same"), (4, None)], "id long, v string")
    b = spark.createDataFrame([("x", 1), (None, 4), ("same", 3), ("new", 5), ("new", 5)], "v string, id long")
    found = regeneration_diff(a, b).groupBy("side", "id", "v").count().collect()
    assert {tuple(r) for r in found} == {("only_in_a", 1, "x", 2), ("only_in_a", 2, None, 5000), ("only_in_b", 5, "new", 2)}
