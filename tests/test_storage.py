"""Stores, checked appends, layouts, upserts and rebuilds: idempotence, restarts and pruning."""

import contextlib
import datetime as dt
import io
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.operators.versions import latest_version
from hydrolake.plans import maintenance
from hydrolake.sources import storage
from hydrolake.sources.batches import publish, published, write_tables
from hydrolake.sources.tables import load_dataset
from tests.conftest import sf_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def fresh():
    return tempfile.mkdtemp(prefix="hydrolake-test-")


@pytest.fixture(scope="module")
def ds(spark):
    return load_dataset(spark, sf_dir("sf0.01"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_does_not_depend_on_cutoffs_and_reapplying_changes_nothing(spark, ds):
    expected = latest_version(ds.rainfall, ["station_id", "observed_at"], "rainfall_id")
    cut3 = storage.arrival_cutoffs(ds.rainfall, 3)
    a = storage.upsert_batches(spark, ds.rainfall, S.RAINFALL, fresh(), cut3)
    assert same(a, expected)
    cut5 = storage.arrival_cutoffs(ds.rainfall, 5)
    target = fresh()
    b = storage.upsert_batches(spark, ds.rainfall, S.RAINFALL, target, cut5)
    assert same(b, expected)
    storage.add_readings(storage.arrival_batch(ds.rainfall, cut5, 2), S.RAINFALL, target, 2)
    storage.add_readings(storage.arrival_batch(ds.rainfall, cut5, 1), S.RAINFALL, target, 9)
    assert same(storage.current_readings(spark, S.RAINFALL, target), expected)


def test_a_batch_writes_only_itself(spark, ds):
    target = fresh()
    cut = storage.arrival_cutoffs(ds.rainfall, 3)
    storage.upsert_batches(spark, ds.rainfall, S.RAINFALL, target, cut)
    before = {p: p.stat().st_mtime_ns for p in Path(target).rglob("*.parquet")}
    storage.add_readings(ds.rainfall.limit(5), S.RAINFALL, target, 7)
    after = {p: p.stat().st_mtime_ns for p in Path(target).rglob("*.parquet")}
    assert before.items() < after.items() and spark.read.parquet(target).where("batch = 7").count() <= 5


def test_upsert_resumes_after_a_stop(spark, ds):
    cut = storage.arrival_cutoffs(ds.rainfall, 4)
    target = fresh()
    # A job stopped after two batches and part of the third.
    for i in range(2):
        storage.add_readings(storage.arrival_batch(ds.rainfall, cut, i), S.RAINFALL, target, i)
    storage.add_readings(storage.arrival_batch(ds.rainfall, cut, 2).limit(10), S.RAINFALL, target, 2)
    result = storage.upsert_batches(spark, ds.rainfall, S.RAINFALL, target, cut)
    assert same(result, latest_version(ds.rainfall, ["station_id", "observed_at"], "rainfall_id"))


def test_older_arrival_never_overwrites(spark):
    rows = [(1, 1, dt.datetime(2025, 1, 1), None, "V", dt.datetime(2025, 1, 2)),
            (2, 1, dt.datetime(2025, 1, 1), None, "S", dt.datetime(2025, 1, 1, 12)),
            (3, 1, dt.datetime(2025, 1, 1), None, "P", None)]
    df = spark.createDataFrame(rows, S.RAINFALL.schema)
    target = fresh()
    for i, r in enumerate(rows):
        storage.add_readings(df.where(F.col("rainfall_id") == r[0]), S.RAINFALL, target, i)
    assert [r.rainfall_id for r in storage.current_readings(spark, S.RAINFALL, target).collect()] == [1]


def test_bulk_load_is_all_or_nothing(spark, ds):
    target = fresh() + "/rain"
    clean = latest_version(ds.rainfall.where("rainfall_mm >= 0 and quality_code in ('V', 'P', 'S', 'M')"
                                             " and received_at is not null"), ["station_id", "observed_at"],
                           "rainfall_id").join(ds.station.select("station_id"), "station_id", "left_semi")
    first = clean.where("observed_at < timestamp_ntz'2025-10-10 00:00:00'")
    assert storage.bulk_load(spark, first, target, ds.station, ds.quality_flag).count() == 0
    stored = spark.read.parquet(target).count()
    assert stored == first.count()
    again = storage.bulk_load(spark, first, target, ds.station, ds.quality_flag).collect()
    assert {r.rule for r in again} == {"duplicate_id", "duplicate_key"}
    assert spark.read.parquet(target).count() == stored
    dirty = storage.bulk_load(spark, ds.rainfall, fresh() + "/rain", ds.station, ds.quality_flag).collect()
    assert {"not_null", "unknown_station", "unknown_quality", "negative_rain", "duplicate_id"} <= {r.rule for r in dirty}


def test_layout_round_trip_and_pruning(spark, ds):
    target = fresh() + "/rain"
    storage.station_time_layout(ds.rainfall, target)
    back = storage.read_layout(spark, target, S.RAINFALL)
    assert same(back.drop("obs_date"), ds.rainfall)
    t1, t2 = dt.datetime(2025, 10, 8, 6), dt.datetime(2025, 10, 9, 3)
    some = [r.station_id for r in ds.station.limit(5).collect()]
    part = storage.read_layout(spark, target, S.RAINFALL, some, t1, t2)
    expected = ds.rainfall.where(F.col("station_id").isin(some) & (F.col("observed_at") >= t1)
                                 & (F.col("observed_at") < t2))
    assert same(part.drop("obs_date"), expected)
    one_day = storage.read_layout(spark, target, S.RAINFALL, None, dt.datetime(2025, 10, 8), dt.datetime(2025, 10, 9))
    scan = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(obs_date" in scan and "(obs_date#" in scan
    dates = {r.obs_date for r in one_day.select("obs_date").distinct().collect()}
    assert dates == {dt.date(2025, 10, 8)}


def test_readers_see_a_set_only_once_it_is_published(spark):
    root = fresh()
    publish(spark, "set_of_the_test", write_tables({"a": spark.range(3), "b": spark.range(5)}, root))
    later = write_tables({"a": spark.range(4)}, root)
    assert published(spark, "set_of_the_test", "a").count() == 3
    publish(spark, "set_of_the_test", write_tables({"b": spark.range(6)}, root, later))
    assert [published(spark, "set_of_the_test", t).count() for t in "ab"] == [4, 6]


def test_rebuild_twice_gives_the_same_tables(spark, ds):
    root = fresh()
    first = {r.table_name: r.row_count for r in maintenance.rebuild_dataset(spark, ds, root).collect()}
    old = {name: published(spark, maintenance.CURATED_SET, name) for name in first}
    second = {r.table_name: r.row_count for r in maintenance.rebuild_dataset(spark, ds, root).collect()}
    assert first == second and len(first) == 9
    for name in first:
        assert same(old[name], published(spark, maintenance.CURATED_SET, name))


def test_master_data_can_be_read_after_the_job(spark, ds):
    counts = {r.table_name: r.rows_written for r in maintenance.ingest_master_data(spark, ds, fresh()).collect()}
    assert len(counts) == 6 and counts == {name: published(spark, maintenance.MASTER_SET, name).count() for name in counts}


def test_every_distinct_reading_is_kept_or_quarantined(spark, ds):
    target = fresh()
    kept = maintenance.ingest_fact(spark, ds, "rainfall_15min", target)
    stored = spark.read.parquet(f"{target}/*/rainfall_15min")
    assert same(stored.select(*S.RAINFALL.columns), ds.rainfall.distinct())
    assert stored.where("reason is null").count() == kept.count()
    assert {"missing_required", "unknown_station", "unknown_quality", "negative_rain", "superseded"} == {r[0] for r in stored.where("reason is not null").select("reason").distinct().collect()}
