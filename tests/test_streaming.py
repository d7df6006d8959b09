"""Streaming jobs over a rain and level stream landed as several files: batch sizes,
file order and restarts from saved progress do not change the final result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.operators import rollup
from hydrolake.operators.versions import latest_version
from hydrolake.plans import report
from hydrolake.sources.tables import load_dataset
from hydrolake.streaming import jobs as sj
from tests.conftest import sf_dir


def fresh():
    return tempfile.mkdtemp(prefix="hydrolake-stream-")


def land(df, folder: str, files: int, order_col: str = "received_at"):
    """Write ``df`` as ``files`` Parquet files, each a range of arrivals, one folder per file."""
    ranged = df.repartitionByRange(files, order_col)
    ranged.write.parquet(folder)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def ds(spark):
    return load_dataset(spark, sf_dir("sf0.01"))


@pytest.fixture(scope="module")
def landed(ds):
    root = fresh()
    land(ds.rainfall, f"{root}/rain", 6)
    land(ds.water_level, f"{root}/levels", 4)
    return root


def test_stream_hourly_rainfall_matches_batch_rollup(spark, ds, landed):
    work = fresh()
    got = sj.stream_hourly_rainfall(spark, f"{landed}/rain", ds.quality_flag, f"{work}/sink", f"{work}/ckpt")
    expected = rollup.hourly_rainfall(sj.within_lateness(ds.rainfall), ds.quality_flag)
    assert same(got, expected)


def test_stream_resumes_from_saved_progress(spark, ds):
    root = fresh()
    early = ds.rainfall.where("received_at < timestamp_ntz'2025-10-12 00:00:00'")
    early.repartition(3).write.parquet(f"{root}/rain/part=1")
    work = fresh()
    sj.stream_hourly_rainfall(spark, f"{root}/rain", ds.quality_flag, f"{work}/sink", f"{work}/ckpt", files_per_batch=2)
    ds.rainfall.exceptAll(early).repartition(2).write.parquet(f"{root}/rain/part=2")
    got = sj.stream_hourly_rainfall(spark, f"{root}/rain", ds.quality_flag, f"{work}/sink", f"{work}/ckpt")
    expected = rollup.hourly_rainfall(sj.within_lateness(ds.rainfall), ds.quality_flag)
    assert same(got.select(*expected.columns), expected)


def test_stream_dedup_keeps_first_arrival(spark, ds, landed):
    work = fresh()
    got = sj.stream_reading_dedup(spark, f"{landed}/rain", f"{work}/store", f"{work}/ckpt")
    expected = latest_version(sj.within_lateness(ds.rainfall), ["station_id", "observed_at"], "rainfall_id",
                              earliest=True)
    assert same(got, expected)


def test_stream_situation_matches_audit_over_counted_rows(spark, ds, landed):
    got = sj.stream_hourly_situation(spark, f"{landed}/rain", f"{landed}/levels", ds, fresh())
    expected = report.hourly_situation_audit(
        ds.with_tables(rainfall_15min=sj.within_lateness(ds.rainfall),
                       water_level_hourly=sj.within_lateness(ds.water_level)))
    assert same(got, expected)


def test_refresh_is_cutoff_independent_and_idempotent(spark, ds):
    expected = report.hourly_situation_audit(ds)
    root = fresh()
    got = sj.refresh_report(spark, ds, root, batches=3)
    assert same(got, expected)
    again = sj.refresh_report(spark, ds, root, batches=3)
    assert same(again, expected)
    assert same(sj.refresh_report(spark, ds, fresh(), batches=1), expected)


def test_late_rows_are_dropped(spark, ds):
    late = ds.rainfall.where(F.col("received_at") > F.col("observed_at") + F.expr("INTERVAL 25 HOURS"))
    assert late.count() > 0
    assert sj.within_lateness(late).count() == 0


def test_refresh_resumes_after_a_stop(spark, ds):
    from hydrolake.sources.storage import arrival_batch, arrival_cutoffs
    from hydrolake.streaming.incremental import ReportMaintainer
    both = ds.rainfall.select("received_at").unionByName(ds.water_level.select("received_at"))
    cutoffs = arrival_cutoffs(both, 4)
    root = fresh()
    m = ReportMaintainer(spark, root, ds)
    for i in range(2):
        m.apply(arrival_batch(ds.water_level, cutoffs, i), arrival_batch(ds.rainfall, cutoffs, i), i)
    # A stop part-way through batch 2: its rows were delivered but the report was not written.
    m.deliver(arrival_batch(ds.water_level, cutoffs, 2), S.WATER_LEVEL, 2)
    got = sj.refresh_report(spark, ds, root, cutoffs=cutoffs)
    assert same(got, report.hourly_situation_audit(ds))


def test_dedup_stream_resumes_with_new_files(spark, ds):
    root, work = fresh(), fresh()
    early = ds.rainfall.where("received_at < timestamp_ntz'2025-10-12 00:00:00'")
    early.repartition(2).write.parquet(f"{root}/rain/part=1")
    sj.stream_reading_dedup(spark, f"{root}/rain", f"{work}/store", f"{work}/ckpt")
    ds.rainfall.exceptAll(early).repartition(3).write.parquet(f"{root}/rain/part=2")
    got = sj.stream_reading_dedup(spark, f"{root}/rain", f"{work}/store", f"{work}/ckpt")
    expected = latest_version(sj.within_lateness(ds.rainfall), ["station_id", "observed_at"], "rainfall_id",
                              earliest=True)
    assert same(got, expected)


def batches_run(checkpoint: str) -> int:
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def test_situation_takes_small_files_together(spark, ds, landed):
    work = fresh()
    got = sj.stream_hourly_situation(spark, f"{landed}/rain", f"{landed}/levels", ds, work)
    assert batches_run(f"{work}/checkpoint") == 1
    work = fresh()
    by_file = sj.stream_hourly_situation(spark, f"{landed}/rain", f"{landed}/levels", ds, work, files_per_batch=1)
    assert batches_run(f"{work}/checkpoint") == 6
    assert same(got, by_file)


def test_dedup_takes_small_files_together(spark, landed):
    work = fresh()
    got = sj.stream_reading_dedup(spark, f"{landed}/rain", f"{work}/store", f"{work}/ckpt")
    assert batches_run(f"{work}/ckpt") == 1
    by_file = sj.stream_reading_dedup(spark, f"{landed}/rain", f"{work}/store1", f"{work}/ckpt1", files_per_batch=1)
    assert batches_run(f"{work}/ckpt1") == 6
    assert same(got, by_file)


def test_hourly_rainfall_takes_small_files_together(spark, ds, landed):
    work = fresh()
    got = sj.stream_hourly_rainfall(spark, f"{landed}/rain", ds.quality_flag, f"{work}/sink", f"{work}/ckpt")
    assert batches_run(f"{work}/ckpt") == 1
    by_file = sj.stream_hourly_rainfall(spark, f"{landed}/rain", ds.quality_flag, f"{work}/sink1", f"{work}/ckpt1", files_per_batch=1)
    assert batches_run(f"{work}/ckpt1") == 6
    assert same(got, by_file)


def test_refresh_keeps_rain_by_the_hour(spark, ds):
    root = fresh()
    sj.refresh_report(spark, ds, root, batches=1)
    assert spark.read.parquet(f"{root}/rainfall_15min").count() == rollup.hourly_rainfall(ds.rainfall, ds.quality_flag).count()
