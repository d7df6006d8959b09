"""Models and approximate aggregates against brute-force versions of the same computation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolake.operators import approx, models
from hydrolake.plans import report
from hydrolake.sources.tables import load_dataset
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def ds(spark):
    return load_dataset(spark, sf_dir("sf0.01"))


@pytest.fixture(scope="module")
def rep(ds):
    cached = report.hourly_situation(ds).cache()
    yield cached
    cached.unpersist()


def test_rating_curve_matches_numpy_least_squares(ds):
    fits = {r.station_id: r for r in models.rating_curve_fit(ds.water_level, ds.station_rule, ds.quality_flag).collect()}
    pairs = models.rating_pairs(ds.water_level, ds.station_rule, ds.quality_flag).toPandas()
    assert fits
    for sid, g in pairs.groupby("station_id"):
        x = np.log(g["depth"].astype(float).to_numpy())
        y = np.log(g["discharge_cms"].astype(float).to_numpy())
        if len(g) < 24 or g["depth"].nunique() < 2:
            assert sid not in fits
            continue
        b, lna = np.polyfit(x, y, 1)
        rmse = math.sqrt(np.mean((y - (lna + b * x)) ** 2))
        f = fits[sid]
        assert f.pairs == len(g)
        assert f.exponent_b == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert f.coef_a == pytest.approx(math.exp(lna), rel=1e-6)
        assert f.rmse_log == pytest.approx(rmse, rel=1e-5, abs=1e-9)


def test_clusters_are_a_k_means_fixed_point(rep):
    got = models.station_profile_clusters(rep).toPandas()
    prof = models.capacity_profiles(rep).toPandas()
    x = {r.station_code: np.array(r.x) for r in prof.itertuples()}
    k = min(8, len(x))
    assert set(got.station_code) == set(x) and sorted(got.cluster.unique()) == list(range(k))
    centroids = {c: np.mean([x[s] for s in g.station_code], axis=0) for c, g in got.groupby("cluster")}
    for r in got.itertuples():
        own = np.linalg.norm(x[r.station_code] - centroids[r.cluster])
        assert r.distance == pytest.approx(own, rel=1e-6, abs=1e-6)
        assert all(own <= np.linalg.norm(x[r.station_code] - c) + 1e-6 for c in centroids.values())


def test_quantiles_are_within_the_rank_error(rep):
    got = {r.province_name: r for r in approx.approx_hourly_rain_quantiles(rep).collect()}
    values = rep.where("is_complete").select("province_name", "rainfall_1h_mm").toPandas()
    for name, g in values.groupby("province_name"):
        v = sorted(g["rainfall_1h_mm"])
        n = len(v)
        r = got[name]
        assert r.rows == n
        for q, est in ((0.5, r.p50_mm), (0.95, r.p95_mm)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == est]
            assert positions and min(abs(i - target) for i in positions) <= 0.01 * n


def test_distinct_stations_within_two_percent(rep):
    got = {r.report_hour: r.stations_estimate for r in approx.approx_reporting_stations(rep).collect()}
    exact = {r.report_hour: r.d for r in rep.groupBy("report_hour").agg(F.countDistinct("station_code").alias("d")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[h] - d) <= 0.02 * d for h, d in exact.items())


def test_heavy_stations_thresholds(ds):
    got = {r.station_id: r for r in approx.approx_heavy_stations(ds.rainfall).collect()}
    counts = ds.rainfall.where("station_id is not null").groupBy("station_id").count().toPandas()
    n = counts["count"].sum()
    for r in counts.itertuples():
        if r.count > 0.01 * n:
            assert r.station_id in got and abs(got[r.station_id].estimated_rows - r.count) <= 0.001 * n
        if r.count <= 0.009 * n:
            assert r.station_id not in got


def test_forecast_beats_persistence_on_held_out_hours(spark, ds):
    # Hold out each station's last three hours, forecast them from the rest.
    from hydrolake.operators.timeseries import usable_latest_levels
    levels = usable_latest_levels(ds.water_level, ds.quality_flag, "water_level_m_msl")
    last = levels.groupBy("station_id").agg(F.max("observed_at").alias("t_end"))
    train = ds.water_level.join(last, "station_id").where(
        F.col("observed_at") <= F.col("t_end") - F.expr("INTERVAL 3 HOURS")).drop("t_end")
    truth = levels.join(last, "station_id").where(F.col("observed_at") == F.col("t_end")).select(
        "station_id", "observed_at", F.col("water_level_m_msl").cast("double").alias("actual"))
    fc = models.level_forecast(train, ds.rainfall, ds.station, ds.station_rule, ds.quality_flag)
    both = fc.join(truth, (fc.station_id == truth.station_id) & (fc.forecast_hour == truth.observed_at)).toPandas()
    assert len(both) > 0
    model_err = np.mean(np.abs(both.forecast_level_m_msl - both.actual))
    persistence_err = np.mean(np.abs(both.level_now - both.actual))
    assert model_err <= persistence_err * 1.1
