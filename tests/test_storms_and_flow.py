"""Storms, map grids, revisions, shifts, travel times and alarms against plain searches; hand-built rows are made up for the test."""

import datetime as dt
import itertools
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.operators import flow, storms
from hydrolake.operators.geo import located
from hydrolake.plans import report, summaries
from hydrolake.session import fresh_work_dir
from hydrolake.sources.tables import load_dataset
from hydrolake.streaming.alarms import stream_over_bank_sessions
from tests.conftest import sf_dir
from tests.duckdb_check import normalized
from tests.fixtures import T0, dataset, four_rain, level_row, rule_row, station_row

HOUR = dt.timedelta(hours=1)


def at(sid, lat, lon, basin="B1"):
    row = list(station_row(sid, basin=basin))
    row[6:8] = Decimal(str(lat)), Decimal(str(lon))
    return tuple(row)


def km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def plain_storms(heavy, places):
    """Storms by comparing every two heavy hours."""
    nodes = [h for h in heavy if h[0] in places]
    parent = list(range(len(nodes)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, a), (j, b) in itertools.combinations(enumerate(nodes), 2):
        if abs(a[1] - b[1]) <= HOUR and km(places[a[0]], places[b[0]]) <= 25:
            parent[root(i)] = root(j)
    groups = {}
    for i, n in enumerate(nodes):
        groups.setdefault(root(i), []).append(n)
    return normalized(
        (min(n[1] for n in g), min((n[1], n[0]) for n in g)[1], max(n[1] for n in g), len({n[0] for n in g}), len(g), sum(n[2] for n in g), max(n[2] for n in g))
        for g in groups.values())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_storms_equal_a_search_of_all_pairs(spark, tables):
    ds = load_dataset(spark, sf_dir(tables))
    hours = storms.gauge_hours(ds.rainfall, ds.station, ds.quality_flag)
    # Gauges moved close together, so that storms span several of them.
    near = ds.station.withColumns({c: (F.col(c) / 25).cast("decimal(9,6)") for c in ("latitude", "longitude")})
    places = {r.station_id: (r.lat, r.lon) for r in located(near).collect()}
    heavy = [tuple(r) for r in hours.where("rain_mm >= 5").select("station_id", "report_hour", "rain_mm").collect()]
    expected = plain_storms(heavy, places)
    assert max(r[3] for r in expected) > 1
    assert normalized(tuple(r) for r in storms.storm_events(hours, near, heavy_mm=5).collect()) == expected


def test_a_storm_stays_whole_across_the_date_line_tiles_and_hours(spark):
    # A row of gauges 20 km apart over the date line, each heavy one hour after the last; one far off, one unplaced.
    stations = [at(i, 60, (179.5 + 0.36 * i + 180) % 360 - 180) for i in range(6)] + [at(7, -60, 10), at(8, 0, 0)]
    hours = [(i, T0 + HOUR * i, Decimal(10 + i), 4) for i in range(6)] + [(7, T0, Decimal(11), 4), (8, T0, Decimal(99), 4), (0, T0 + HOUR * 9, Decimal("9.99"), 4)]
    frame = spark.createDataFrame(hours, "station_id long, report_hour timestamp_ntz, rain_mm decimal(38,2), quarters int")
    got = storms.storm_events(frame, spark.createDataFrame(stations, S.STATION.schema)).orderBy("first_station_id").collect()
    assert [tuple(r) for r in got] == [
        (T0, 0, T0 + HOUR * 5, 6, 6, Decimal("75.00"), Decimal("15.00")), (T0, 7, T0, 1, 1, Decimal("11.00"), Decimal("11.00"))]
    assert storms.storm_events(frame.limit(0), spark.createDataFrame(stations, S.STATION.schema)).isEmpty()


@pytest.mark.parametrize("lat, lon", [(14.1, 100.3), (89.9, 20.0), (-90.0, 0.5), (10.0, 180.0), (-45.0, -179.99)])
def test_map_cells_are_all_centres_in_reach(spark, lat, lon):
    got = {(float(r.cell_latitude), float(r.cell_longitude)) for r in storms.cells_in_reach(spark.createDataFrame([at(1, lat, lon)], S.STATION.schema)).collect()}
    centres = itertools.product(np.arange(-90 + 0.125, 90, 0.25), np.arange(-180 + 0.125, 180, 0.25))
    assert got == {(a, b) for a, b in centres if abs(a - lat) < 0.5 and km((a, b), (lat, lon)) <= 50}


def test_grid_rain_lies_between_its_gauges(spark):
    ds = load_dataset(spark, sf_dir("sf0.001"))
    hours = storms.gauge_hours(ds.rainfall, ds.station, ds.quality_flag)
    grid = storms.rainfall_grid(hours, ds.station)
    bounds = (hours.where("quarters = 4").join(storms.cells_in_reach(ds.station), "station_id")
              .groupBy("cell_latitude", "cell_longitude", "report_hour").agg(F.min("rain_mm").cast("double").alias("low"), F.max("rain_mm").cast("double").alias("high")))
    joined = grid.join(bounds, ["cell_latitude", "cell_longitude", "report_hour"])
    assert joined.count() == grid.count() > 0 and joined.where("rain_mm < low or rain_mm > high").isEmpty()


def test_gaps_of_six_hours_are_filled_and_of_seven_are_not(spark):
    known = [0, 7, 15]  # six hours between the first two, seven between the last two
    levels = [level_row(i, 1, T0 + HOUR * h, "5", discharge=str(10 * (h + 1))) for i, h in enumerate(known)]
    ds = dataset(spark, [station_row(1), station_row(2)], [rule_row(1)], [], levels)
    got = flow.continuous_flow_series(ds.water_level, ds.station, ds.station_rule, ds.quality_flag, T0, 17).orderBy("station_id", "hour_start").collect()
    assert [r.discharge_cms for r in got[:8]] == pytest.approx([10.0 * (h + 1) for h in range(8)])
    assert [r.origin for r in got[:17]] == ["measured"] + ["interpolated"] * 6 + ["measured"] + ["missing"] * 7 + ["measured", "missing"]
    assert [r.origin for r in got[17:]] == ["missing"] * 17


def test_revisions_of_late_corrected_and_unpublished_hours(spark):
    late = lambda row, hours: (*row[:-1], row[2] + HOUR * hours)
    rain = four_rain(1, T0, (1, 1, 1, 1)) + [late(r, 3) for r in four_rain(1, T0 + HOUR, (2, 2, 2, 2), first_id=10)] + four_rain(1, T0 + 3 * HOUR, first_id=20)
    levels = [level_row(1, 1, T0, "5"), late(level_row(2, 1, T0, "7.5"), 5), level_row(3, 1, T0 + HOUR, "5"),
              late(level_row(4, 1, T0 + 2 * HOUR, "5"), 2), level_row(5, 1, T0 + 3 * HOUR, "5")]
    got = report.situation_revisions(dataset(spark, [station_row(1)], [rule_row(1)], rain, levels)).orderBy("report_hour").collect()
    assert [(r.report_hour, r.first_rainfall_1h_mm, r.final_rainfall_1h_mm, r.first_water_level_m_msl, r.final_water_level_m_msl, r.first_is_complete, r.final_is_complete) for r in got] == [
        (T0, 4, 4, 5, Decimal("7.5"), True, True),  # corrected
        (T0 + HOUR, None, 8, 5, 5, False, True),  # its rain came late
        (T0 + 2 * HOUR, None, None, None, 5, None, False),  # not in the first edition
    ]


def cheapest_split(values, least, price):
    n = len(values)
    inner = range(least, n - least + 1)
    splits = [s for k in range(n // least) for s in itertools.combinations(inner, k) if all(b - a >= least for a, b in zip((0, *s), (*s, n)))]
    cost = lambda s: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip((0, *s), (*s, n))) + price * len(s)
    return list(min(splits, key=lambda s: (round(cost(s), 9), len(s), s))) if splits else []


def test_change_points_equal_a_search_of_all_splits():
    rng = np.random.default_rng(5)
    for n in (0, 5, 6, 9, 14, 17):
        for trial in range(25):
            steps = np.repeat(rng.normal(0, 2, n // 3 + 1), 3)[:n]
            values = steps + rng.normal(0, 0.5 * (trial % 3), n)
            assert flow.change_points(values, 3, 1.0) == cheapest_split(values, 3, 1.0)
    assert flow.change_points(np.zeros(60), 3, 0.5) == []


def test_planted_shift_of_a_rating_is_found_and_a_steady_one_is_not(spark):
    rows = []
    for i in range(200):
        depth = 1 + (i * 37 % 50) / 20
        noise = 1 + 0.01 * (i * 7 % 5 - 2)
        for sid, factor in ((1, 2.0 if i >= 120 else 1.0), (2, 1.0)):
            rows.append(level_row(2 * i + sid, sid, T0 + HOUR * i, round(4 + depth, 3), discharge=round(30 * depth**1.5 * factor * noise, 2)))
    ds = dataset(spark, [station_row(1), station_row(2)], [rule_row(1), rule_row(2)], [], rows)
    got = flow.level_change_points(ds.water_level, ds.station_rule, ds.quality_flag).collect()
    assert [(r.station_id, r.changed_at) for r in got] == [(1, T0 + HOUR * 120)] and got[0].flow_ratio == pytest.approx(2, rel=0.02)


def test_planted_delay_between_stations_is_found(spark):
    rng = np.random.default_rng(3)
    wave = np.cumsum(rng.normal(0, 0.1, 260)).round(3) + 20
    rows = [level_row(1000 * s + i, s, T0 + HOUR * i, f"{wave[i + 10 - lag]:.3f}") for s, lag in ((1, 0), (2, 5)) for i in range(240)]
    flat = [level_row(9000 + i, 3, T0 + HOUR * i, "5.000") for i in range(240)]
    ds = dataset(spark, [at(1, 10, 100), at(2, 10.2, 100), at(3, 10.1, 100), at(4, 10.1, 100, basin=None)], [], [], rows + flat)
    got = flow.flood_wave_travel_time(ds.water_level, ds.station, ds.quality_flag).orderBy("station_id").collect()
    assert [(r.station_id, r.neighbour_id, r.delay_hours, r.matches) for r in got] == [(1, 2, -5, 234), (2, 1, 5, 234)]
    assert all(r.correlation == pytest.approx(1) for r in got)


def test_nearest_neighbours_equal_a_search_of_all_pairs(spark):
    rng = np.random.default_rng(8)
    spots = [(rng.normal(15, 3), rng.normal(100, 3)) for _ in range(120)] + [(0.5, 0.5)] * 9 + [(-80, 170), (80, -170)]
    stations = [at(i, round(a, 4), round(b, 4), basin=f"B{i % 2}") for i, (a, b) in enumerate(spots)]
    got = flow.nearest_neighbours(located(spark.createDataFrame(stations, S.STATION.schema), "basin_code")).select("station_id", "neighbour_id").collect()
    expected = set()
    for s in stations:
        others = [(km(map(float, s[6:8]), map(float, o[6:8])), o[0]) for o in stations if o[0] != s[0] and o[3] == s[3]]
        expected |= {(s[0], o) for _, o in sorted(others)[:3]}
    assert {tuple(r) for r in got} == expected


def test_cube_subtotals_equal_separate_groups(spark):
    rep = report.hourly_situation(load_dataset(spark, sf_dir("sf0.001")))
    cube = summaries.situation_cube(rep).cache()
    total = rep.agg(F.count("*"), F.count_distinct("station_code")).first()
    assert [tuple(r) for r in cube.where("coalesce(basin_name, province_name) is null and report_date is null").select("station_hours", "stations").collect()] == [tuple(total)]
    basins = rep.groupBy("basin_name").agg(F.count("*").alias("n"), F.count_distinct("station_code").alias("s"))
    mine = cube.where("basin_name is not null and province_name is null and report_date is null").select("basin_name", "station_hours", "stations")
    assert normalized(map(tuple, mine.collect())) == normalized(map(tuple, basins.collect()))
    assert summaries.situation_cube(rep.limit(0)).isEmpty()


def test_alarms_survive_restarts_and_forget_ended_ones(spark):
    """Files arrive over several runs; the alarms equal those of one run over everything, and few stay in the state."""
    over = [0, 3, 9, 16, 40, 41, 90, 200, 206, 213]  # hours; 9 to 16 is a gap of seven
    levels = [level_row(i, 1, T0 + HOUR * h, "9.5" if h == 3 else "8.5") for i, h in enumerate(over)]
    ds = dataset(spark, [station_row(1)], [rule_row(1)], [], levels)
    work = fresh_work_dir(spark, "alarm-test")
    result = None
    for part in (levels[:2], levels[2:5], levels[5:8], levels[8:]):
        spark.createDataFrame(part, S.WATER_LEVEL.schema).coalesce(1).write.mode("append").parquet(f"{work}/landed")
        result = stream_over_bank_sessions(spark, f"{work}/landed", ds, f"{work}/sink", f"{work}/progress", files_per_batch=1)
    hours = [((r.first_at - T0) / HOUR, (r.last_at - T0) / HOUR, r.peak_over_bank_m) for r in result.orderBy("first_at").collect()]
    assert hours == [(0, 9, Decimal("1.5")), (16, 16, Decimal("0.5")), (40, 41, Decimal("0.5")), (90, 90, Decimal("0.5")), (200, 206, Decimal("0.5")), (213, 213, Decimal("0.5"))]
    assert spark.read.format("statestore").load(f"{work}/progress").count() == 2
