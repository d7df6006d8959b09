"""The report for a period and stations, and levels on their station's datum; hand-built rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.operators.datums import datum_corrected_levels
from hydrolake.plans import maintenance, report
from hydrolake.session import fresh_work_dir
from hydrolake.sources.tables import load_dataset
from tests.conftest import sf_dir
from tests.duckdb_check import normalized
from tests.fixtures import T0, level_row, station_row


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_periods_equal_the_filtered_report_and_add_up(spark):
    ds = load_dataset(spark, sf_dir("sf0.001"))
    layout = fresh_work_dir(spark, "period-test")
    maintenance.station_time_layout(spark, ds, layout)
    # The border lies within an hour: its rain must still be that of the whole hour.
    t1, t2, t3 = dt.datetime(2025, 10, 8, 5), dt.datetime(2025, 10, 9, 12, 20), dt.datetime(2025, 10, 10)
    some = ds.station.where("station_id % 2 = 0").select("station_id")
    asked = some.union(some).union(spark.createDataFrame([(-1,), (None,)], "station_id long"))
    part = lambda a, b, s=asked: report.situation_for_period(ds, layout, a, b, s)
    codes = ds.station.where("station_id % 2 = 0").select("station_code")
    full = report.hourly_situation(ds).where((F.col("report_hour") >= t1) & (F.col("report_hour") < t3))
    expected = rows(full.join(codes, "station_code", "left_semi").select(*S.REPORT_COLUMNS))
    assert expected and rows(part(t1, t3)) == expected
    assert rows(part(t1, t2).unionAll(part(t2, t3))) == expected
    assert part(t1, t1).isEmpty() and part(t1, t3, asked.limit(0)).isEmpty()
    plan = part(t1, t3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(obs_date") == 2


def test_levels_on_the_station_datum(spark):
    stations = spark.createDataFrame([station_row(1, datum="MSL"), station_row(2, datum=None)], S.STATION.schema)
    offsets = [(1, "MSL", Decimal("0.500")), (1, "LOCAL", Decimal("2.250")), (1, "LOCAL", Decimal("2.250")), (1, "OLD", None), (2, "LOCAL", Decimal("1"))]
    cases = [  # station, datum, level, corrected, correction
        (1, "MSL", "5.000", "5.000", "none_needed"),
        (1, "LOCAL", "5.000", "6.750", "converted"),
        (1, "LOCAL", None, None, "converted"),
        (1, "local", "5.000", None, "not_convertible"),
        (1, "OLD", "5.000", None, "not_convertible"),
        (1, None, "5.000", None, "not_convertible"),
        (2, "LOCAL", "5.000", None, "not_convertible"),
        (9, "MSL", "5.000", None, "not_convertible"),
    ]
    levels = [level_row(i, s, T0 + dt.timedelta(hours=i), level, datum=datum) for i, (s, datum, level, _, _) in enumerate(cases)]
    got = datum_corrected_levels(
        spark.createDataFrame(levels, S.WATER_LEVEL.schema), stations, spark.createDataFrame(offsets, S.DATUM_OFFSET.schema)
    ).orderBy("water_level_id").collect()
    assert [(r.corrected_level_m, r.correction) for r in got] == [(c and Decimal(c), how) for _, _, _, c, how in cases]
