"""Generated networks reproduce the published sizes, counts and sample rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hydrolake.operators import generate as G
from hydrolake.plans import report, summaries
from hydrolake.sources.tables import Dataset


def network(spark, stations=120, hours=G.DEFAULT_HOURS):
    lk = G.lookup_tables(spark)
    st = G.generate_stations(spark, stations)
    return Dataset(lk["agency"], lk["basin"], lk["province"], lk["quality_flag"], st, G.generate_rules(st),
                   G.generate_rainfall(st, hours=hours), G.generate_water_levels(st, hours=hours))


@pytest.fixture(scope="module")
def primary(spark):
    return network(spark)


def counts(df, col):
    return {r[0]: r[1] for r in df.groupBy(col).count().collect()}


def test_primary_sizes_and_quality_mix(primary):
    assert primary.rainfall.count() == 40_320 and primary.water_level.count() == 10_080
    assert counts(primary.rainfall, "quality_code") == {"V": 37_813, "P": 2_363, "S": 103, "M": 41}
    assert counts(primary.water_level, "quality_code") == {"V": 9_523, "P": 529, "S": 20, "M": 8}
    assert primary.water_level.where("vertical_datum = 'LOCAL'").count() == 3


def test_primary_periods(primary):
    (r,) = summaries.period_guard(primary).where("object_name = 'rainfall_15min'").collect()
    assert (r.min_time, r.max_time) == (dt.datetime(2026, 7, 21), dt.datetime(2026, 7, 24, 11, 45))
    (w,) = summaries.period_guard(primary).where("object_name = 'water_level_hourly'").collect()
    assert (w.min_time, w.max_time) == (dt.datetime(2026, 7, 21), dt.datetime(2026, 7, 24, 11))


def test_primary_report_profile(primary):
    rep = report.hourly_situation(primary)
    assert rep.count() == 10_080
    assert counts(rep, "is_complete") == {True: 9_907, False: 173}
    assert counts(rep, "water_situation") == {"NORMAL": 2_154, "HIGH": 7_298, "OVER_BANK": 598, "NO_DATA": 28,
                                             "DATUM_MISMATCH": 2}
    assert summaries.grain_guard(rep).count() == 0
    fanout = {r.method: r.row_count for r in summaries.join_fanout(primary, rep).collect()}
    assert fanout == {"report": 10_080, "aggregated_first": 10_080, "raw_join": 40_320}


def test_primary_sample_rows(primary):
    rep = report.hourly_situation(primary).where(F.col("station_code").isin("TW001", "TW002"))
    rows = {(r.station_code, r.report_hour): r for r in rep.collect()}
    r = rows[("TW001", dt.datetime(2026, 7, 21))]
    assert (r.rainfall_1h_mm, r.water_level_m_msl, r.water_situation, r.is_complete) == (
        Decimal("0.00"), None, "NO_DATA", False)
    r = rows[("TW002", dt.datetime(2026, 7, 21))]
    assert (r.rainfall_1h_mm, r.water_level_m_msl, r.discharge_cms, r.channel_capacity_percent,
            r.water_situation, r.is_complete) == (Decimal("1.50"), Decimal("6.700"), Decimal("22.70"),
                                                  Decimal("62.50"), "NORMAL", True)
    r = rows[("TW002", dt.datetime(2026, 7, 21, 3))]
    assert (r.water_level_m_msl, r.discharge_cms, r.channel_capacity_percent) == (
        Decimal("6.805"), Decimal("58.70"), Decimal("65.13"))


def test_lab_sizes(spark):
    lab = network(spark, hours=336)
    assert lab.rainfall.count() == 161_280 and lab.water_level.count() == 40_320
    assert report.hourly_situation_audit(lab).count() == 40_320


def test_station_codes_widen_beyond_999(spark):
    codes = {r.station_id: r.station_code for r in G.generate_stations(spark, 1001).collect()}
    assert codes[7] == "TW007" and codes[999] == "TW999" and codes[1000] == "TW1000" and codes[1001] == "TW1001"
    assert len(set(codes.values())) == 1001


def test_generated_station_formulas(spark):
    r = G.generate_stations(spark, 13).where("station_id = 13").collect()[0]
    assert (r.basin_code, r.province_code, r.agency_code) == ("01", "10", "HII")
    assert r.latitude == Decimal("6") + Decimal(83 * 13 % 1400) / 100
    assert r.longitude == Decimal("98") + Decimal(47 * 13 % 700) / 100


def test_grid_ranks_by_id_and_is_partition_independent(spark):
    # Station ids with gaps, spread over many partitions: ranks follow the id order.
    ids = spark.range(0, 400, 7).select((F.col("id") * 3 + 5).alias("station_id")).repartition(13)
    grid = G.station_time_grid(ids, dt.datetime(2025, 1, 1), 15, 4)
    rows = grid.collect()
    assert len(rows) == 58 * 4
    assert sorted(r.n for r in rows) == list(range(58 * 4))
    by_n = {r.n: r for r in rows}
    ordered = sorted({r.station_id for r in rows})
    assert [by_n[n].station_id for n in range(58)] == ordered
    assert by_n[58].slot_time == dt.datetime(2025, 1, 1, 0, 15)
    assert grid.select("station_id", "slot_time").distinct().count() == len(rows)


def test_rules_follow_station_ids(spark):
    st = G.generate_stations(spark, 25)
    rules = {r.station_id: r for r in G.generate_rules(st).collect()}
    assert rules[20].riverbed_level_m_msl == Decimal("4.000") and rules[21].riverbed_level_m_msl == Decimal("4.100")
    assert all(r.bank_level_m_msl - r.riverbed_level_m_msl == 4 and r.effective_to is None for r in rules.values())


def test_install_dataset_writes_publishes_and_reruns(spark):
    import tempfile

    from hydrolake.plans import maintenance
    target = tempfile.mkdtemp(prefix="hydrolake-install-")
    first = {r.object_name: r.row_count for r in maintenance.install_dataset(spark, target, 120).collect()}
    assert first == {"rainfall_15min": 40_320, "water_level_hourly": 10_080, "report": 10_080}
    published = spark.table(report.REPORT_VIEW)
    assert published.where("is_complete").count() == 9_907
    again = {r.object_name: r.row_count for r in maintenance.install_dataset(spark, target, 120).collect()}
    assert again == first
    lab = {r.object_name: r.row_count
           for r in maintenance.install_dataset(spark, tempfile.mkdtemp(), 120, hours=336, profile="lab").collect()}
    assert lab == {"rainfall_15min": 161_280, "water_level_hourly": 40_320, "report": 40_320}
