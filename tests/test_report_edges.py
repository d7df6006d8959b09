"""Edge cases of the station-hour report: bands, rounding, NULL paths, joins and completeness."""

import datetime as dt
from decimal import Decimal

import pytest

from hydrolake.plans import report
from tests.fixtures import T0, dataset, four_rain, level_row, rule_row, station_row


def one_level(spark, level, *, quality="V", datum="MSL", bed="4.000", bank="8.000", rain=None, when=T0):
    rain_rows = four_rain(1, T0) if rain is None else rain
    ds = dataset(spark, [station_row(1)], [rule_row(1, bed, bank)], rain_rows,
                 [level_row(100, 1, when, level, quality, datum)])
    rows = report.hourly_situation(ds).collect()
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize("level,state", [
    ("4.400", "CRITICAL_LOW"), ("4.401", "LOW"),
    ("5.200", "LOW"), ("5.201", "NORMAL"),
    ("6.800", "NORMAL"), ("6.801", "HIGH"),
    ("8.000", "HIGH"), ("8.001", "OVER_BANK"),
])
def test_band_boundaries(spark, level, state):
    assert one_level(spark, level).water_situation == state


def test_negative_depth_is_not_clamped(spark):
    r = one_level(spark, "3.000")
    assert r.channel_capacity_percent == Decimal("-25.00") and r.water_situation == "CRITICAL_LOW"


def test_bands_use_the_unrounded_ratio(spark):
    r = one_level(spark, "17.501", bed="0.000", bank="25.000")
    assert r.channel_capacity_percent == Decimal("70.00") and r.water_situation == "HIGH"


def test_half_hundredths_round_up(spark):
    # 100 * (6.501 - 4) / 4 = 62.525 exactly, which rounds half up to 62.53
    assert one_level(spark, "6.501").channel_capacity_percent == Decimal("62.53")


def test_null_level_with_usable_quality_is_critical_low_and_complete(spark):
    r = one_level(spark, None)
    assert r.channel_capacity_percent is None and r.water_situation == "CRITICAL_LOW" and r.is_complete


def test_zero_depth_gives_null_percent(spark):
    assert one_level(spark, "4.000", bed="4.000", bank="4.000").water_situation == "CRITICAL_LOW"
    r = one_level(spark, "4.001", bed="4.000", bank="4.000")
    assert r.channel_capacity_percent is None and r.water_situation == "OVER_BANK"


def test_unusable_level_is_no_data_and_keeps_measures(spark):
    r = one_level(spark, "6.000", quality="S", datum="LOCAL")
    assert r.water_situation == "NO_DATA" and r.channel_capacity_percent == Decimal("50.00") and not r.is_complete


def test_foreign_datum(spark):
    r = one_level(spark, "9.000", datum="LOCAL")
    assert r.water_situation == "DATUM_MISMATCH" and r.channel_capacity_percent == Decimal("125.00")
    assert not r.is_complete


def test_null_datum_is_not_a_mismatch_but_incomplete(spark):
    r = one_level(spark, "6.000", datum=None)
    assert r.water_situation == "NORMAL" and not r.is_complete


def test_datum_compares_exactly(spark):
    assert one_level(spark, "6.000", datum="msl").water_situation == "DATUM_MISMATCH"


def test_mixed_rain_quality(spark):
    rain = four_rain(1, T0, values=(1, 2, 4, None), codes=("V", "P", "S", "M"))
    ds = dataset(spark, [station_row(1)], [rule_row(1)], rain, [level_row(100, 1, T0, "6.000")])
    r = report.hourly_situation_audit(ds).collect()[0]
    assert r.rainfall_1h_mm == Decimal("3.00") and (r.reading_count, r.usable_count) == (4, 2) and not r.is_complete


def test_unusable_rain_sums_to_null_and_zero_rain_is_complete(spark):
    assert one_level(spark, "6.000", rain=four_rain(1, T0, codes=("S",) * 4)).rainfall_1h_mm is None
    r = one_level(spark, "6.000", rain=four_rain(1, T0))
    assert r.rainfall_1h_mm == Decimal("0.00") and r.is_complete


@pytest.mark.parametrize("n", [3, 5])
def test_completeness_needs_exactly_four(spark, n):
    rain = [(i + 1, 1, T0 + dt.timedelta(minutes=10 * i), Decimal("1.00"), "V", T0) for i in range(n)]
    r = one_level(spark, "6.000", rain=rain)
    assert r.rainfall_1h_mm == Decimal(n) and not r.is_complete


def test_level_without_rain_or_off_the_hour(spark):
    assert one_level(spark, "6.000", rain=[]).rainfall_1h_mm is None
    r = one_level(spark, "6.000", when=T0 + dt.timedelta(minutes=30))
    assert r.rainfall_1h_mm is None and not r.is_complete


def test_rows_that_vanish(spark):
    # rain without a level, a level before any rule, a station with a NULL basin
    ds = dataset(spark, [station_row(1), station_row(2, basin=None)], [rule_row(1, start=T0), rule_row(2)],
                 four_rain(1, T0 + dt.timedelta(hours=5)),
                 [level_row(100, 1, T0 - dt.timedelta(hours=1), "6.000"), level_row(101, 2, T0, "6.000")])
    assert report.hourly_situation(ds).count() == 0


def test_null_quality_rain_is_not_counted(spark):
    rain = four_rain(1, T0)
    rain[0] = rain[0][:4] + (None,) + rain[0][5:]
    ds = dataset(spark, [station_row(1)], [rule_row(1)], rain, [level_row(100, 1, T0, "6.000")])
    r = report.hourly_situation_audit(ds).collect()[0]
    assert r.reading_count == 3 and not r.is_complete


def test_rule_versions(spark):
    rules = [rule_row(1, end=T0, version="old"), rule_row(1, start=T0, version="new")]
    ds = dataset(spark, [station_row(1)], rules, four_rain(1, T0), [level_row(100, 1, T0, "6.000")])
    audit = report.hourly_situation_audit(ds).collect()
    assert [r.rule_version for r in audit] == ["new"]
    assert report.hourly_situation(ds).count() == 2


def test_overlapping_rules_repeat_rows_in_both_reports(spark):
    rules = [rule_row(1, version="a"), rule_row(1, start=dt.datetime(2025, 6, 1), version="b")]
    ds = dataset(spark, [station_row(1)], rules, four_rain(1, T0), [level_row(100, 1, T0, "6.000")])
    assert report.hourly_situation_audit(ds).count() == 2 and report.hourly_situation(ds).count() == 2


def test_capacity_beyond_decimal_8_2_is_an_error(spark):
    with pytest.raises(Exception):
        one_level(spark, "9999.000", bed="0.000", bank="0.001")


def test_strict_mode_reports_a_null_level_as_no_data(spark):
    ds = dataset(spark, [station_row(1)], [rule_row(1)], four_rain(1, T0), [level_row(100, 1, T0, None)])
    r = report.hourly_situation(ds, strict=True).collect()[0]
    assert r.water_situation == "NO_DATA" and not r.is_complete
    assert report.hourly_situation(ds).collect()[0].water_situation == "CRITICAL_LOW"
