"""Column expressions for station time series.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Times are zone-less wall-clock ``timestamp_ntz`` values and
every expression here is independent of the session time zone: ``date_trunc``
and ``timestamp_diff`` are avoided because they pass through the session zone
and shift stamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrolake import schemas as S

# Capacity bands in percent of the bed-to-bank depth: above HIGH, NORMAL and LOW.
HIGH_ABOVE = 70
NORMAL_ABOVE = 30
LOW_ABOVE = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts: Column | str) -> Column:
    """The hour a stamp falls in: minutes, seconds and fractions zeroed, no zone shift."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact ``end - start`` in seconds as decimal(18,6), fractions kept."""
    interval = _col(end) - _col(start)
    return interval.cast("interval second").cast("decimal(18,6)")


def on_quarter_hour_grid(ts: Column | str) -> Column:
    """True when a stamp sits on 00, 15, 30 or 45 minutes with zero seconds and fraction."""
    t = _col(ts)
    return (F.minute(t) % 15 == 0) & (F.second(t) == 0) & (_subsecond(t) == 0)


def on_hour_grid(ts: Column | str) -> Column:
    """True when a stamp sits exactly on the hour."""
    t = _col(ts)
    return (F.minute(t) == 0) & (F.second(t) == 0) & (_subsecond(t) == 0)


def _subsecond(t: Column) -> Column:
    # Fraction of the second in microseconds; extract(SECOND) keeps the fraction.
    return (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long") % 1_000_000


def quality_mask(value: Column | str, usable: Column | str) -> Column:
    """The value where its quality is usable, else NULL; the row itself is kept."""
    return F.when(_col(usable), _col(value))


def _capacity_ratio(level: Column, bed: Column, bank: Column) -> Column:
    # Unrounded percent of bed-to-bank depth.  Decimal division keeps 12+ digits
    # after the point, far below the gap between any two distinct ratios of
    # millimetre values, so band tests and half-up rounding are exact.
    return F.when(bank != bed, (level - bed) * F.lit(100) / (bank - bed))


def channel_capacity(level: Column | str, bed: Column | str, bank: Column | str) -> Column:
    """``100 (level - bed) / (bank - bed)`` rounded half up to decimal(8,2).

    NULL when bank equals bed or any input is NULL; not clamped; a value beyond
    decimal(8,2) raises under ANSI mode.
    """
    return _capacity_ratio(_col(level), _col(bed), _col(bank)).cast(S.PERCENT)


def datum_mismatch(observed: Column | str, expected: Column | str) -> Column:
    """Both datums known and different; compared exactly (case and spaces count)."""
    o, e = _col(observed), _col(expected)
    return o.isNotNull() & e.isNotNull() & (o != e)


def classify_situation(
    usable: Column | str,
    observed_datum: Column | str,
    station_datum: Column | str,
    level: Column | str,
    bed: Column | str,
    bank: Column | str,
    strict: bool = False,
) -> Column:
    """River situation of one level reading; the first matching state wins.

    NO_DATA for an unusable level, DATUM_MISMATCH for a foreign datum, OVER_BANK
    above the bank, then HIGH, NORMAL and LOW by the unrounded capacity percent,
    and CRITICAL_LOW for anything else, a NULL percent included.  With
    ``strict=True`` a NULL level counts as NO_DATA even under a usable code.
    """
    lv, bd, bk = _col(level), _col(bed), _col(bank)
    ratio = _capacity_ratio(lv, bd, bk)
    no_data = ~_col(usable) | lv.isNull() if strict else ~_col(usable)
    return (
        F.when(no_data, F.lit("NO_DATA"))
        .when(datum_mismatch(observed_datum, station_datum), F.lit("DATUM_MISMATCH"))
        .when(lv > bk, F.lit("OVER_BANK"))
        .when(ratio > HIGH_ABOVE, F.lit("HIGH"))
        .when(ratio > NORMAL_ABOVE, F.lit("NORMAL"))
        .when(ratio > LOW_ABOVE, F.lit("LOW"))
        .otherwise(F.lit("CRITICAL_LOW"))
    )


def completeness_flag(
    reading_count: Column | str,
    usable_count: Column | str,
    usable: Column | str,
    observed_datum: Column | str,
    station_datum: Column | str,
    expected_readings: int = 4,
    level: Column | str | None = None,
) -> Column:
    """True when the hour holds exactly the expected readings, all usable, and the
    level is usable on the station's own datum; never NULL.  Passing ``level``
    (strict mode) also requires the level to be known."""
    cond = (
        (_col(reading_count) == expected_readings)
        & (_col(usable_count) == expected_readings)
        & _col(usable)
        & (_col(observed_datum) == _col(station_datum))
    )
    if level is not None:
        cond = cond & _col(level).isNotNull()
    return F.coalesce(cond, F.lit(False))
