"""Small hand-built networks for tests; every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from hydrolake import schemas as S
from hydrolake.sources.tables import Dataset

T0 = dt.datetime(2025, 10, 6, 10, 0)


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def lookups(spark: SparkSession) -> dict:
    return {
        "agency": spark.createDataFrame([("AG1", "Agency one")], S.AGENCY.schema),
        "basin": spark.createDataFrame([("B1", "Basin one")], S.BASIN.schema),
        "province": spark.createDataFrame([("P1", "Province one")], S.PROVINCE.schema),
        "quality_flag": spark.createDataFrame(
            [("V", "verified", True), ("P", "provisional", True), ("S", "suspect", False), ("M", "missing", False)],
            S.QUALITY_FLAG.schema),
    }


def station_row(sid: int, basin="B1", province="P1", agency="AG1", datum="MSL"):
    return (sid, f"ST{sid:03d}", f"Station {sid}", basin, province, agency, D("14.000000"), D("100.000000"), datum)


def rule_row(sid: int, bed="4.000", bank="8.000", start=dt.datetime(2025, 1, 1), end=None, version="r1"):
    return (sid, start, end, D(bed), D(bank), version)


def four_rain(sid: int, hour: dt.datetime, values=(0, 0, 0, 0), codes=("V", "V", "V", "V"), first_id=1):
    rows = []
    for i, (v, q) in enumerate(zip(values, codes)):
        t = hour + dt.timedelta(minutes=15 * i)
        rows.append((first_id + i, sid, t, D(v), q, t + dt.timedelta(minutes=3)))
    return rows


def level_row(lid: int, sid: int, t: dt.datetime, level, quality="V", datum="MSL", discharge="10.00"):
    return (lid, sid, t, D(level), D(discharge), datum, quality, t + dt.timedelta(minutes=5))


def dataset(spark: SparkSession, stations, rules, rain, levels) -> Dataset:
    lk = lookups(spark)
    return Dataset(
        lk["agency"], lk["basin"], lk["province"], lk["quality_flag"],
        spark.createDataFrame(stations, S.STATION.schema),
        spark.createDataFrame(rules, S.STATION_RULE.schema),
        spark.createDataFrame(rain, S.RAINFALL.schema),
        spark.createDataFrame(levels, S.WATER_LEVEL.schema),
    )
