"""Storage jobs: checked appends, laid-out fact tables and batch upserts.

Targets are folders on shared storage passed in by the caller.  Checked appends
happen only after every check has passed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolake import schemas as S
from hydrolake.operators.versions import latest_version
from hydrolake.sources.batches import DATE_COL, read_batches, write_batch
from hydrolake.sources.tables import read_if_present

BULK_RULES = ("not_null", "unknown_station", "unknown_quality", "negative_rain", "duplicate_id", "duplicate_key")
_VIOLATION_SCHEMA = T.StructType([T.StructField("rule", T.StringType()), T.StructField("violating_rows", T.LongType())])


def read_or_empty(spark: SparkSession, path: str, spec: S.TableSpec) -> DataFrame:
    return read_if_present(spark, path, spec.schema)


def bulk_load_violations(batch: DataFrame, stored: DataFrame, station: DataFrame, quality_flag: DataFrame) -> DataFrame:
    """Per broken rule, the batch rows breaking it; rules that hold are absent.

    Key uniqueness is checked over batch and stored rows together by counting
    each key once per side; only per-key counts are shuffled.
    """
    required = ["station_id", "observed_at", "quality_code", "received_at"]
    ids = station.select("station_id").distinct().withColumn("_s", F.lit(True))
    codes = quality_flag.select("quality_code").distinct().withColumn("_q", F.lit(True))
    flagged = batch.join(ids, "station_id", "left").join(codes, "quality_code", "left")
    row_rules = flagged.agg(
        F.count_if(~reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])).alias("not_null"),
        F.count_if(F.col("station_id").isNotNull() & F.col("_s").isNull()).alias("unknown_station"),
        F.count_if(F.col("quality_code").isNotNull() & F.col("_q").isNull()).alias("unknown_quality"),
        F.count_if(F.col("rainfall_mm") < 0).alias("negative_rain"))

    def repeated(keys: list[str], name: str) -> DataFrame:
        both = (batch.select(*keys, F.lit(1).alias("_b"))
                .unionByName(stored.select(*keys, F.lit(0).alias("_b"))))
        for k in keys:
            both = both.where(F.col(k).isNotNull())
        per_key = both.groupBy(*keys).agg(F.sum("_b").alias("nb"), F.count(F.lit(1)).alias("n"))
        return per_key.where(F.col("n") > 1).agg(F.coalesce(F.sum("nb"), F.lit(0)).cast("long").alias(name))

    per_row = row_rules.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violating_rows")) for r in BULK_RULES[:4]
    ])).alias("v")).select("v.*")
    keys = [repeated(["rainfall_id"], "n").select(F.lit("duplicate_id").alias("rule"), F.col("n").alias("violating_rows")),
            repeated(["station_id", "observed_at"], "n").select(F.lit("duplicate_key").alias("rule"),
                                                                F.col("n").alias("violating_rows"))]
    rows = per_row.unionByName(keys[0]).unionByName(keys[1])
    return rows.where(F.col("violating_rows") > 0)


def bulk_load(spark: SparkSession, batch: DataFrame, target: str, station: DataFrame,
              quality_flag: DataFrame) -> DataFrame:
    """Append ``batch`` to the rain table at ``target`` only if every rule holds.

    Returns the broken rules (empty when the batch was appended).  The checks
    are evaluated before anything is written, and the (at most six) result
    rows are kept, so the answer does not change once the batch lands.
    """
    stored = read_or_empty(spark, target, S.RAINFALL)
    found = [tuple(r) for r in bulk_load_violations(batch, stored, station, quality_flag).collect()]
    if not found:
        batch.select(*S.RAINFALL.columns).write.mode("append").parquet(target)
    return spark.createDataFrame(found, _VIOLATION_SCHEMA)


def station_time_layout(fact: DataFrame, target: str, tasks: int | None = None) -> None:
    """Write a fact partitioned by observation date, sorted by station and time inside files.

    Rows are range-partitioned on date, station, time and id, so each task writes a
    contiguous range and even one busy station's day is spread over several
    tasks; Parquet min/max statistics on ``station_id`` then let station filters
    skip files and row groups, and date filters skip whole folders.
    """
    laid = fact.withColumn(DATE_COL, F.to_date("observed_at"))
    # Without an explicit task count the shuffle partition setting applies and
    # adaptive execution sizes the ranges from the data.
    order = [DATE_COL, "station_id", "observed_at", fact.columns[0]]
    ranged = laid.repartitionByRange(tasks, *order) if tasks else laid.repartitionByRange(*order)
    (ranged
     .sortWithinPartitions(DATE_COL, "station_id", "observed_at")
     .write.mode("errorifexists").partitionBy(DATE_COL).parquet(target))


def read_layout(spark: SparkSession, path: str, spec: S.TableSpec, stations: list[int] | None = None,
                start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Rows of a laid-out fact for a station set and time range ``[start, end)``.

    The date range prunes partition folders; the time and station filters are
    pushed to the Parquet scan.  With no filters every row is returned, rows
    with a NULL time included.
    """
    schema = T.StructType(list(spec.schema.fields) + [T.StructField(DATE_COL, T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    if start is not None:
        df = df.where((F.col(DATE_COL) >= F.lit(start.date())) & (F.col("observed_at") >= F.lit(start).cast("timestamp_ntz")))
    if end is not None:
        last_day = (end - dt.timedelta(microseconds=1)).date()
        df = df.where((F.col(DATE_COL) <= F.lit(last_day)) & (F.col("observed_at") < F.lit(end).cast("timestamp_ntz")))
    if stations is not None:
        df = df.where(F.col("station_id").isin(list(stations)))
    return df.select(*spec.columns, DATE_COL)


def arrival_cutoffs(fact: DataFrame, batches: int) -> list[dt.datetime]:
    """``batches - 1`` evenly spaced arrival cutoffs over the fact's arrival range."""
    lo, hi = fact.agg(F.min("received_at"), F.max("received_at")).first()
    if lo is None or batches <= 1:
        return []
    step = (hi - lo) / batches
    return [lo + step * k for k in range(1, batches)]


def arrival_batch(fact: DataFrame, cutoffs: list[dt.datetime], index: int) -> DataFrame:
    """Rows of batch ``index``: arrivals in [cutoff[index-1], cutoff[index]); the last batch
    also takes every row with an unknown arrival."""
    r = F.col("received_at")
    cond = F.lit(True)
    if index > 0:
        cond = cond & (r >= F.lit(cutoffs[index - 1]).cast("timestamp_ntz"))
    if index < len(cutoffs):
        cond = cond & (r < F.lit(cutoffs[index]).cast("timestamp_ntz"))
    else:
        cond = cond | r.isNull()
    return fact.where(cond)


def distinct_dates(df: DataFrame) -> list:
    """The calendar days present in ``df`` (at most one per day of the data, collected once)."""
    return [r[0] for r in df.select(DATE_COL).where(F.col(DATE_COL).isNotNull()).distinct().collect()]


def add_readings(batch: DataFrame, spec: S.TableSpec, target: str, number: int, earliest: bool = False) -> None:
    """Append a batch of readings, reduced to its own winner per (station, time); see ``current_readings``."""
    write_batch(latest_version(batch.select(*spec.columns), ["station_id", "observed_at"], spec.primary_key[0], earliest), target, number)


def current_readings(spark: SparkSession, spec: S.TableSpec, target: str, earliest: bool = False) -> DataFrame:
    """One row per (station, time) of all batches: the latest arrival, or the first with ``earliest``.

    The choice is a maximum, so neither the order nor the number of the batches matters, and an older arrival never
    replaces a newer one.
    """
    rows = read_batches(spark, target, spec.schema).select(*spec.columns)
    return latest_version(rows, ["station_id", "observed_at"], spec.primary_key[0], earliest)


def upsert_batches(spark: SparkSession, fact: DataFrame, spec: S.TableSpec, target: str,
                   cutoffs: list[dt.datetime]) -> DataFrame:
    """Merge ``fact`` into the table at ``target`` batch by batch, by arrival cutoffs; returns the table as it then reads.

    What a batch writes grows with the batch, not with the table.  A rerun after a stop writes the same batches again.
    """
    for i in range(len(cutoffs) + 1):
        add_readings(arrival_batch(fact, cutoffs, i), spec, target, i)
    return current_readings(spark, spec, target)
