"""Structured Streaming jobs over fact tables read as file streams.

Each job reads landed Parquet files with ``readStream`` under the declared
schema, drops rows more than the lateness bound after observation, and hands
every micro-batch to ``foreachBatch``, which writes idempotently by batch id.
The stream's checkpoint folder records progress, so a stopped job resumes
from its last committed batch; a batch re-run after a failure rewrites the
same output.  Rows are judged late by their own arrival delay, not by a
watermark, so results do not depend on file order or batch sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.functions import seconds_between
from hydrolake.operators.rollup import HOURLY_SCHEMA, hourly_rainfall, summed_hours
from hydrolake.sources.storage import add_readings, arrival_batch, arrival_cutoffs, current_readings
from hydrolake.sources.tables import Dataset, read_if_present
from hydrolake.streaming.incremental import ReportMaintainer

LATENESS_S = 86400
# Landed files are often small, so a batch takes as many as make up this size; every batch costs some seconds of its own.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, source: str, spec: S.TableSpec, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one fact under its declared schema (``source`` may be a folder or a glob).

    A micro-batch takes ``BATCH_BYTES`` of files, or ``files_per_batch`` files where that is given.

    Only the declared columns are kept, so partition folders in the landing
    area (``day=.../``) do not add columns.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = spark.readStream.schema(spec.schema).option(*limit).parquet(source)
    return stream.select(*spec.columns)


def within_lateness(df: DataFrame, bound_s: int = LATENESS_S) -> DataFrame:
    """Rows with known station, time and arrival that arrived at most ``bound_s`` after observation."""
    return df.where(F.col("station_id").isNotNull() & F.col("observed_at").isNotNull()
                    & F.col("received_at").isNotNull()
                    & (seconds_between("observed_at", "received_at") <= bound_s))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- hourly rain ---


def stream_hourly_rainfall(spark: SparkSession, source: str, quality_flag: DataFrame, sink: str,
                           checkpoint: str, bound_s: int = LATENESS_S,
                           files_per_batch: int | None = None) -> DataFrame:
    """Maintain hourly usable rain from a rain stream; returns the result after the stream.

    Each micro-batch is rolled up to per-hour partial sums and counts and
    written to ``<sink>/partials/batch_id=<id>`` (overwritten if the batch
    re-runs).  The result adds the partials per station-hour; sums and counts
    are additive, so batch sizes and order do not matter.
    """
    policy = quality_flag.select("quality_code", "usable_for_report")

    def handle(batch: DataFrame, batch_id: int) -> None:
        (hourly_rainfall(batch, policy).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{sink}/partials"))

    _run(within_lateness(read_stream(spark, source, S.RAINFALL, files_per_batch), bound_s), handle, checkpoint)
    return summed_hours(read_if_present(spark, f"{sink}/partials", HOURLY_SCHEMA))


# --- deduplication ---


def stream_reading_dedup(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                         bound_s: int = LATENESS_S, files_per_batch: int | None = None) -> DataFrame:
    """Keep the first arrival per (station, slot) of a rain stream.

    Each micro-batch appends its own first arrivals, and the earliest of all
    (ties to the smallest id) counts on reading, so files may come in any order.
    Nothing is kept in memory between batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_readings(batch, S.RAINFALL, store_root, batch_id, earliest=True)

    _run(within_lateness(read_stream(spark, source, S.RAINFALL, files_per_batch), bound_s), handle, checkpoint)
    return current_readings(spark, S.RAINFALL, store_root, earliest=True)


# --- the audit report ---

_FACT_COLUMNS = ["_fact", "_id", "station_id", "observed_at", "rainfall_mm", "water_level_m_msl", "discharge_cms",
                 "vertical_datum", "quality_code", "received_at"]


def _as_union(df: DataFrame, name: str) -> DataFrame:
    cols = set(df.columns)
    id_col = "rainfall_id" if name == "rainfall_15min" else "water_level_id"
    pick = {
        "_fact": F.lit(name), "_id": F.col(id_col),
        "rainfall_mm": F.col("rainfall_mm") if "rainfall_mm" in cols else F.lit(None).cast(S.RAIN),
        "water_level_m_msl": F.col("water_level_m_msl") if "water_level_m_msl" in cols else F.lit(None).cast(S.LEVEL),
        "discharge_cms": F.col("discharge_cms") if "discharge_cms" in cols else F.lit(None).cast(S.DISCHARGE),
        "vertical_datum": F.col("vertical_datum") if "vertical_datum" in cols else F.lit(None).cast("string"),
    }
    return df.select(*[pick.get(c, F.col(c)).alias(c) for c in _FACT_COLUMNS])


def _split(union: DataFrame) -> tuple[DataFrame, DataFrame]:
    rain = union.where(F.col("_fact") == "rainfall_15min").select(
        F.col("_id").alias("rainfall_id"), "station_id", "observed_at", "rainfall_mm", "quality_code", "received_at")
    levels = union.where(F.col("_fact") == "water_level_hourly").select(
        F.col("_id").alias("water_level_id"), "station_id", "observed_at", "water_level_m_msl", "discharge_cms",
        "vertical_datum", "quality_code", "received_at")
    return levels, rain


def stream_hourly_situation(spark: SparkSession, rain_source: str, level_source: str, dims: Dataset,
                            root: str, bound_s: int = LATENESS_S, files_per_batch: int | None = None) -> DataFrame:
    """Maintain the audit report from both facts read as streams, with fixed dimensions.

    Both streams are unioned into one query so that one ``foreachBatch``
    applies each micro-batch to the report store; report rows whose rain
    arrives later are recomputed and replaced.
    """
    maintainer = ReportMaintainer(spark, f"{root}/state", dims)
    stream = (_as_union(within_lateness(read_stream(spark, rain_source, S.RAINFALL, files_per_batch), bound_s),
                        "rainfall_15min")
              .unionByName(_as_union(within_lateness(read_stream(spark, level_source, S.WATER_LEVEL,
                                                                 files_per_batch), bound_s), "water_level_hourly")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        levels, rain = _split(batch)
        maintainer.apply(levels, rain, batch_id)

    _run(stream, handle, f"{root}/checkpoint")
    return maintainer.current()


def refresh_report(spark: SparkSession, ds: Dataset, root: str, cutoffs: list[dt.datetime] | None = None,
                   batches: int = 4) -> DataFrame:
    """Keep a stored audit report current as fact rows arrive in arrival batches.

    Batches are cut by ``received_at`` (unknown arrivals come last); a rerun
    applies them again, to the same effect.  Returns the stored report.
    """
    if cutoffs is None:
        cutoffs = arrival_cutoffs(ds.rainfall.select("received_at").unionByName(ds.water_level.select("received_at")),
                                  batches)
    maintainer = ReportMaintainer(spark, root, ds)
    for i in range(len(cutoffs) + 1):
        maintainer.apply(arrival_batch(ds.water_level, cutoffs, i), arrival_batch(ds.rainfall, cutoffs, i), i)
    return maintainer.current()
