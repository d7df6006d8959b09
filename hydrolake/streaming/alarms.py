"""Flood alarms kept from the live stream of water levels, as session windows.

Spark holds the alarms that are still open as state, and moves an alarm to the sink once the watermark says
that no reading in time can reach it any more.  Readings may be ``lateness`` late, and the watermark trails the
newest reading by as much, so files that arrive in about the order of their readings lose nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.functions import datum_mismatch
from hydrolake.operators.joins import rule_join
from hydrolake.operators.timeseries import epoch_micros
from hydrolake.sources.tables import Dataset, path_exists, read_if_present
from hydrolake.streaming.jobs import LATENESS_S, within_lateness

QUIET = "6 hours"
ALARM = "station_id long, first_at timestamp_ntz, last_at timestamp_ntz, peak_over_bank_m decimal(8,3)"
_OPEN = "station_id: long, window: struct<start: timestamp, end: timestamp>, first_at: timestamp_ntz, last_at: timestamp_ntz, peak: decimal(8,3)"


def over_bank_readings(levels: DataFrame, dims: Dataset) -> DataFrame:
    """``station_id, observed_at, over_m``: usable levels above the bank of a rule in force, on the station's datum."""
    usable = dims.quality_flag.where("usable_for_report").select("quality_code")
    stations = dims.station.select("station_id", F.col("vertical_datum").alias("station_datum"))
    rows = levels.join(usable, "quality_code").join(stations, "station_id").where(~datum_mismatch("vertical_datum", "station_datum"))
    over = (F.col("water_level_m_msl") - F.col("bank_level_m_msl")).cast("decimal(8,3)")
    return rule_join(rows, dims.station_rule, interval=True).where("water_level_m_msl > bank_level_m_msl").select(
        "station_id", "observed_at", over.alias("over_m"))


def stream_over_bank_sessions(spark: SparkSession, source: str, dims: Dataset, sink: str, checkpoint: str,
                              bound_s: int = LATENESS_S, files_per_batch: int | None = None) -> DataFrame:
    """Process what has arrived and return all alarms, ended and open, of this and earlier runs.

    A station's over-bank readings at most ``QUIET`` apart are one alarm.  Ended alarms lie in ``sink``; open ones
    are read from the state in ``checkpoint``, from which a stopped job resumes.  Unless ``files_per_batch`` is set, everything
    that waits is one batch, so the order of a backlog's files doesn't matter.
    """
    stream = spark.readStream.schema(S.WATER_LEVEL.schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    levels = within_lateness(stream.parquet(source).select(*S.WATER_LEVEL.columns), bound_s)
    # Spark's event time needs a zone; counting microseconds keeps the wall clock whatever the session's zone.
    timed = over_bank_readings(levels, dims).withColumn("event_time", F.timestamp_micros(epoch_micros("observed_at")))
    alarms = (timed.withWatermark("event_time", f"{bound_s} seconds")
              .groupBy("station_id", F.session_window("event_time", QUIET))
              .agg(F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at"),
                   F.max("over_m").alias("peak_over_bank_m"))
              .drop("session_window"))
    (alarms.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    ended = read_if_present(spark, sink, ALARM)
    if not path_exists(spark, f"{checkpoint}/state"):
        return ended
    state = spark.read.format("statestore").load(checkpoint).select(F.col("value").cast(f"struct<{_OPEN}>").alias("alarm"))
    return ended.union(state.select("alarm.station_id", "alarm.first_at", "alarm.last_at", "alarm.peak"))
