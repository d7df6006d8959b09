"""Incremental maintenance of the audit report as fact rows arrive.

Delivered levels, the hourly rain of each batch and recomputed report rows are
appended in batches to plain date-partitioned tables.  After each batch, only
the station-hours it touches are recomputed, from everything delivered so far,
and of each station-hour the rows of its latest batch count.  Rain is kept as
hourly sums and counts, which add up over batches, so no reading is stored or
read again.  A batch written twice replaces its own part, so applying it again,
after a stop for example, gives the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolake import schemas as S
from hydrolake.operators.rollup import HOURLY_SCHEMA, hourly_rainfall, summed_hours
from hydrolake.plans import report
from hydrolake.sources.storage import distinct_dates
from hydrolake.sources.batches import BATCH_COL, DATE_COL, read_batches, write_batch
from hydrolake.sources.tables import Dataset

KEY_COLS = ["station_id", "report_hour"]


def _keyed_audit_schema() -> T.StructType:
    types = {
        "report_hour": T.TimestampNTZType(), "rainfall_1h_mm": S.RAIN_HOURLY_AUDIT, "reading_count": T.LongType(),
        "usable_count": T.LongType(), "water_level_m_msl": S.LEVEL, "discharge_cms": S.DISCHARGE,
        "channel_capacity_percent": S.PERCENT, "is_complete": T.BooleanType(),
    }
    fields = [T.StructField(c, types.get(c, T.StringType())) for c in S.AUDIT_COLUMNS]
    return T.StructType(fields + [T.StructField("station_id", T.LongType())])


class ReportMaintainer:
    """Keeps the report below ``root`` equal to the audit report over all delivered fact rows."""

    def __init__(self, spark: SparkSession, root: str, dims: Dataset):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dims = dims

    def deliver(self, rows: DataFrame, spec: S.TableSpec, batch: int) -> None:
        """Append a batch of fact rows to those delivered; rain as its hourly sums and counts."""
        known = rows.select(*spec.columns).where("station_id is not null and observed_at is not null")
        if spec is S.RAINFALL:
            write_batch(hourly_rainfall(known, self.dims.quality_flag), self._path(spec), batch, time_col="report_hour")
        else:
            write_batch(known, self._path(spec), batch)

    def _path(self, spec: S.TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def apply(self, levels: DataFrame, rain: DataFrame, batch: int) -> None:
        """Deliver one batch of levels and rain and report the station-hours it touches anew."""
        self.deliver(levels, S.WATER_LEVEL, batch)
        self.deliver(rain, S.RAINFALL, batch)
        stored = lambda spec, schema, dates=None: read_batches(self.spark, self._path(spec), schema, dates)
        new = F.col(BATCH_COL) == batch
        touched = (stored(S.WATER_LEVEL, S.WATER_LEVEL.schema).where(new).select("station_id", "observed_at")
                   .union(stored(S.RAINFALL, HOURLY_SCHEMA).where(new).select("station_id", "report_hour")))
        dates = distinct_dates(touched.select(F.to_date("observed_at").alias(DATE_COL)))
        lv = stored(S.WATER_LEVEL, S.WATER_LEVEL.schema, dates).join(touched.distinct(), ["station_id", "observed_at"], "left_semi")
        hours = summed_hours(stored(S.RAINFALL, HOURLY_SCHEMA, dates), S.RAIN_HOURLY_AUDIT)
        fresh = report.hourly_situation_audit_keyed(self.dims.with_tables(water_level=lv), hours)
        write_batch(fresh, f"{self.root}/report", batch, time_col="report_hour")

    def current(self) -> DataFrame:
        """The report: of each station-hour the rows that its latest batch wrote."""
        rows = read_batches(self.spark, f"{self.root}/report", _keyed_audit_schema())
        newest = rows.groupBy(*KEY_COLS).agg(F.max(BATCH_COL).alias(BATCH_COL))
        return rows.join(newest, [*KEY_COLS, BATCH_COL], "left_semi").select(*S.AUDIT_COLUMNS)
