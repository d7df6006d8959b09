"""Tables that grow by batches, and sets of tables that are replaced together.

A batch is appended as its own partitions of a plain Parquet table, by date and batch number; nothing written
earlier is read or changed.  Readers choose what counts among the batches, such as the latest version of a key.
A batch written again, after a stop for example, replaces its own partitions and so changes nothing.

A rebuilt set of tables goes to a new folder.  A view then names that folder, and replacing one view is a single
step, so readers see the old set or the new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolake.sources.tables import read_if_present

DATE_COL = "obs_date"
BATCH_COL = "batch"


def write_batch(rows: DataFrame, path: str, batch: int, time_col: str = "observed_at") -> None:
    """Add ``rows`` to the table at ``path`` as batch ``batch``."""
    out = rows.withColumns({DATE_COL: F.to_date(time_col), BATCH_COL: F.lit(batch).cast("long")})
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DATE_COL, BATCH_COL).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, dates: list | None = None) -> DataFrame:
    """All rows of all batches with their ``batch`` number; with ``dates``, only those days' folders are read."""
    full = T.StructType([*schema.fields, T.StructField(DATE_COL, T.DateType()), T.StructField(BATCH_COL, T.LongType())])
    rows = read_if_present(spark, path, full)
    if dates is not None:
        rows = rows.where(F.col(DATE_COL).isin(dates))
    return rows.select(*schema.fieldNames(), BATCH_COL)


def write_tables(tables: dict[str, DataFrame], target: str, folder: str | None = None) -> str:
    """Write each table below a new folder in ``target`` (or the given one of an earlier call) and return the folder."""
    folder = folder or f"{target.rstrip('/')}/{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}")
    return folder


def publish(spark: SparkSession, name: str, folder: str) -> None:
    """Make ``folder`` what readers of the set ``name`` see from now on."""
    literal = folder.replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT '{literal}' AS folder")


def published(spark: SparkSession, name: str, table: str) -> DataFrame:
    """A table of the set as last published."""
    return spark.read.parquet(f"{spark.table(name).first().folder}/{table}")
