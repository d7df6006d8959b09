"""Reading the eight network tables under their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrolake import schemas as S


def typed_scan(spark: SparkSession, path: str, spec: S.TableSpec) -> DataFrame:
    """Read one Parquet table under its declared schema (no inference).

    Columns are cast to the declared types so that a file written with a
    narrower integer or decimal still yields the declared schema.
    """
    df = spark.read.schema(spec.schema).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing exists; any other failure is raised."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Dataset:
    """The eight tables of one network, as lazily scanned DataFrames."""

    agency: DataFrame
    basin: DataFrame
    province: DataFrame
    quality_flag: DataFrame
    station: DataFrame
    station_rule: DataFrame
    rainfall: DataFrame
    water_level: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, _ATTR[name])

    def with_tables(self, **tables: DataFrame) -> "Dataset":
        return replace(self, **{_ATTR.get(k, k): v for k, v in tables.items()})

_ATTR = {
    "agency": "agency",
    "basin": "basin",
    "province": "province",
    "quality_flag": "quality_flag",
    "station": "station",
    "station_rule": "station_rule",
    "rainfall_15min": "rainfall",
    "water_level_hourly": "water_level",
}


def load_dataset(spark: SparkSession, root: str) -> Dataset:
    """Scan ``<root>/<table>.parquet`` for all eight tables.

    Lookups and dimensions are left unhinted: a table scanned straight from
    its files is planned at its file size, so the optimizer broadcasts it
    exactly when that size is under ``spark.sql.autoBroadcastJoinThreshold``
    and joins it by shuffle otherwise, with no extra job to measure it.
    """
    frames = {_ATTR[spec.name]: typed_scan(spark, table_path(root, spec.name), spec) for spec in S.ALL_TABLES}
    return Dataset(**frames)
