"""Maintenance plans: curation, rebuilds, layouts and upserts of a network's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrolake import schemas as S
from hydrolake.operators import generate, ingest
from hydrolake.plans import report
from hydrolake.sources import storage
from hydrolake.sources.batches import publish, write_tables
from hydrolake.sources.tables import Dataset, typed_scan

UPSERT_BATCHES = 4


# Names under which the sets of tables are published; see ``hydrolake.sources.batches.published``.
CURATED_SET = "hydrolake_curated"
MASTER_SET = "hydrolake_master_data"
GENERATED_SET = "hydrolake_generated"


def _write_fact(ds: Dataset, name: str, folder: str) -> DataFrame:
    """Write every reading once, kept or not, to ``<folder>/<name>``; return those kept, as stored.

    Kept readings lie in the partition ``kept=true``; the others, with their reason, beside them.
    """
    spec = S.BY_NAME[name]
    labelled = ingest.labelled_readings(ds.table(name), ds.station, ds.quality_flag, spec)
    labelled.withColumn("kept", F.col("reason").isNull()).write.partitionBy("kept").parquet(f"{folder}/{name}")
    schema = T.StructType([*spec.schema.fields, T.StructField("kept", T.BooleanType())])
    return ds.station.sparkSession.read.schema(schema).parquet(f"{folder}/{name}").where("kept").select(*spec.columns)


def ingest_fact(spark: SparkSession, ds: Dataset, name: str, target: str) -> DataFrame:
    """Write the fact's readings, kept and quarantined; return the curated table as stored."""
    return _write_fact(ds, name, write_tables({}, target))


def _curated_dimensions(ds: Dataset) -> dict[str, ingest.Curated | DataFrame]:
    stations = ingest.curate_stations(ds.station, ds.basin, ds.province, ds.agency)
    rules = ingest.curate_rules(ds.station_rule, stations.rows)
    return {"agency": ds.agency, "basin": ds.basin, "province": ds.province, "quality_flag": ds.quality_flag,
            "station": stations, "station_rule": rules}


def _tables_to_write(curated: dict) -> dict[str, DataFrame]:
    out = {}
    for name, value in curated.items():
        if isinstance(value, ingest.Curated):
            out[name] = value.rows
            out[f"{name}_quarantine"] = value.quarantine
        else:
            out[name] = value
    return out


def ingest_master_data(spark: SparkSession, ds: Dataset, target: str) -> DataFrame:
    """Write curated lookups, stations and rules; report rows read, written and quarantined."""
    curated = _curated_dimensions(ds)
    folder = write_tables(_tables_to_write(curated), target)
    publish(spark, MASTER_SET, folder)
    read = _labelled_counts([(name, ds.table(name)) for name in curated], "rows_read")
    wrote = _labelled_counts([(name, typed_scan(spark, f"{folder}/{name}", S.BY_NAME[name])) for name in curated], "rows_written")
    return (read.join(wrote, "table_name")
            .select("table_name", "rows_read", "rows_written",
                    (F.col("rows_read") - F.col("rows_written")).alias("rows_quarantined")))


def _labelled_counts(tables: list[tuple[str, DataFrame]], column: str) -> DataFrame:
    out = None
    for name, df in tables:
        one = df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
        out = one if out is None else out.unionByName(one)
    return out


REBUILD_TARGETS = ("agency", "basin", "province", "quality_flag", "station", "station_rule",
                   "rainfall_15min", "water_level_hourly")


def rebuild_dataset(spark: SparkSession, ds: Dataset, target: str) -> DataFrame:
    """Curate every table from the raw ones, build the audit report over the curated
    tables, and publish the whole set as ``CURATED_SET`` once all nine are written."""
    folder = write_tables(_tables_to_write(_curated_dimensions(ds)), target)
    written = {name: typed_scan(spark, f"{folder}/{name}", S.BY_NAME[name]) for name in REBUILD_TARGETS[:6]}
    written |= {name: _write_fact(ds, name, folder) for name in REBUILD_TARGETS[6:]}
    audit = report.hourly_situation_audit(ds.with_tables(**written))
    write_tables({"hourly_situation_audit": audit}, target, folder)
    publish(spark, CURATED_SET, folder)
    counts = [*written.items(), ("hourly_situation_audit", spark.read.parquet(f"{folder}/hourly_situation_audit"))]
    return _labelled_counts(counts, "row_count")


def station_time_layout(spark: SparkSession, ds: Dataset, target: str) -> DataFrame:
    storage.station_time_layout(ds.rainfall, f"{target}/rainfall_15min")
    storage.station_time_layout(ds.water_level, f"{target}/water_level_hourly")
    return storage.read_layout(spark, f"{target}/rainfall_15min", S.RAINFALL)


def upsert(spark: SparkSession, fact: DataFrame, name: str, target: str, batches: int = UPSERT_BATCHES) -> DataFrame:
    cutoffs = storage.arrival_cutoffs(fact, batches)
    return storage.upsert_batches(spark, fact, S.BY_NAME[name], target, cutoffs)


def write_generated(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Write the given tables, publish them as ``GENERATED_SET`` and return them as stored."""
    folder = write_tables(tables, target)
    publish(spark, GENERATED_SET, folder)
    return {name: typed_scan(spark, f"{folder}/{name}", S.BY_NAME[name]) for name in tables}


def install_dataset(spark: SparkSession, target: str, stations: int = 120, start=generate.DEFAULT_START,
                    hours: int = generate.DEFAULT_HOURS, profile: str = "primary") -> DataFrame:
    """Generate all eight tables, replace any earlier copy at ``target``, publish the report
    (the certified one, or the audit one for the ``lab`` profile) and count the headline rows."""
    tables = dict(generate.lookup_tables(spark))
    st = generate.generate_stations(spark, stations)
    tables.update(station=st, station_rule=generate.generate_rules(st, start),
                  rainfall_15min=generate.generate_rainfall(st, start, hours),
                  water_level_hourly=generate.generate_water_levels(st, start, hours))
    stored = write_generated(spark, tables, target)
    ds = Dataset(stored["agency"], stored["basin"], stored["province"], stored["quality_flag"], stored["station"],
                 stored["station_rule"], stored["rainfall_15min"], stored["water_level_hourly"])
    rep = report.hourly_situation_audit(ds) if profile == "lab" else report.hourly_situation(ds)
    published = report.publish_report(spark, rep)
    rows = [("rainfall_15min", ds.rainfall), ("water_level_hourly", ds.water_level), ("report", published)]
    out = None
    for name, df in rows:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out
