"""Data-quality checks restating the declared constraints of the network tables.

Parquet tables enforce no keys, references or checks, so each constraint is a
query that counts or lists the rows breaking it.  Checks aggregate before they
join: child keys are grouped first, so a key that holds a large share of the
rows becomes one row before any shuffle join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake import schemas as S
from hydrolake.operators.versions import dealt
from hydrolake.sources.tables import Dataset


# Copies of one row that a multiset difference puts out at a time.
COPIES_PER_BLOCK = 4096


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def repeated_keys(df: DataFrame, keys: list[str], skip_null: bool = False) -> DataFrame:
    """Key values held by more than one row, with the number of rows holding them."""
    if skip_null:
        df = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def fact_key_violations(fact: DataFrame, id_col: str, business_key_name: str) -> DataFrame:
    """Repeated primary ids and repeated non-NULL (station_id, observed_at) pairs of a fact."""
    ids = repeated_keys(dealt(fact, [id_col]), [id_col]).select(
        F.lit(id_col).alias("key_name"), id_col,
        F.lit(None).cast("long").alias("station_id"),
        F.lit(None).cast("timestamp_ntz").alias("observed_at"), "row_count")
    slot = ["station_id", "observed_at"]
    slots = repeated_keys(dealt(fact, slot), slot, skip_null=True).select(
        F.lit(business_key_name).alias("key_name"), F.lit(None).cast("long").alias(id_col),
        "station_id", "observed_at", "row_count")
    return ids.unionByName(slots)


def rainfall_key_violations(rain: DataFrame) -> DataFrame:
    return fact_key_violations(rain, "rainfall_id", "station_slot")


def water_level_key_violations(levels: DataFrame) -> DataFrame:
    return fact_key_violations(levels, "water_level_id", "station_hour")


def station_key_violations(station: DataFrame) -> DataFrame:
    by_id = repeated_keys(station, ["station_id"]).select(
        F.lit("station_id").alias("key_name"), F.col("station_id").cast("string").alias("key_value"), "row_count")
    by_code = repeated_keys(station, ["station_code"]).select(
        F.lit("station_code").alias("key_name"), F.col("station_code").alias("key_value"), "row_count")
    return by_id.unionByName(by_code)


def rule_key_violations(rules: DataFrame) -> DataFrame:
    return repeated_keys(rules, ["station_id", "effective_from"])


def orphan_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key exactly, as a one-row count.

    Child keys are grouped first, so the anti join sees each key once.
    """
    per_key = (child.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("k"))
               .agg(F.count(F.lit(1)).alias("n")))
    parents = parent.select(F.col(parent_key).alias("k")).distinct()
    return (per_key.join(parents, "k", "left_anti")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows")))


RELATIONSHIPS = (
    ("station.basin_code", "station", "basin_code", "basin", "basin_code"),
    ("station.province_code", "station", "province_code", "province", "province_code"),
    ("station.agency_code", "station", "agency_code", "agency", "agency_code"),
    ("station_rule.station_id", "station_rule", "station_id", "station", "station_id"),
    ("rainfall_15min.station_id", "rainfall_15min", "station_id", "station", "station_id"),
    ("rainfall_15min.quality_code", "rainfall_15min", "quality_code", "quality_flag", "quality_code"),
    ("water_level_hourly.station_id", "water_level_hourly", "station_id", "station", "station_id"),
    ("water_level_hourly.quality_code", "water_level_hourly", "quality_code", "quality_flag", "quality_code"),
)


def orphan_rows(ds: Dataset) -> DataFrame:
    """Orphan counts over the eight foreign-key relationships of the model."""
    return _union([
        orphan_count(ds.table(child), key, ds.table(parent), pkey).select(
            F.lit(name).alias("relationship"), "orphan_rows")
        for name, child, key, parent, pkey in RELATIONSHIPS
    ])


def _per_column_counts(df: DataFrame, table: str, columns: list[str], count_expr, extra=None) -> DataFrame:
    """One aggregate over ``df`` counting per column, unpivoted to one row per column."""
    aggs = [count_expr(c).alias(f"c{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        *(extra(c) if extra else []), F.col(f"c{i}").alias("n"))
               for i, c in enumerate(columns)]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_violations(ds: Dataset, profile: str = "strict") -> DataFrame:
    """NULL counts in every required column of the eight tables, zero included.

    ``profile='strict'`` requires every column but the measures and the rule
    end; ``'lenient'`` only ids, codes, names, coordinates and rule starts.
    """
    frames = []
    for spec in S.ALL_TABLES:
        cols = list(spec.strict_required if profile == "strict" else spec.lenient_required)
        frames.append(_per_column_counts(ds.table(spec.name), spec.name, cols,
                                         lambda c: F.count_if(F.col(c).isNull())))
    return _union(frames).withColumnRenamed("n", "null_rows")


def check_violations(ds: Dataset) -> DataFrame:
    """Rows breaking bed < bank, end > start and rain >= 0; a NULL checked value passes."""
    bed, bank = F.col("riverbed_level_m_msl"), F.col("bank_level_m_msl")
    rules = ds.station_rule.agg(
        F.count_if(bed.isNotNull() & bank.isNotNull() & (bed >= bank)).alias("bed_below_bank"),
        F.count_if(F.col("effective_to").isNotNull() & (F.col("effective_to") <= F.col("effective_from")))
        .alias("end_after_start"))
    rain = ds.rainfall.agg(F.count_if(F.col("rainfall_mm") < 0).alias("rain_not_negative"))
    return _union([
        rules.select(F.lit("bed_below_bank").alias("check_name"), F.col("bed_below_bank").alias("violating_rows")),
        rules.select(F.lit("end_after_start").alias("check_name"), F.col("end_after_start").alias("violating_rows")),
        rain.select(F.lit("rain_not_negative").alias("check_name"),
                    F.col("rain_not_negative").alias("violating_rows")),
    ])


def type_violations(ds: Dataset) -> DataFrame:
    """Values longer than their declared string length, in Unicode code points."""
    frames = []
    for spec in S.ALL_TABLES:
        cols = list(spec.max_lengths)
        frames.append(_per_column_counts(
            ds.table(spec.name), spec.name, cols,
            lambda c, spec=spec: F.count_if(F.char_length(c) > spec.max_lengths[c]),
            extra=lambda c, spec=spec: [F.lit(spec.max_lengths[c]).cast("int").alias("max_length")]))
    return _union(frames).withColumnRenamed("n", "violating_rows")


def regeneration_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiset difference of two versions of a table, both ways.

    A row held ``x`` times in ``a`` and ``y`` times in ``b`` appears ``|x - y|``
    times, labelled by the side holding more.  NULLs compare equal.

    Both tables are dealt by row and counted by one aggregate, which then never
    holds the rows of a whole file split; the copies are put out in blocks, so
    a row repeated very often never becomes one long array.
    """
    cols = a.columns
    both = a.select("*", F.lit(1).alias("_n")).unionByName(b.select(*cols, F.lit(-1).alias("_n")))
    surplus = (dealt(both, cols).groupBy(*cols).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0))
    side = F.when(F.col("_n") > 0, "only_in_a").otherwise("only_in_b")
    blocks = surplus.select(side.alias("side"), *cols, F.abs("_n").alias("_n"),
                            F.explode(F.expr(f"sequence(0L, (abs(_n) - 1) div {COPIES_PER_BLOCK})")).alias("_block"))
    copies = F.least(F.lit(COPIES_PER_BLOCK), F.col("_n") - F.col("_block") * COPIES_PER_BLOCK).cast("int")
    return blocks.select("side", *cols, F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")).drop("_copy")
