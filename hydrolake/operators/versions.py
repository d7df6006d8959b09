"""Dealing readings by key, and choosing one version of a reading among repeats and re-sends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` dealt by key to exactly ``spark.sql.shuffle.partitions`` tasks.

    For aggregates over keys that nearly every row has for itself.  Left alone, they hold the keys of a whole file
    split, and after the shuffle Spark merges partitions by their compressed size, where ids and times take so few
    bytes that a task gets many millions of keys.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_version(df: DataFrame, keys: list[str], id_col: str, earliest: bool = False) -> DataFrame:
    """One row per key: the latest arrival (or the earliest with ``earliest=True``).

    Latest: largest ``received_at``, unknown arrivals ranking earliest, ties to
    the largest id.  Earliest: smallest ``received_at``, ties to the smallest
    id.  Rows with a NULL key are skipped.  Implemented as a max (or min) over
    a struct led by the ordering fields, so it runs as an aggregate with a
    map-side partial step: a key with many repeats is reduced inside each
    task before the shuffle.
    """
    cols = df.columns
    present = F.col("received_at").isNotNull()
    if earliest:
        order = [(~present).alias("_unknown"), F.col("received_at").alias("_r"), F.col(id_col).alias("_i")]
        pick = F.min
    else:
        order = [present.alias("_known"), F.col("received_at").alias("_r"), F.col(id_col).alias("_i")]
        pick = F.max
    # Keys, arrival and id are held once: the group and the order have them already.
    held = {**{k: F.col(k) for k in keys}, "received_at": F.col("_v._r"), id_col: F.col("_v._i")}
    payload = F.struct(*order, *[F.col(c) for c in cols if c not in held])
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (df.where(not_null).groupBy(*keys).agg(pick(payload).alias("_v"))
            .select(*[held.get(c, F.col(f"_v.{c}")).alias(c) for c in cols]))
