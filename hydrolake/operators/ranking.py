"""Dense 1..N ranks over a whole table without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the table is sorted (range-partitioned), checkpointed so partition
contents are fixed, and each row's rank is its position inside its partition
plus the number of rows in the partitions before it.  Only one row per
partition (a bounded, tiny table) is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_global_rank(df: DataFrame, order_col: str, rank_col: str = "rank") -> DataFrame:
    """``df`` plus ``rank_col`` = 1..N in ascending ``order_col`` (ties broken by sort position)."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(order_col).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    located = ordered.select("*", F.shiftright(mid, 33).alias("_part"), mid.bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"))
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (located.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(rank_col)))
