"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash, and a source may be passed through up to ``PASSES``
times.  A copy's virtual finish time is the number of words its source has given up to and with it,
divided by the source's target.  All copies are sorted by finish time across sources and the mix is cut
at the total budget.  All sources then reach their targets together.

Running totals over a source, and over the whole mix, are taken in two steps: totals of fixed bins first,
then sums within each bin.  No source, however large, is one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.llm.wordlists import word_list

PASSES = 3
BINS = 4096


def source_targets(sizes: DataFrame, share: float = 1.0) -> DataFrame:
    """Targets for ``sizes (source, source_size)``, one row per source.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and divide ``share`` of all words.  A
    target stops at ``PASSES`` times its source's size; what is over goes to the others by weight.  The level
    at which the rest is shared is the largest of those found by capping the first 0, 1, 2, ... sources in
    order of capacity by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("capacity") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("capacity").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
        .withColumn("capacity", PASSES * F.col("source_size"))
        .withColumn("level", (F.sum("source_size").over(whole) * share - before) / after)
        .withColumn("level", F.max("level").over(whole))
        .select("source", "source_size", F.least(F.col("capacity"), F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def mix_sources(docs: DataFrame, share: float = 1.0, seed: int = 7) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken``.

    ``size`` counts words (0 for a null text) and ``taken`` the words the mix takes, copies counted.  The
    result depends on ids, sources and texts only.  Repeated rows are documents of their own.
    """
    sized = docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("name"),
        F.col("source").isNull().alias("unnamed"),
        F.size(word_list("text")).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("place"),
    ).withColumn("bin", F.pmod("place", F.lit(BINS)))
    key = ["name", "unnamed", "bin"]
    bins = sized.groupBy(*key).agg(F.sum("size").alias("bin_size"))
    sources = bins.groupBy("name", "unnamed").agg(F.sum("bin_size").alias("source_size"))
    targets = source_targets(
        sources.select(F.when(~F.col("unnamed"), F.col("name")).alias("source"), "source_size"), share
    ).select(F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"), "source_size", "target")
    earlier = Window.partitionBy("name", "unnamed").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.withColumn("start", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0))).join(targets, ["name", "unnamed"])
    within = Window.partitionBy(*key).orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        sized.withColumn("within", F.sum("size").over(within))
        .join(starts.drop("bin_size"), key)
        .withColumn("end", F.col("start") + F.col("within"))
    )
    last = _last_finish(queued, share)
    finish = lambda n: (F.col("end") + n * F.col("source_size")) / F.nullif("target", F.lit(0.0))
    copies = sum(F.when(finish(n) <= last, 1).otherwise(0) for n in range(PASSES))
    return queued.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))


def _last_finish(queued: DataFrame, share: float) -> Column:
    """The finish time at which all copies, sorted by it, use up the budget.

    Slots are even up to twice the target and widen with the finish time beyond, so a source far larger than
    its target spreads over many.
    """
    copies = (
        queued.where("size > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))))
        .withColumn("finish", (F.col("end") + F.col("copy") * F.col("source_size")) / F.col("target"))
        .withColumn("slot", F.floor(F.when(F.col("finish") < 2, F.col("finish")).otherwise(1 + F.log2("finish")) * BINS))
    )
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)  # BINS rows for each doubling of the finish time
    slots = copies.groupBy("slot").agg(F.sum("size").alias("slot_size"))
    slots = slots.withColumn("before", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
    total = queued.agg((F.sum("size") * share).alias("budget"))
    within = Window.partitionBy("slot").orderBy("finish", "place", "copy").rowsBetween(Window.unboundedPreceding, 0)
    return (
        copies.withColumn("within", F.sum("size").over(within))
        .join(F.broadcast(slots.select("slot", "before")), "slot")
        .where(F.col("before") + F.col("within") <= total.scalar())
        .agg(F.coalesce(F.max("finish"), F.lit(0.0)))
        .scalar()
    )
