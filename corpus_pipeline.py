"""Cleans and mixes a corpus of documents in five stages.

``run(spark, root)`` applies ``STAGES`` to ``<root>/documents.parquet``.  Every stage takes ``(spark, docs, root)``,
works on all that the one before kept, and is written as Parquet before the next begins, so a stage is never
computed twice.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.llm.decontamination import contaminated
from hydrolake.session import stored
from hydrolake.llm.mixing import mix_sources
from hydrolake.llm.near_duplicates import linked_documents
from hydrolake.llm.quality import quality_verdicts
from hydrolake.llm.repeated_text import cut_repeats


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = quality_verdicts(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return _without(docs, verdicts.where("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, similarity 0.8)."""
    return _without(docs, linked_documents(docs).where("not kept"))


def cut_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of 50 words or more that repeat; one of which nothing is left goes."""
    cut = cut_repeats(docs, length=50, by_word=True).where("n_removed > 0").select("doc_id", "rest")
    joined = docs.alias("d").join(cut.alias("cut"), F.col("d.doc_id") == F.col("cut.doc_id"), "left")
    rest = F.col("cut.rest").cast("string")
    whole = F.col("cut.rest").isNull()
    text = F.when(whole, F.col("d.text")).otherwise(F.coalesce(F.try_validate_utf8(rest), F.make_valid_utf8(rest)))
    changed = {"text": text, "n_chars": F.when(whole, F.col("d.n_chars")).otherwise(F.length(text).cast("long")) if "n_chars" in docs.columns else None}
    columns = [changed.get(name, F.col(f"d.`{name}`")).alias(name) for name in docs.columns]
    return joined.where(whole | (text != "")).select(columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with the number of times it takes each.

    That is the column ``copies``, in place of any that the documents have under this name.
    """
    taken = mix_sources(docs).where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return docs.drop("copies").join(taken, "doc_id")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_passages),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
