"""The corpus operators over the tables of a data folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolake.llm.collocations import collocations
from hydrolake.llm.decontamination import contaminated
from hydrolake.llm.dialogues import rotated_dialogues
from hydrolake.llm.language import fit, identify_languages
from hydrolake.llm.main_text import main_text
from hydrolake.llm.mixing import mix_sources
from hydrolake.llm.near_duplicates import linked_documents
from hydrolake.llm.piece_tokens import round_trips
from hydrolake.llm.quality import quality_verdicts
from hydrolake.llm.repeated_text import cut_repeats
from hydrolake.llm.token_counts import section_tokens
from hydrolake.llm.url_rules import url_verdicts


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose three-word shingles have a similarity of at least 0.85."""
    return linked_documents(_table(spark, root, "documents"), width=3, percent=85)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, from a model that never sees a third of the documents."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each line of each document."""
    return section_tokens(_table(spark, root, "documents"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to allow or block by their URL."""
    return url_verdicts(_table(spark, root, "pages"), _table(spark, root, "labels"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    return main_text(_table(spark, root, "pages"))


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation as training dialogues, one for each participant."""
    return rotated_dialogues(_table(spark, root, "conversations"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures, score and verdict of each document."""
    return quality_verdicts(_table(spark, root, "documents"), _table(spark, root, "labels"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when 400-byte strings that occur elsewhere are removed, and a digest of the rest."""
    cut = cut_repeats(_table(spark, root, "documents"), length=400)
    rest = F.when(F.col("rest").isNull(), F.col("digest")).otherwise(F.sha2("rest", 256))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", rest.alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a weighted mix of all sources takes."""
    return mix_sources(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other values."""
    return contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Each document as SentencePiece ids and back, as digests."""
    return round_trips(_table(spark, root, "documents"))


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, root, "documents"))
