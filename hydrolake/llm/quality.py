"""Quality rules: base measures of each text, and a hashed n-gram log-likelihood ratio.

Words and pairs of words are hashed into at most ``MOST_BUCKETS`` buckets.  Two multinomials over the buckets, one of trusted
texts and one of the whole corpus, give each bucket a log-likelihood ratio; a document's score is the mean over
its n-grams.  Text unlike anything trusted (markup debris, shouted or symbol-laden text) scores far below zero.
Every document is held against the same fixed threshold.

Toxic text is well written, so its mean says nothing.  It is told by single words: those that texts labelled toxic
hold far more often than trusted ones, by the log-likelihood ratio of their document counts.  One such word rejects
a text.  A word needs about six toxic texts to stand out, so few labels find few words.

Everything runs as built-in expressions.  The number of buckets is bounded, so their ratios can be broadcast, and each
text is added up where it is read: only one row per text is shuffled.  The trusted
and the toxic texts are samples of at most ``TRUSTED_DOCUMENTS`` labelled ones each, chosen by a hash of their ids,
so their ids can be broadcast; the corpus counts cover all documents.  Without any trusted text all scores are 0,
no word is toxic, and the base rules decide alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.session import settled
from hydrolake.llm.wordlists import SPACES, word_list

MOST_BUCKETS = 1 << 18
LEAST_BUCKETS = 4096
BYTES_PER_BUCKET = 64  # in a small corpus, where more buckets would be empty
PRIOR = 0.5  # n-grams that every bucket starts with
TRUSTED_DOCUMENTS = 20_000
LEAST_SCORE = -0.35
LEAST_TOXIC_EVIDENCE = 25.0
LEAST_TOXIC_SHARE = 0.02  # of the toxic texts; of the many rarer words some stand out by chance
LEAST_TOXIC_RATIO = 30  # of the word's share of toxic texts to its share of trusted ones
PUNCTUATION = ".,;:!?\"'()[]{}*_#$%&|<>-"
POSITIONS = 24  # bits for a window's place in its text


def quality_verdicts(docs: DataFrame, labels: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Per document its measures, ``base_failed``, the mean ratio ``score`` and ``kept``.

    ``labels (doc_id, quality, toxic)`` names the trusted texts: quality 1 and not toxic.  A null text
    has no words and fails.  Texts may hold up to 2**24 words.
    """
    trusted = _sample(labels.where("quality = 1 and coalesce(toxic, 0) = 0"))
    toxic = F.broadcast(_toxic_words(docs, trusted, _sample(labels.where("toxic = 1"))))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(MOST_BUCKETS, max(LEAST_BUCKETS, n_bytes // BYTES_PER_BUCKET))
    ratios = _bucket_ratios(docs, trusted, buckets)
    ratio = lambda name: F.broadcast(ratios.select(F.col("bucket").alias(f"{name}_bucket"), F.col("ratio").alias(f"{name}_ratio")))
    described = _with_repeats(docs.select("doc_id", "text").withColumn("words", word_list("text"))).select(
        F.monotonically_increasing_id().alias("row"),  # repeated ids stay apart
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        _repeated_lines(F.col("text")).alias("n_dup_lines"),
        "n_repeat_words",
        "words",
    )
    per_text = ["row", "doc_id", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = (
        _ngrams(described, buckets, *per_text)
        .withColumn("plain", _plain("word"))
        .join(toxic, "plain", "left")
        .join(ratio("word"), "word_bucket", "left")
        .join(ratio("pair"), "pair_bucket", "left")
        .groupBy(*per_text)
        .agg(
            F.count("word").alias("n_words"),
            F.coalesce(F.sum(F.length("word")), F.lit(0)).cast("long").alias("word_chars"),
            F.count("evidence").alias("n_toxic"),
            (F.sum(F.coalesce("word_ratio", F.lit(0.0)) + F.coalesce("pair_ratio", F.lit(0.0))) / F.nullif(F.count("word_ratio") + F.count("pair_ratio"), F.lit(0))).alias("score"),
        )
        .withColumn("score", F.coalesce("score", F.lit(0.0)))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~failed & (F.col("score") >= least_score) & (F.col("n_toxic") == 0)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "score", kept.alias("kept")
    )


def _sample(labels: DataFrame) -> DataFrame:
    ids = labels.where("doc_id is not null").select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)


def _plain(word: str) -> Column:
    """The word in lower case, without punctuation around it."""
    return F.btrim(F.lower(word), F.lit(PUNCTUATION))


def _toxic_words(docs: DataFrame, trusted: DataFrame, toxic: DataFrame) -> DataFrame:
    """``(plain, evidence)``: words that mark a toxic text, with the log-likelihood ratio of their document counts."""
    roles = trusted.withColumn("toxic", F.lit(0)).union(toxic.withColumn("toxic", F.lit(1)))
    marked = docs.select("doc_id", "text").join(F.broadcast(roles), "doc_id")
    counts = (
        marked.select("toxic", "doc_id", F.explode(word_list("text")).alias("word"))
        .select("toxic", "doc_id", _plain("word").alias("plain"))
        .where("plain <> ''")
        .distinct()
        .groupBy("plain")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    sizes = marked.select("toxic", "doc_id").distinct().agg(F.sum("toxic").alias("all_bad"), F.count("*").alias("all"))
    expected = (F.col("bad") + F.col("good")) * F.col("all_bad") / F.col("all")
    part = lambda n, mean: F.when(n > 0, n * F.log(n / mean)).otherwise(0.0)
    evidence = 2 * (part(F.col("bad"), expected) + part(F.col("good"), F.col("bad") + F.col("good") - expected))
    return (
        counts.crossJoin(F.broadcast(sizes))
        .where(F.col("all_bad") < F.col("all"))
        .where(F.col("bad") * (F.col("all") - F.col("all_bad")) >= LEAST_TOXIC_RATIO * (F.col("good") + 1) * F.col("all_bad"))
        .where(F.col("bad") >= LEAST_TOXIC_SHARE * F.col("all_bad"))
        .select("plain", evidence.alias("evidence"))
        .where(F.col("evidence") >= LEAST_TOXIC_EVIDENCE)
    )


def _ngrams(docs: DataFrame, buckets: int, *columns: str) -> DataFrame:
    """One row for each word of ``words``, with its bucket and that of the pair it begins; one without a word for a text that has none."""
    after = F.get("words", F.col("place") + 1)
    bucket = lambda *words: F.pmod(F.xxhash64(*words), F.lit(buckets)).cast("int")
    return docs.select(*columns, "words", F.posexplode_outer("words").alias("place", "word")).select(
        *columns, "word", F.when(F.col("word").isNotNull(), bucket("word")).alias("word_bucket"),
        F.when(after.isNotNull(), bucket("word", after)).alias("pair_bucket"))


def _bucket_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, ratio)``: the log-likelihood ratio of each bucket that the corpus uses."""
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted.withColumn("trusted", F.lit(1))), "doc_id", "left")
    counts = settled(
        _ngrams(marked.select(F.coalesce("trusted", F.lit(0)).alias("trusted"), word_list("text").alias("words")), buckets, "trusted")
        .select("trusted", F.explode(F.array("word_bucket", "pair_bucket")).alias("bucket"))
        .where("bucket is not null")
        .groupBy("bucket")
        .agg(F.sum("trusted").alias("target"), F.count("*").alias("corpus"))
    )
    target, corpus = counts.agg(F.sum("target"), F.sum("corpus")).first()
    share = lambda c, total: (F.col(c) + PRIOR) / (total + PRIOR * buckets)
    ratio = F.log(share("target", target) / share("corpus", corpus)) if target else F.lit(0.0)
    return counts.select("bucket", ratio.alias("ratio"))


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words within a three-word window that occurs twice or more in the text.

    Each window's hash keeps its place in the low bits; sorting brings equal windows together.  Texts whose
    windows are all different need no sorting.
    """
    low = (1 << POSITIONS) - 1
    windows = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)),
    )
    place = lambda x: x.bitwiseAND(F.lit(low)).cast("int")
    same = lambda x, y: F.coalesce(
        (F.shiftright(x.bitwiseXOR(y), POSITIONS) == 0) & (F.get("windows", place(x)) == F.get("windows", place(y))),
        F.lit(False),
    )
    repeated = F.filter(
        "sorted", lambda x, i: same(x, F.get("sorted", i + 1)) | same(x, F.get("sorted", i - 1))
    )
    covered = F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - p, F.lit(3))))
    placed = F.transform("windows", lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return (
        docs.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("windows", windows)
        .withColumn("sorted", F.when(repeats, F.sort_array(placed)).otherwise(F.array().cast("array<long>")))
        .withColumn("places", F.sort_array(F.transform(repeated, place)))
        .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long"))
    )
