"""URL filters: listed rules first, then association rules mined from labelled pages.

A URL is a set of tokens: its host and the domains above it, the words of the host, its path segments
and the names of its query fields.  FP-growth finds the token combinations that occur often among labelled pages; those that lead
to a bad page with enough confidence and support become rules.  Rules are indexed by their rarest token:
a URL looks up its tokens and then holds all of a rule's tokens against its own.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.session import settled

#: Hosts and path starts to allow or block, whatever the mined rules say.
LISTED = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
SUPPORT = 0.001
LEAST_PAGES = 10  # labelled pages that a rule must rest on, however few there are
CONFIDENCE = 0.8
BAD = "bad page"


def url_verdicts(
    pages: DataFrame, labels: DataFrame, listed: dict[str, str] | None = None, support: float = SUPPORT, confidence: float = CONFIDENCE
) -> DataFrame:
    """Per row of ``pages (page_id, url)``: ``page_id, host, path, rule, verdict``.

    ``labels (doc_id, quality, toxic)`` labels pages by their id; low quality or toxic is bad.  A listed
    rule fits its host and all subdomains if the path starts with the rule's; the longest wins.  A URL that
    is null or has no ``://`` has an empty host and path and is allowed.
    """
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = pages.select("page_id", "url", rest.alias("rest")).select(
        "page_id",
        "url",
        F.translate(F.regexp_extract("rest", r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract("rest", r"(?s)^[^/?#]*([^?#]*)", 1).alias("path"),
        F.regexp_extract("rest", r"(?s)\?([^#]*)", 1).alias("query"),
    )
    tokens = parts.withColumn("tokens", _tokens())
    mined = mined_rules(tokens, labels, support, confidence)
    blocked = _matches(tokens.select("url", "tokens").distinct(), mined)
    rule = _listed_rule(LISTED if listed is None else listed)
    return (
        parts.join(blocked, "url", "left")
        .withColumn("rule", rule)
        .select("page_id", "host", "path", "rule", _verdict(LISTED if listed is None else listed).alias("verdict"))
    )


def mined_rules(pages: DataFrame, labels: DataFrame, support: float, confidence: float) -> DataFrame:
    """``(antecedent, key)``: token combinations that lead to bad pages, and the rarest token of each."""
    bad = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = pages.join(bad, pages.page_id == bad.doc_id).select(
        F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items")
    )
    baskets = settled(labelled)
    support = min(1.0, max(support, LEAST_PAGES / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select("antecedent")
    single = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    return (
        rules.select("antecedent", F.explode("antecedent").alias("token"))
        .join(single, "token")
        .groupBy("antecedent")
        .agg(F.min(F.struct("freq", "token")).alias("rarest"))
        .select("antecedent", F.col("rarest.token").alias("key"))
    )


def _tokens() -> Column:
    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda x, i: F.concat(F.lit("host "), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    words = F.transform(F.array_remove(F.split("host", "[.-]"), ""), lambda x: F.concat(F.lit("word "), x))
    steps = F.transform(F.array_remove(F.split("path", "/"), ""), lambda x: F.concat(F.lit("path "), F.regexp_replace(x, r"\d+", "0")))
    fields = F.transform(F.array_remove(F.split("query", "&"), ""), lambda x: F.concat(F.lit("query "), F.split_part(x, F.lit("="), F.lit(1))))
    return F.array_distinct(F.concat(domains, words, steps, fields))


def _matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """URLs that hold all tokens of some rule."""
    return (
        urls.withColumn("key", F.explode("tokens"))
        .join(rules, "key")
        .where(F.size(F.array_except("antecedent", "tokens")) == 0)
        .select("url", F.lit(True).alias("mined"))
        .distinct()
    )


def _listed_rule(listed: dict[str, str]) -> Column:
    found = [F.lit(None).cast("string")]
    for rule in sorted(listed, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        found.append(F.when(fits & F.startswith("path", F.lit(slash + path)), F.lit(rule)))
    return F.coalesce(*found)


def _verdict(listed: dict[str, str]) -> Column:
    by_rule = [F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in listed.items()]
    return F.coalesce(*by_rule, F.when(F.col("mined"), F.lit("block")), F.lit("allow"))
