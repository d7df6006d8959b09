"""Main text of web pages by the maximum-scoring subsequence of their words and tags.

A page is a sequence of words, which score positive, and tags, which score negative.  The contiguous run
with the highest sum is the content region; one linear scan finds it.  Scores are log-odds of lying within
the main text, learned from pages that mark it themselves (``article`` or ``main``), of which at most
``LABELLED_PAGES`` are read.

Parts that name themselves as something else (navigation, footers, sidebars, forms, notices, adverts,
comments) count as one tag each, so a region can span them, and their text is left out.  An element whose class
or id says so is still read if it holds an ``article`` or ``main`` or, on a page without these, at least half of the
words: wrappers around a whole page often name the sidebar that they have or lack.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 1000
WORD = "words"

_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|title|template|noscript|svg|iframe|object|select|textarea|button)\b[^>]*>.*?(?:</\1\s*>|$)", re.I | re.S)
#: A head may go without an end tag; the first element that cannot lie in it then ends it.
_HEAD = re.compile(r"<head\b[^>]*>.*?(?:</head\s*>|(?=<(?!(?:meta|link|base)\b)[a-z])|$)", re.I | re.S)
_TAG = re.compile(r"""<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that never hold main text, and words of class, id or role that say so of others.
_OTHER_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu"}
_OTHER_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "nav", "navbar", "navigation", "menu",
    "breadcrumb", "breadcrumbs", "sidebar", "aside", "footer", "header", "masthead", "comment", "comments", "reply", "replies", "cookie", "cookies",
    "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "share", "sharing", "social", "related", "widget",
    "login", "search", "complementary", "contentinfo",
}
#: Elements that run on within a line of text.
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())


def main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages (page_id, url, html)``: ``page_id, url, text, n_chars``.

    Character references are decoded, blocks are joined by one space and white space becomes one space.  A
    null page, or one without words, has an empty text.
    """
    sample = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("page_id", "html")
    sample = sample.orderBy(F.xxhash64("page_id"), "page_id").limit(LABELLED_PAGES)
    scores = learned_scores(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_best_region(_parts(page.as_py() or ""), scores) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def learned_scores(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of words and of each tag to lie inside the marked text; words above 0, tags below."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column("html"):
                inside = 0
                for name, text in _parts(page.as_py() or ""):
                    if name.strip("/") in ("article", "main"):
                        inside += -1 if name[0] == "/" else 1
                        seen[name, False] += 1
                    elif name == WORD:
                        seen[name, inside > 0] += len(text.split())
                    else:
                        seen[name, inside > 0] += 1
        yield pa.RecordBatch.from_pydict({"name": [k[0] for k in seen], "inside": [k[1] for k in seen], "n": list(seen.values())})

    rows = labelled.mapInArrow(count, "name string, inside boolean, n long").groupBy("name", "inside").agg(F.sum("n").alias("n")).collect()
    counts = Counter({(r["name"], r["inside"]): r["n"] for r in rows})
    odds = lambda name: math.log((counts[name, True] + 1) / (counts[name, False] + 1))
    scores = {name: min(-0.1, odds(name)) for name, _ in counts if name != WORD}
    return scores | {WORD: max(1.0, odds(WORD))}


def _parts(page: str) -> list[tuple[str, str]]:
    """The page in order: ``(tag, "")`` and ``(WORD, text)``; parts other than main text are one tag ``other``."""
    page = _HEAD.sub(" ", _HIDDEN.sub(" ", page))
    wrappers = _wrappers(page)
    out: list[tuple[str, str]] = []
    at, skipped, depth, main = 0, "", 0, 0
    for m in _TAG.finditer(page):
        if not skipped and m.start() > at:
            out.append((WORD, page[at : m.start()]))
        at = m.end()
        if not m[2]:
            continue
        name, closing = m[2].lower(), bool(m[1])
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
            continue
        if name in ("article", "main"):
            main += -1 if closing else 1
        if not closing and name not in _VOID and _is_other(name, m[3], main > 0, m.start() in wrappers) and re.search(rf"</{re.escape(name)}\s*>", page[at:], re.I):
            skipped, depth = name, 1
            out.append(("other", ""))
            continue
        out.append(("/" * closing + name, ""))
    if not skipped and at < len(page):
        out.append((WORD, page[at:]))
    return out


def _wrappers(page: str) -> set[int]:
    """Where the elements begin that hold an ``article`` or ``main``; on a page without these, at least half of the words."""
    marked, found = False, set()
    n_open: Counter[str] = Counter()
    opened: list[tuple[str, int, int]] = []  # name, place, words before
    closed: list[tuple[int, int]] = []  # place, words inside
    at = n_words = 0
    for m in _TAG.finditer(page):
        n_words += len(page[at : m.start()].split())
        at = m.end()
        name = (m[2] or "").lower()
        if not name or name in _VOID or name in _INLINE and name != "span":
            continue
        if not m[1]:
            if name in ("article", "main"):
                marked = True
                found.update(place for _, place, _ in opened)
            opened.append((name, m.start(), n_words))
            n_open[name] += 1
        elif n_open[name]:
            while True:  # elements left open end with the one around them
                other, place, before = opened.pop()
                n_open[other] -= 1
                closed.append((place, n_words - before))
                if other == name:
                    break
    if marked:
        return found
    n_words += len(page[at:].split())
    closed += [(place, n_words - before) for _, place, before in opened]
    return {place for place, inside in closed if inside and 2 * inside >= n_words}


def _is_other(name: str, attributes: str, in_main: bool, wrapper: bool) -> bool:
    if name in _OTHER_TAGS or name == "header" and not in_main:
        return not (wrapper and name == "form")  # some sites put the whole page into a form
    if wrapper or name in ("html", "body", "article", "main") or name in _INLINE and name != "span":
        return False
    return any(w in _OTHER_NAMES for value in _NAMED.findall(attributes) for w in re.split(r"[^a-z]+", value.lower()))


def _best_region(parts: list[tuple[str, str]], scores: dict[str, float]) -> str:
    best, total, begin, region = 0.0, 0.0, 0, (0, 0)
    for i, (name, text) in enumerate(parts):
        if total <= 0:
            total, begin = 0.0, i
        total += scores[WORD] * len(text.split()) if name == WORD else scores.get(name, -0.1)
        if total > best:
            best, region = total, (begin, i + 1)
    pieces = [text if name == WORD else "" if name.strip("/") in _INLINE and name != "wbr" else "\n" for name, text in parts[slice(*region)]]
    return " ".join(entities.unescape("".join(pieces)).split())
