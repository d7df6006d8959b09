"""Phrases whose words belong together, from Rabin-Karp fingerprints of all short word sequences of a corpus.

Running sums of a polynomial over the words' codes give the fingerprint of any sequence of words at once.  A pass
over the texts counts fingerprints, and only of sequences whose parts are frequent: words first, then pairs of
frequent words, then longer sequences of frequent pairs.  What is frequent travels to the next pass as a bit
table of fixed size.  A full table lets more sequences through, which costs time but changes no result.

The last pass keeps a pointer to one occurrence of each fingerprint in a block of texts, holds the words of all
others against it, and cuts the phrase out of the text there.  Sequences that merely share a fingerprint part at
this point, so the counts are those of the phrases themselves.  Only frequent phrases ever become text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.llm.bytesops import LOWER, Slice, mix, running, running_codes, slices, span_hash
from hydrolake.session import stored

LONGEST = 4
FREQUENT = 30
TOP = 2000
SCALE = 2_000_000
ABSORBED = 80  # percent of a phrase's occurrences within a longer one
FILTER_BITS = 26
COUNTED = 1 << 20  # fingerprints that a task counts at a time

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True


class _Words(NamedTuple):
    """Words of a slice of texts: where they start and end, their row, the piece they lie in, and sums over their codes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    pieces: np.ndarray
    codes: np.ndarray
    sums: np.ndarray


def _words(s: Slice, salts: np.ndarray) -> _Words:
    data = LOWER[s.data]
    word = ~_GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[s.borders] = True
    starts = np.flatnonzero(word & (edge[:-1] | np.append(True, ~word[:-1])[: len(word)]))
    ends = np.flatnonzero(word & (edge[1:] | np.append(~word[1:], True)[: len(word)])) + 1
    rows = np.searchsorted(s.borders, starts, "right") - 1
    breaks = np.cumsum(_BREAK[data] | edge[:-1])
    codes = mix(span_hash(running(data), starts, ends) ^ salts[s.first + rows])  # a language's words have codes of their own
    return _Words(data, starts, ends, rows, breaks[starts], codes, running_codes(codes))


def _sequences(w: _Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and fingerprint of each sequence of ``size`` words within a piece."""
    first = np.arange(max(0, len(w.starts) - size + 1))
    first = first[w.pieces[first] == w.pieces[first + size - 1]]
    return first, span_hash(w.sums, first, first + size)


def _salts(batch: pa.RecordBatch) -> np.ndarray:
    lang = batch.column("lang").dictionary_encode()
    names = [int.from_bytes(name.encode()[:64].ljust(8, b"\0"), "little") % (1 << 64) for name in lang.dictionary.to_pylist()]
    return mix(np.array(names, np.uint64))[lang.indices.to_numpy()] if len(names) else np.zeros(0, np.uint64)


def _places(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for a fingerprint in the table."""
    low = np.uint64((1 << FILTER_BITS) - 1)
    return prints & low, (prints >> np.uint64(FILTER_BITS)) & low


def _held(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    first, second = ((table[p >> np.uint64(6)] >> (p & np.uint64(63))) & np.uint64(1) for p in _places(prints))
    return (first & second).astype(bool)


def _table(frequent: DataFrame) -> Broadcast:
    """A bit table of the fingerprints in ``print``, joined from parts on the executors."""
    low = (1 << FILTER_BITS) - 1
    bits = frequent.select(F.explode(F.array(
        F.col("print").bitwiseAND(F.lit(low)), F.shiftright("print", FILTER_BITS).bitwiseAND(F.lit(low)))).alias("place"))
    words = bits.groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
    table = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    found = words.toArrow()
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return frequent.sparkSession.sparkContext.broadcast(table)


def _frequent(texts: DataFrame, sizes: tuple[int, ...], parts: Broadcast | None, least: int) -> DataFrame:
    """``print``: fingerprints of sequences of the given sizes that occur ``least`` times or more.

    ``parts`` holds the frequent sequences one word shorter than the shortest size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts, found, held = _salts(batch), [], 0
            for s in slices(batch.column("text")):
                w = _words(s, salts)
                for size in sizes:
                    first, prints = _sequences(w, size)
                    found.append(prints[_whole(w, first, size, min(sizes) - 1, parts.value)] if parts else prints)
                    held += len(found[-1])
                if held >= COUNTED:
                    yield _distinct(found)
                    found, held = [], 0
            if found:
                yield _distinct(found)

    counted = texts.mapInArrow(count, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).select("print")


def _distinct(found: list[np.ndarray]) -> pa.RecordBatch:
    prints, counts = np.unique(np.concatenate(found), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(counts.astype(np.int64))], ["print", "n"])


def _whole(w: _Words, first: np.ndarray, size: int, part: int, table: np.ndarray) -> np.ndarray:
    """Which sequences of ``size`` words consist of frequent ones of ``part`` words only."""
    held = np.zeros(len(w.starts) + 1, np.int64)
    at, prints = _sequences(w, part)
    held[at + 1] = _held(table, prints)
    held = np.cumsum(held)
    return held[first + size - part + 1] - held[first] == size - part + 1


def phrase_counts(docs: DataFrame, least: int = FREQUENT) -> DataFrame:
    """``lang, phrase, words, f``: every sequence of up to ``LONGEST`` words found ``least`` times or more in its language.

    One more row per language, with a NULL phrase, counts all its words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = _table(_frequent(texts, (1,), None, least))
    pairs = _table(_frequent(texts, (2,), words, least))
    longer = _table(_frequent(texts, (3, 4), pairs, least))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {1: words.value, 2: pairs.value, 3: longer.value, 4: longer.value}
        for batch in batches:
            salts, langs = _salts(batch), batch.column("lang")
            for s in slices(batch.column("text")):
                w = _words(s, salts)
                exact = _told_apart(w, w.codes)
                text, places = _joined(w)
                for size in range(1, LONGEST + 1):
                    first, prints = _sequences(w, size)
                    kept = _held(tables[size], prints)
                    first, prints = first[kept], prints[kept]
                    order, at = _grouped(prints, [exact[first + i] for i in range(size)])
                    pointers = first[order[at]]
                    phrases = _cut(text, places[pointers], places[pointers + size] - 1)
                    yield _counted(langs.take(pa.array(s.first + w.rows[pointers])), phrases, size, np.diff(np.append(at, len(order))))
                rows, counts = np.unique(w.rows, return_counts=True)
                yield _counted(langs.take(pa.array(s.first + rows)), pa.nulls(len(rows), pa.string()), 0, counts)

    schema = "lang string, phrase string, words int, n long"
    counted = texts.mapInArrow(spell, schema).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("f"))
    return counted.where((F.col("f") >= least) | F.col("phrase").isNull())


def _told_apart(w: _Words, codes: np.ndarray) -> np.ndarray:
    """Numbers for the words that are equal just where the words are, language included: equal codes are held against the text."""
    order = np.argsort(codes)
    equal = codes[order[1:]] == codes[order[:-1]]
    numbers = np.zeros(len(order), np.int64)
    numbers[order[1:]] = np.cumsum(~equal)
    a, b = order[:-1][equal], order[1:][equal]
    sizes = w.ends - w.starts
    differ = sizes[a] != sizes[b]
    a, b = a[~differ], b[~differ]
    if not differ.any() and np.array_equal(w.data[_positions(w.starts[a], sizes[a])], w.data[_positions(w.starts[b], sizes[b])]):
        return numbers
    text = [w.data[x:y].tobytes() for x, y in zip(w.starts, w.ends)]
    return np.unique(np.array([c.to_bytes(8, "big") + t for c, t in zip(numbers.tolist(), text)], object), return_inverse=True)[1]


def _grouped(prints: np.ndarray, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal sequences of words are neighbours, and where in it each sequence begins."""
    order = np.argsort(prints)
    differs = lambda: np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in words])
    new = differs()
    if (new & (prints[order[1:]] == prints[order[:-1]])).any():  # other words with the same fingerprint
        order = np.lexsort((*words, prints))
        new = differs()
    return order, np.flatnonzero(np.append(np.ones(min(1, len(order)), bool), new))


def _positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Every position of the spans, one span after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _joined(w: _Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and where each begins in that; the end comes last."""
    sizes = w.ends - w.starts
    places = np.append(0, np.cumsum(sizes + 1))
    text = np.full(places[-1], 0x20, np.uint8)
    text[_positions(places[:-1], sizes)] = w.data[_positions(w.starts, sizes)]
    return text, places


def _cut(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``text`` as strings."""
    offsets = np.append(0, np.cumsum(ends - starts))
    spans = pa.py_buffer(text[_positions(starts, ends - starts)])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), spans]).cast(pa.string())


def _counted(langs: pa.Array, phrases: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [langs, phrases, pa.array(np.full(len(phrases), size, np.int32)), pa.array(counts.astype(np.int64))],
        ["lang", "phrase", "words", "n"])


def collocations(docs: DataFrame, least: int = FREQUENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split into pieces at ``. , ; : ! ?`` and line breaks, and A-Z are lower-cased.  ``a`` counts the
    phrase, ``l`` and ``r`` the two parts of its weakest cut, and ``n`` all words of the language; ``score`` is
    ``SCALE * a / (l + r)``, rounded down.  A phrase that mostly occurs within a longer one is left out.  A null
    language is ``und`` and a null text is empty.  Ties go to the more frequent, then to the first phrase in byte order.
    """
    counts = stored(phrase_counts(docs, least), "phrases")
    phrases = counts.where("phrase is not null")
    found = phrases.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("list"))
    span = lambda start, size: F.array_join(F.slice("list", start, size), " ")
    cuts = found.select("lang", "phrase", "a", "list", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", span(F.lit(1), F.col("k")).alias("left"), span(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    part = lambda name, f: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    score = F.call_function("div", F.col("a").cast("decimal(28,0)") * SCALE, (F.col("l") + F.col("r")).cast("decimal(28,0)"))
    weakest = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inside = found.where("words > 2").select("lang", "a", "list", F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), i -> struct(i, s))))")).alias("at"))
    longer = (inside.select("lang", span(F.col("at.i"), F.col("at.s")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("phrase is null").select("lang", F.col("f").alias("n"))
    return (weakest.join(longer, ["lang", "phrase"], "left")
            .where(F.col("within").isNull() | (100 * F.col("within") < ABSORBED * F.col("a")))
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
