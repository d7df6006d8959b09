"""Benchmark passages in documents, also when their numbers, names or units were changed.

Words become templates: A-Z lower-cased and stripped of ASCII punctuation, with numbers, names (capitalised
words inside a sentence) and units after a number replaced by typed placeholders.  Runs of ``WIDTH``
templates are joined by hash between documents and items.  Within a window the words under the placeholders must
agree one to one, as they do when a question was copied with new values put in.  The windows of an item add up over
neighbouring offsets, so words put in or left out do not hide a copy.

Where placeholders fill more than half of a window, and in items of ``SHORTEST`` to ``WIDTH - 1`` words, the words
themselves must match.  Still shorter items match nothing, as such phrases occur anywhere.

Documents first pass a bit table of the items' windows, of a fixed size whatever the benchmark holds, so only
windows that may match are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.bytesops import CODES, LOWER, SPACE, mix, running, slices, span_hash, words

WIDTH = 8
SHORTEST = 5  # words of an item
DRIFT = 8  # offsets that may lie between the windows of one copy
LEAST_SHARE = 0.5  # of an item's windows
TABLE_BITS = 1 << 22
#: Words that count as numbers, and units of measure after a number.
NUMBERS = "one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split()
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons ml l liter liters "
    "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years percent "
    "dollar dollars euro euros cent cents usd eur degree degrees meter meters metre metres kilometer kilometers kmh mph"
).split()

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_NO_DIGIT = np.ones(256, np.int64)
_NO_DIGIT[48:58] = 0
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".?!:;\"'|"]] = True


def _codes_of(vocabulary: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(vocabulary).encode(), np.uint8)
    w = words(data, np.array([0, len(data)]))
    return span_hash(running(data), w.starts, w.ends)


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(doc_id, item_id, share, verbatim)``: items of which a document holds at least ``least_share``.

    ``share`` is the part of the item's windows found close together; ``verbatim`` tells whether
    the words under all their placeholders are the item's own.  Null texts match nothing; repeated items and
    documents count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("doc_id"), "text").distinct().mapInArrow(_windows(None), _SCHEMA)
    items = items.select(F.col("doc_id").alias("item_id"), "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_place").alias("windows"))
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_windows(_bit_table(items)), _SCHEMA)
    pairs = F.array_distinct(
        F.filter(F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc")), lambda p: p["item"] != 0)
    )
    one_to_one = (F.size(F.array_distinct("pairs.item")) == F.size("pairs")) & (
        F.size(F.array_distinct("pairs.doc")) == F.size("pairs")
    )
    # Bands overlap by half, so offsets up to ``DRIFT`` apart share one.
    band = F.floor((F.col("place") - F.col("item_place")) / DRIFT)
    return (
        found.join(items, "window")
        .withColumn("pairs", pairs)
        .where(one_to_one)
        .withColumn("same", F.forall("pairs", lambda p: p["item"] == p["doc"]))
        .withColumn("band", F.explode(F.array(band, band + 1)))
        .groupBy("doc_id", "item_id", "band", "item_place")
        .agg(F.max("same").alias("same"))
        .groupBy("doc_id", "item_id", "band")
        .agg(F.count("*").alias("found"), F.min("same").alias("verbatim"))
        .join(sizes, "item_id")
        .withColumn("share", F.col("found") / F.col("windows"))
        .where(F.col("share") >= least_share)
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"), F.max("verbatim").alias("verbatim"))
    )


_SCHEMA = "doc_id long, window long, place long, slots array<long>"


def _bit_table(items: DataFrame) -> np.ndarray:
    """Bits of all items' windows: at most ``TABLE_BITS / 32`` rows reach the driver."""
    bit = F.pmod("window", F.lit(TABLE_BITS))
    rows = (
        items.select(F.shiftright(bit, 5).alias("cell"), F.expr("shiftleft(1L, cast(pmod(window, 32) as int))").alias("bit"))
        .groupBy("cell")
        .agg(F.bit_or("bit").alias("bits"))
        .collect()
    )
    table = np.zeros(TABLE_BITS // 32, np.uint32)
    for row in rows:
        table[row["cell"]] = row["bits"]
    return table


def _templates(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's row and template; and the word itself where the template is a placeholder, else 0."""
    keep = ~_PUNCTUATION[data]
    kept = np.flatnonzero(keep)
    clean = data[kept]
    w = words(clean, np.append(0, np.cumsum(keep))[borders])
    if not len(w.starts):
        return w.rows, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    code = span_hash(running(LOWER[clean], CODES), w.starts, w.ends)
    number = (np.add.reduceat(_NO_DIGIT[clean], w.starts) - (np.append(w.starts[1:], len(clean)) - w.ends)) <= 0
    number |= np.isin(code, _codes_of(NUMBERS))
    first = clean[w.starts]
    capital = (first >= 65) & (first <= 90)
    # The last character before the word that is no white space tells whether a sentence begins.
    solid = np.maximum.accumulate(np.where(SPACE[data], -1, np.arange(len(data))))
    before = np.where(kept[w.starts] > 0, solid[kept[w.starts] - 1], -1)
    begins = (before < borders[w.rows]) | _SENTENCE_END[data[before]]
    unit = np.append(False, number[:-1] & (w.rows[1:] == w.rows[:-1])) & np.isin(code, _codes_of(UNITS))
    kind = np.where(number, 1, np.where(unit, 2, np.where(capital & ~begins, 3, 0)))
    return w.rows, np.where(kind > 0, kind.astype(np.uint64), code), np.where(kind > 0, code | np.uint64(1), np.uint64(0))


def _windows(table: np.ndarray | None):
    """The windows of items; with a table, those of documents whose bit is set."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for s in slices(batch.column("text")):
                rows, codes, slots = _templates(s.data, s.borders)
                exact = np.where(slots > 0, slots, codes)
                begin = np.searchsorted(rows, np.arange(len(s.borders)))
                for width in range(SHORTEST, WIDTH + 1):
                    window, masked = _hashes(codes, exact, slots, width)
                    n = len(window)
                    ok = rows[:n] == rows[width - 1 :][:n]
                    if table is not None:
                        bit = window % TABLE_BITS
                        ok &= (table[bit >> 5] >> (bit & 31).astype(np.uint32)) & np.uint32(1) > 0
                    elif width < WIDTH:  # only an item of just so many words
                        ok &= np.diff(begin)[rows[:n]] == width
                    at = np.flatnonzero(ok)
                    held = np.where(masked[at, None], slots[at[:, None] + np.arange(width)], np.uint64(0)).astype(np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * width, pa.int32()), pa.array(held.ravel()))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(s.first + rows[at])), pa.array(window[at]), pa.array(at - begin[rows[at]]), lists],
                        ["doc_id", "window", "place", "slots"],
                    )

    return find


def _hashes(codes: np.ndarray, exact: np.ndarray, slots: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words, and whether it is one of templates rather than of the words themselves."""
    n = max(0, len(codes) - width + 1)
    free = np.zeros(n, np.int64)
    for k in range(width if width == WIDTH else 0):
        free += slots[k : k + n] > 0
    masked = (free <= WIDTH // 2) & (width == WIDTH)
    total = np.where(masked, np.uint64(0), np.uint64(width))
    for k in range(width):
        total += np.where(masked, codes[k : k + n], exact[k : k + n]) * np.uint64((2 * k + 3) ** 9)
    return (mix(total) >> np.uint64(1)).astype(np.int64), masked
