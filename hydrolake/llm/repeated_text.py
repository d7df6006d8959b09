"""Passages that repeat anywhere in a corpus, found by a depth-limited radix sort of text positions.

Texts are sequences of UTF-8 bytes or of words, and a position stands for the suffix that starts there, read
no further than ``length`` of them.  Words count by their hash, so white space between them may differ.  Equal suffixes at that depth are exactly the repeated windows.  The sort works by most
significant digits and drops groups of one after each pass:

* Windows are first dealt to anchors.  A window's anchor is the place with the smallest short-gram hash in
  its first half, so equal windows have their anchors at equal distance, and about one place in
  ``length / 4`` is an anchor.
* First digit: the half-window that follows the anchor.  An anchor whose digit occurs nowhere else is
  dropped, and with it every window dealt to it.
* Last digit: the whole windows of the anchors left, compared within a group of equal first digits.

Texts that are equal throughout take part once.  A group of more than ``GROUP`` anchors is split, also within one
text.  Each part then names every window it holds once, and what is alone in its part is repeated if another part
names it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.bytesops import CODES, Slice, mix, running, running_codes, slices, span_hash, words
from hydrolake.session import settled, stored

GRAM = 16
GROUP = 1_000
CHUNK = 1 << 19  # bytes of context compared at a time
SLICE = 1 << 18  # bytes of text searched for anchors at a time
_PLACE_BITS = np.uint64(28)


class _Units(NamedTuple):
    """The bytes or words of a slice: their codes, the rows' borders in them, and running sums of the codes."""

    codes: np.ndarray
    borders: np.ndarray
    sums: np.ndarray


def _units(s: Slice, by_word: bool) -> _Units:
    if not by_word:
        return _Units(s.data, s.borders, running(s.data))
    w = words(s.data, s.borders)
    codes = span_hash(running(s.data), w.starts, w.ends)
    return _Units(codes, np.searchsorted(w.rows, np.arange(len(s.borders))), running_codes(codes))


def cut_repeats(docs: DataFrame, length: int = 400, by_word: bool = False) -> DataFrame:
    """Per document: ``doc_id, n_bytes, digest, n_removed, n_spans, rest``.

    Every byte covered by a ``length``-byte string that also starts elsewhere, in the same document or
    another, is removed; no match crosses documents.  With ``by_word``, ``length`` counts words, and a removed
    word takes the white space after it along.  ``digest`` is the SHA-256 of the whole text, ``rest`` the
    remaining bytes, null where nothing was removed, and ``n_removed`` counts bytes.  A null text is empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) if by_word else F.octet_length("text")
    digests = settled(
        texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest"), (size >= length).alias("long_enough"))
    )
    # Settled, as the groups below: a join may then split the rows of a very frequent key among tasks.
    firsts = settled(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))

    anchors = stored(texts.where(F.octet_length("text") >= length).mapInArrow(_anchors(length, by_word), "doc_id long, identity long, place long, digit long, twice boolean"), "anchors")
    groups = settled(
        anchors.groupBy("digit")
        .agg(F.min("identity").alias("low"), F.max("identity").alias("high"), F.max("twice").alias("twice"), F.count("*").alias("members"))
        .where("low < high or twice")
        .select("digit", "members")
    )
    left = (
        anchors.join(groups, "digit")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("place", "members")).alias("anchors"))
        .join(firsts.select(F.col("first").alias("doc_id"), "copies"), "doc_id")
    )
    marked = stored(texts.join(left, "doc_id"), "marked")
    spans = _repeated_spans(marked, length, by_word).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    cut = (
        marked.where("copies = 1")
        .select("doc_id", "text")
        .join(spans, "doc_id")
        .select("doc_id", "text", F.transform("spans", lambda s: s.start).alias("starts"), F.transform("spans", lambda s: s.stop).alias("stops"))
        .mapInArrow(_cut(by_word), "doc_id long, n_removed long, n_spans long, rest binary")
    )
    repeated = (F.col("copies") > 1) & F.col("long_enough")
    copied = digests.join(firsts.where("copies > 1").select("digest", "copies"), "digest", "left")
    return copied.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        "digest",
        F.when(repeated, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(repeated, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(repeated, F.lit(b"")).otherwise(F.col("rest")).alias("rest"),
    )


def _find_anchors(units: _Units, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows, and the first and last window dealt to each."""
    none = np.zeros(0, np.int64)
    codes, borders, sums = units
    half = length // 2
    gram = min(GRAM, length - half)
    sizes = np.diff(borders)
    change = np.zeros(len(codes) + 1, np.int32)
    np.add.at(change, borders[:-1][sizes >= length], 1)
    np.add.at(change, borders[1:][sizes >= length] - length + 1, -1)
    windows = np.flatnonzero(np.cumsum(change[:-1]))
    if not len(windows):
        return none, none, none
    places = np.arange(len(codes) - gram + 1)
    ranks = (span_hash(sums, places, places + gram) >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    # Smallest of each ``half`` ranks in a row: of the end of one stretch and the start of the next.
    rows = np.full((len(ranks) // half + 2) * half, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(ranks)] = ranks
    rows = rows.reshape(-1, half)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[windows], ahead[windows + half - 1])
    owner = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    return owner[first], windows[first], windows[np.append(first[1:], len(owner)) - 1]


def _anchors(length: int, by_word: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for s in slices(batch.column("text"), SLICE):
                units = _units(s, by_word)
                whole = span_hash(units.sums, units.borders[:-1], units.borders[1:]).view(np.int64)
                place, _, _ = _find_anchors(units, length)
                digit = span_hash(units.sums, place, place + length // 2)
                row = np.searchsorted(units.borders, place, "right") - 1
                order = np.lexsort((digit, row))
                same = (np.diff(digit[order]) == 0) & (np.diff(row[order]) == 0)
                twice = np.zeros(len(place), bool)
                twice[order[1:][same]] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[s.first + row], whole[row], place - units.borders[row], digit.view(np.int64), twice)],
                    ["doc_id", "identity", "place", "digit", "twice"],
                )

    return find


def _repeated_spans(marked: DataFrame, length: int, by_word: bool) -> DataFrame:
    """``(doc_id, start, stop)`` of the repeated windows, in runs."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("doc_id").to_numpy(), batch.column("anchors")
            for s in slices(batch.column("text"), SLICE):
                units = _units(s, by_word)
                place, low, high = _find_anchors(units, length)
                part = lists.slice(s.first, s.last - s.first)
                flat = part.flatten()
                rows = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                wanted = flat.field("place").to_numpy() + units.borders[rows]
                at = np.searchsorted(place, wanted)
                digit = span_hash(units.sums, wanted, wanted + length // 2)
                raw, width = units.codes.tobytes(), units.codes.itemsize
                text = [raw[a:b] for a, b in zip(low[at] * width, (high[at] + length) * width)]
                parts = -(-flat.field("members").to_numpy() // GROUP)
                where = mix(ids[s.first + rows].astype(np.uint64)) + flat.field("place").to_numpy().astype(np.uint64)
                salt = mix(where) % parts.astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(digit.view(np.int64)),
                        pa.array(salt.astype(np.int64)),
                        pa.array(parts > 1),
                        pa.array(ids[s.first + rows]),
                        pa.array(low[at] - units.borders[rows]),
                        pa.array(text, pa.binary()),
                    ],
                    ["digit", "part", "split", "doc_id", "start", "context"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            keys = list(zip(batch.column("digit").to_pylist(), batch.column("part").to_pylist()))
            sizes = _lengths(batch.column("context"))
            at = 0
            for i, key in enumerate(keys):
                if size >= CHUNK and key != last:  # whole groups only
                    yield _repeats([*held, batch.slice(at, i - at)], length, by_word)
                    held, size, at = [], 0, i
                size += int(sizes[i])
                last = key
            held.append(batch.slice(at))
        if size:
            yield _repeats(held, length, by_word)

    found = (
        marked.select("doc_id", "text", "anchors")
        .mapInArrow(contexts, "digit long, part long, split boolean, doc_id long, start long, context binary")
        .repartition("digit", "part")
        .sortWithinPartitions("digit", "part")
        .mapInArrow(compare, "doc_id long, start long, stop long, window long")
    )
    found = settled(found)
    named = found.where("window is not null")
    across = named.groupBy("window").agg(F.count("*").alias("parts")).where("parts > 1").select("window")
    alone = named.where("start is not null").join(across, "window").drop("window")
    return found.where("window is null").drop("window").union(alone)


def _lengths(column: pa.Array) -> np.ndarray:
    return np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1])


def _repeats(batches: list[pa.RecordBatch], length: int, by_word: bool) -> pa.RecordBatch:
    """Runs of windows that occur twice in their group or part.

    A part of a split group also gives each of its distinct windows once, with its place if it is alone there.
    """
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    data = np.frombuffer(b"".join(rows.column("context").to_pylist()), np.uint64 if by_word else np.uint8)
    sizes = _lengths(rows.column("context")) // data.itemsize
    borders = np.append(0, np.cumsum(sizes))
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.append(0, np.cumsum(counts)[:-1]), counts)
    at = borders[owner] + offset
    group = mix(rows.column("digit").to_numpy().view(np.uint64))
    window = span_hash(running_codes(data if by_word else CODES[data]), at, at + length) ^ group[owner]
    part = rows.column("part").to_numpy().astype(np.uint64)
    within = window ^ mix(part)[owner]
    order = np.argsort(within)
    same = np.diff(within[order]) == 0
    repeated = np.zeros(len(owner), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    start = rows.column("start").to_numpy()[owner] + offset
    hit = np.flatnonzero(repeated)
    new = np.append(True, (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0))[: len(hit)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hit))[: len(first)] - 1
    distinct = order[np.append(True, ~same)[: len(order)]]
    named = distinct[rows.column("split").to_numpy(zero_copy_only=False)[owner[distinct]]]
    ids = rows.column("doc_id").to_numpy()[owner]
    runs = hit[first]
    is_run = np.arange(len(runs) + len(named)) < len(runs)
    placeless = np.append(np.zeros(len(runs), bool), repeated[named])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.append(ids[runs], ids[named])),
            pa.array(np.append(start[runs], start[named]), mask=placeless),
            pa.array(np.append(start[hit[last]], start[named]) + length, mask=placeless),
            pa.array(np.append(np.zeros(len(runs), np.int64), window[named].view(np.int64)), mask=is_run),
        ],
        ["doc_id", "start", "stop", "window"],
    )


def _cut(by_word: bool):
    """Removes the spans from each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, rest = [], [], []
            for text, starts, stops in zip(*(batch.column(c) for c in ("text", "starts", "stops"))):
                raw = text.as_buffer().to_pybytes()
                starts, stops = starts.as_py(), stops.as_py()
                if by_word:  # from a word's first byte, or the text's, to the first byte of the next word left
                    data = np.frombuffer(raw, np.uint8)
                    places = np.append(words(data, np.array([0, len(data)])).starts, len(data))
                    places[0] = 0
                    starts, stops = places[starts].tolist(), places[stops].tolist()
                kept, at, runs = [], 0, 0
                reach = -1
                for start, stop in sorted(zip(starts, stops)):
                    if start > reach:
                        kept.append(raw[at:start])
                        runs += 1
                    reach = max(reach, stop)
                    at = max(at, reach)
                kept.append(raw[at:])
                rest.append(b"".join(kept))
                spans.append(runs)
                removed.append(len(raw) - len(rest[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(rest, pa.binary())],
                ["doc_id", "n_removed", "n_spans", "rest"],
            )

    return cut
