"""Language identification by a linear-chain conditional random field over words.

Every word gets a language.  A word's features are its spelling (the lexicon), its first and last letters (the
affixes) and its three-byte sequences; the chain's transitions say how readily a text changes language.  All
weights are learned together from labelled texts, cut into short pieces and joined at random so that the model
sees languages change.  Forward and backward sums give each word's probability for each language, and a text's
language is the one with the largest share of its words.

The model is fitted on at most ``PER_LANGUAGE`` texts of each language and is of a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.llm.bytesops import LOWER, SPACE, running, slices, span_hash, words

PER_LANGUAGE = 150
UNKNOWN = "und"
FEATURES = 1 << 14  # of each kind
STEPS = 32  # words of a stretch that is worked through side by side with others
_KINDS = 5

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # feature by language
    moves: np.ndarray  # language by language


class Features(NamedTuple):
    rows: np.ndarray
    whole: np.ndarray  # lexicon and affixes of each word
    grams: np.ndarray  # byte sequences, word after word
    firsts: np.ndarray  # of each word with any, the first in ``grams``
    owners: np.ndarray  # and the word
    starts: np.ndarray | None = None  # where each word begins and ends in the data
    ends: np.ndarray | None = None


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Per document ``doc_id, lang_pred, score``: the language of most words and its share of them.

    A text that is null or has no letters is ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for s in slices(batch.column("text")):
                found = features(s.data, s.borders)
                share = marginals(model, emissions(model, found), found.rows)
                count = np.bincount(found.rows, minlength=s.last - s.first)
                total = np.stack([np.bincount(found.rows, x, len(count)) for x in share.T], axis=1)
                best = total.argmax(axis=1)
                score = np.clip(total.max(axis=1) / np.maximum(count, 1), 0, 1)
                lettered = count > 0
                for i in np.flatnonzero(lettered):
                    a, b = s.borders[i : i + 2]
                    if not (_LETTER[s.data[a:b]] & (s.data[a:b] < 128)).any():  # letters beyond ASCII, or signs
                        lettered[i] = any(map(str.isalpha, s.data[a:b].tobytes().decode()))
                names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
                yield pa.RecordBatch.from_arrays(
                    [ids[s.first : s.last], pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))],
                    ["doc_id", "lang_pred", "score"],
                )

    if not model.languages:
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def language_spans(docs: DataFrame, model: Model) -> DataFrame:
    """Where each language stands in a text: ``doc_id, start, stop, lang, probability``.

    A row is a longest run of words whose likeliest language is the same.  ``start`` and ``stop`` count characters,
    ``probability`` is the mean of the words' own.  A text without words, or a null, has no rows.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in slices(batch.column("text")):
                found = features(s.data, s.borders)
                if not len(found.rows):
                    continue
                share = marginals(model, emissions(model, found), found.rows)
                best = share.argmax(axis=1)
                begins = np.flatnonzero(np.append(True, (np.diff(found.rows) != 0) | (np.diff(best) != 0)))
                lengths = np.diff(np.append(begins, len(best)))
                rows = found.rows[begins]
                characters = np.append(0, np.cumsum((s.data & 0xC0) != 0x80))  # before each byte
                origin = characters[s.borders[rows]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(s.first + rows)),
                        pa.array(characters[found.starts[begins]] - origin),
                        pa.array(characters[found.ends[begins + lengths - 1]] - origin),
                        pa.array([model.languages[k] for k in best[begins]], pa.string()),
                        pa.array(np.minimum(np.add.reduceat(share.max(axis=1).astype(float), begins) / lengths, 1)),
                    ],
                    ["doc_id", "start", "stop", "lang", "probability"],
                )

    schema = "doc_id long, start long, stop long, lang string, probability double"
    if not model.languages:
        return docs.sparkSession.createDataFrame([], schema)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, schema)


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE, seed: int = 11) -> Model:
    """A model from ``labelled (doc_id, text, lang)``, on ``per_language`` texts of each chosen by a hash."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where("lang is not null and text is not null")
        .select("doc_id", "lang")
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= per_language)
    )
    rows = labelled.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id").collect()
    rows.sort(key=lambda r: (r["lang"], r["doc_id"], r["text"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows], seed)


def features(data: np.ndarray, borders: np.ndarray) -> Features:
    keep = _LETTER[data] | SPACE[data]
    clean = LOWER[data[keep]]
    w = words(clean, np.append(0, np.cumsum(keep))[borders])
    sums = running(clean)
    ends, starts = w.ends, w.starts
    spans = [(starts, ends), (starts, np.minimum(starts + 3, ends)), (np.maximum(ends - 3, starts), ends), (np.maximum(ends - 2, starts), ends)]
    whole = np.stack([(span_hash(sums, a, b) >> np.uint64(50)).astype(np.int64) + k * FEATURES for k, (a, b) in enumerate(spans)], axis=1)
    counts = np.maximum(ends - starts - 2, 0)
    owners = np.flatnonzero(counts)
    firsts = np.append(0, np.cumsum(counts[owners]))[:-1]
    at = np.arange(counts.sum()) + np.repeat(starts[owners] - firsts, counts[owners])
    wide = clean.astype(np.uint32)
    code = (wide[at] | wide[at + 1] << 8 | wide[at + 2] << 16) * np.uint32(2654435761)
    kept = np.flatnonzero(keep)
    return Features(w.rows, whole, (code >> 18).astype(np.int64) + 4 * FEATURES, firsts, owners, kept[starts], kept[ends - 1] + 1)


def emissions(model: Model, f: Features) -> np.ndarray:
    out = model.weights[f.whole].sum(axis=1)
    if len(f.firsts):
        out[f.owners] += np.add.reduceat(model.weights[f.grams], f.firsts, axis=0)
    return out


def marginals(model: Model, scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each word's probability for each language, given all words of its text."""
    return _chains(model, scores, rows)[1]


def expected_moves(model: Model, ahead: np.ndarray, share: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How often each language is expected to follow each other one, from forward sums and marginals.

    Given a word's language, that of the word before it depends on the forward sums and the transition only.
    """
    first = np.flatnonzero(rows[1:] == rows[:-1])
    moves = np.exp(model.moves - model.moves.max())
    weight = share[first + 1] / np.maximum(ahead[first] @ moves, np.float32(1e-30))
    return (ahead[first].T @ weight) * moves


def _chains(model: Model, scores: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forward sums of each word, scaled to add up to one, and its marginals.

    Texts are cut into stretches of ``STEPS`` words.  The product of a stretch's transition matrices carries
    sums across it, so stretches of all texts are worked through side by side.
    """
    n, k = scores.shape
    if not n:
        return scores, scores
    counts = np.bincount(rows)
    place = np.arange(n) - np.repeat(np.cumsum(counts) - counts, counts)
    parts = -(-counts // STEPS)
    begin = np.cumsum(parts) - parts
    part, step = begin[rows] + place // STEPS, place % STEPS
    total = int(parts.sum())
    # Longest stretches first, so that those with a word left at a step are the first ``live[step]``.
    lengths = np.bincount(part, minlength=total)
    order = np.argsort(-lengths, kind="stable")
    slot = np.empty(total, np.int64)
    slot[order] = np.arange(total)
    live = np.searchsorted(-lengths[order], -np.arange(STEPS), "left")
    cell = step * total + slot[part]
    grid = np.ones((STEPS * total, k), np.float32)
    grid[cell] = np.exp(scores - scores.max(axis=1, keepdims=True))
    grid = grid.reshape(STEPS, total, k)
    moves = np.exp(model.moves - model.moves.max()).astype(np.float32)
    ahead, behind = np.ones((total, k), np.float32), np.ones((total, k), np.float32)
    opening = np.zeros(total, bool)  # no transition leads to the first word of a text
    opening[slot[begin]] = True
    if parts.max() > 1:
        across = np.tile(np.eye(k, dtype=np.float32), (total, 1, 1))
        for t, m in enumerate(live):
            moved = (across[:m].reshape(-1, k) @ moves).reshape(-1, k, k)
            if t == 0:
                moved[opening] = across[opening]
            across[:m] = moved * grid[t, :m, None, :]
            if t % 4 == 3:
                across[:m] /= across[:m].sum(axis=(1, 2), keepdims=True)
        for i in range(1, int(parts.max())):
            many = parts > i
            at = begin[many] + i
            ahead[slot[at]] = _even(np.einsum("nj,njk->nk", ahead[slot[at - 1]], across[slot[at - 1]]))
            at = (begin + parts - 1)[many] - i
            behind[slot[at]] = _even(np.einsum("nk,njk->nj", behind[slot[at + 1]], across[slot[at + 1]]))
    out = np.ones((STEPS, total, k), np.float32)
    for t, m in enumerate(live):
        moved = ahead[:m] @ moves
        if t == 0:
            moved[opening] = 1
        ahead[:m] = _even(moved * grid[t, :m])
        out[t, :m] = ahead[:m]
    forward = out.reshape(-1, k)[cell]
    for t, m in reversed(list(enumerate(live))):
        out[t, :m] *= behind[:m]
        behind[:m] = _even((behind[:m] * grid[t, :m]) @ moves.T)
    return forward, _even(out.reshape(-1, k)[cell])


def _even(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(x.sum(axis=-1, keepdims=True), np.float32(1e-30))


def train(texts: list[str], labels: list[str], seed: int = 11, rounds: int = 4, width: int = 64, batch: int = 256) -> Model:
    """Fits weights and transitions by gradient ascent on the likelihood of whole label sequences."""
    languages = sorted(set(labels))
    k = len(languages)
    model = Model(languages, np.zeros((_KINDS * FEATURES, k), np.float32), np.zeros((k, k), np.float32))
    raw = [t.encode() for t in texts]
    borders = np.append(0, np.cumsum([len(t) for t in raw])).astype(np.int64)
    f = features(np.frombuffer(b"".join(raw), np.uint8), borders)
    if not len(f.rows):
        return Model([], model.weights, model.moves)
    truth = np.searchsorted(languages, labels)[f.rows]
    rng = np.random.default_rng(seed)
    gram_counts = np.zeros(len(f.rows), np.int64)
    gram_counts[f.owners] = np.diff(np.append(f.firsts, len(f.grams)))
    gram_start = np.cumsum(gram_counts) - gram_counts
    squares = [np.full_like(model.weights, 1e-2), np.full_like(model.moves, 1.0)]
    for _ in range(rounds):
        cuts = np.flatnonzero(np.append(True, np.diff(f.rows) > 0) | (rng.random(len(f.rows)) < 1 / 12))
        pieces = np.split(np.arange(len(f.rows)), cuts[1:])
        order = np.concatenate([pieces[i] for i in rng.permutation(len(pieces))])
        for at in range(0, len(order), width * batch):
            chosen = order[at : at + width * batch]
            rows = np.arange(len(chosen)) // width
            many = gram_counts[chosen]
            owner = np.repeat(np.arange(len(chosen)), many)
            grams = f.grams[np.arange(len(owner)) + np.repeat(gram_start[chosen] - (np.cumsum(many) - many), many)]
            some = np.flatnonzero(many)
            part = Features(rows, f.whole[chosen], grams, (np.cumsum(many) - many)[some], some)
            scores = emissions(model, part)
            ahead, share = _chains(model, scores, rows)
            miss = np.eye(k, dtype=np.float32)[truth[chosen]] - share
            index = np.concatenate([part.whole.ravel(), grams])
            weight = np.concatenate([np.repeat(miss, part.whole.shape[1], axis=0), miss[owner]])
            slope = np.stack([np.bincount(index, x, len(model.weights)) for x in weight.T], axis=1).astype(np.float32)
            squares[0] += slope**2
            model.weights[:] += 0.2 * slope / np.sqrt(squares[0]) - 1e-5 * model.weights
            joined = np.flatnonzero(rows[1:] == rows[:-1])
            seen = np.zeros((k, k), np.float32)
            np.add.at(seen, (truth[chosen][joined], truth[chosen][joined + 1]), 1)
            slope = seen - expected_moves(model, ahead, share, rows)
            squares[1] += slope**2
            model.moves[:] += 0.2 * slope / np.sqrt(squares[1])
    return model
