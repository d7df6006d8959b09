"""SentencePiece ids against the library, and phrases against plain counts; the texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from hydrolake.llm import collocations as phrases
from hydrolake.llm.bytesops import slices
from hydrolake.llm.piece_tokens import PieceTable, _content, piece_ids, round_trips
from tests.conftest import sf_dir

SCHEMA = "doc_id long, text string, lang string, print string, rank int"


def test_ids_are_those_of_the_library():
    table = PieceTable(_content(None))
    bits = ["a", "b", "e", " ", "  ", "▁", "th", "é", "中", "\n", "\x00", "😀", "=", "==", "<0x41>", "</s>", "\t", "ing", ".”"]
    dice = random.Random(2)
    texts = ["".join(dice.choices(bits, k=dice.randint(0, 30))) for _ in range(5000)]
    texts += [c * n + end for c in " a=\n-" for n in (1, 15, 16, 17, 33, 70) for end in ("", "foo")]
    texts.append("".join(dice.choices("abcdefgh", k=100_000)))  # one word
    for text in texts:
        ids = table.encode(text)
        assert ids == table.model.encode(text)
        assert table.decode(ids) == table.model.decode(ids)


def test_all_documents_as_pieces(spark):
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet")
    model = PieceTable(_content(None)).model
    expected = {r.doc_id: model.encode(r.text or "") for r in docs.collect()}
    assert {r.doc_id: r.ids for r in piece_ids(docs, None).collect()} == expected
    assert {r.doc_id: r.n_tokens for r in round_trips(docs).collect()} == {i: len(ids) for i, ids in expected.items()}
    assert round_trips(docs.limit(0)).isEmpty() and piece_ids(docs.limit(0)).isEmpty()


def plain_collocations(rows, least, top):
    counts = {}
    for text, lang in rows:
        c = counts.setdefault(lang if lang is not None else "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            c[()] += len(words)
            c.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = set()
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if 2 <= len(p) <= 4 and a >= least}
        scored = []
        for p, a in frequent.items():
            if any(100 * b >= 80 * a for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))):
                continue
            score, _, left, right = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, p.decode(), -a, left, right, c[()], -score))
    return found


def test_phrases_equal_a_plain_count(spark):
    dice = random.Random(4)
    words = ["New", "York", "city", "of", "the", "é", "a\x0bb", "x" * 70, "Ünder", "..", "the,", "\t", " ", "sees\n"]
    rows = [(i, " ".join(dice.choices(words, k=dice.randint(0, 60))), dice.choice(["en", "de", None, "und"]), "clash", 1) for i in range(150)]
    rows += [(900, None, "en", None, None), (901, "", "xx", None, None), (902, "New York " * 3000, "en", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in phrases.collocations(docs, least=5, top=40).collect()}
    assert got == plain_collocations([r[1:3] for r in rows], 5, 40) and len(got) > 60
    assert phrases.collocations(docs.limit(0)).isEmpty()


def test_words_that_share_a_fingerprint_are_told_apart():
    s = next(slices(pa.array(["one two one twp", "two"])))
    w = phrases._words(s, np.zeros(2, np.uint64))
    told = phrases._told_apart(w, np.zeros(5, np.int64))
    assert told[0] == told[2] and told[1] == told[4] and len(set(told.tolist())) == 3


def test_sequences_that_share_a_fingerprint_are_grouped_by_their_words():
    words = [np.array([1, 2, 1, 2, 1]), np.array([5, 5, 5, 5, 6])]
    order, at = phrases._grouped(np.zeros(5, np.uint64), words)
    groups = [sorted(g.tolist()) for g in np.split(order, at[1:])]
    assert sorted(groups) == [[0, 2], [1, 3], [4]]


def test_phrases_are_cut_from_joined_words():
    s = next(slices(pa.array(["Été  \tà LA", "mer"])))
    w = phrases._words(s, np.zeros(2, np.uint64))
    text, places = phrases._joined(w)
    first = np.array([0, 1, 3])
    assert phrases._cut(text, places[first], places[first + 1] - 1).to_pylist() == ["Été", "à", "mer"]
    assert phrases._cut(text, places[first[:2]], places[first[:2] + 2] - 1).to_pylist() == ["Été à", "à la"]
