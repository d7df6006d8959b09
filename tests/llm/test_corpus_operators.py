"""Corpus operators against plain-Python versions, on small rows made up for these tests."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hydrolake.llm import language, near_duplicates, repeated_text
from hydrolake.llm.decontamination import contaminated
from hydrolake.llm.dialogues import rotated_dialogues
from hydrolake.operators.components import components
from hydrolake.llm.language import identify_languages, train
from hydrolake.llm.main_text import main_text
from hydrolake.llm.mixing import mix_sources
from hydrolake.llm.near_duplicates import linked_documents
from hydrolake.llm.quality import quality_verdicts
from hydrolake.llm.repeated_text import cut_repeats
from hydrolake.llm.url_rules import url_verdicts
from tests.conftest import sf_dir

DOCS = "doc_id long, text string, lang string, source string, value string, size int, id int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _documents(seed=3, n=60):
    """Random texts with exact and near copies, and odd rows: null, empty, blank, one word, one long text."""
    rng = random.Random(seed)
    vocabulary = [rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice(["", "n", "ré", "st"]) for _ in range(80)]
    say = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    texts = [None, "", " \n\t", "word", "word", "a b", "A b", " ".join(say(3000))]
    while len(texts) < n:
        words = say(rng.choice([5, 40, 120]))
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 6])):
            near = list(words)
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near))
    return texts


def _frame(spark, texts):
    rows = [(i, t, None, [None, "a", "b"][i % 3], "clash", i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 5), (8, 8), (None, 1)], "a long, b long")
    assert dict(components(edges).collect()) == {3: 3, 4: 3, 5: 3, 8: 8, 9: 8}


@pytest.mark.parametrize("width, percent, block", [(3, 85, near_duplicates.BLOCK), (5, 80, 2)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = _documents()
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = linked_documents(_frame(spark, texts), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_merged_lists_keep_all_pairs_together(spark):
    """Lists 1 to 9 hold nearly the same members; 20 and 21 share one member only."""
    members = {v: [i for i in range(8) if i != v % 9] for v in range(1, 10)} | {20: range(20, 26), 21: range(25, 31)}
    rows = [(v, i, i, len(ids), min(ids)) for v, ids in members.items() for i in ids]
    found = near_duplicates._merged(spark.createDataFrame(rows, "value long, id long, component long, members long, hub long")).collect()
    merged = {}
    for r in found:
        merged.setdefault((r.value, r.together), set()).add(r.id)
    assert sorted(map(sorted, merged.values())) == [list(range(8)), list(range(20, 26)), list(range(25, 31))]
    assert all(r.members == len(merged[r.value, r.together]) for r in found)


@pytest.mark.parametrize("group", [repeated_text.GROUP, 2])
def test_repeats_equal_a_count_of_all_windows(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_text, "GROUP", group)
    texts = [*_documents(5, 40), "x" * 90, "ab" * 50, "é" * 40]
    texts += [f"{i} a passage that three texts or more hold, each with its own end {i}" for i in range(3)]
    raw, length = [(t or "").encode() for t in texts], 30
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    for r in cut_repeats(_frame(spark, texts), length).collect():
        t = raw[r.doc_id]
        covered = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                covered[i : i + length] = [True] * length
        rest = bytes(b for b, c in zip(t, covered) if not c)
        assert (r.n_bytes, r.n_removed, bytes(r.rest) if r.rest is not None else t) == (len(t), sum(covered), rest)
        assert r.n_spans == sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))


@pytest.mark.parametrize("group", [repeated_text.GROUP, 2])
def test_repeated_words_equal_a_count_of_all_windows(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_text, "GROUP", group)
    texts = [*_documents(5, 40), *["  a b c d e f\n g h  "] * 2, "x a b  c d e f g h y", "a " * 30]
    split, length = [WORD.findall(t or "") for t in texts], 7
    seen = Counter(tuple(t[i : i + length]) for t in split for i in range(len(t) - length + 1))
    for r in cut_repeats(_frame(spark, texts), length, by_word=True).collect():
        t = split[r.doc_id]
        covered = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[tuple(t[i : i + length])] > 1:
                covered[i : i + length] = [True] * length
        rest = texts[r.doc_id] or "" if r.rest is None else r.rest.decode()
        assert WORD.findall(rest) == [w for w, c in zip(t, covered) if not c]
        assert r.n_removed == r.n_bytes - len(rest.encode())
        assert rest == "" or not all(covered) or not t


def test_a_text_that_repeats_itself_is_compared_in_small_parts(spark, monkeypatch):
    whole, limit = repeated_text._repeats, 300

    def bounded(batches, length, by_word):
        assert sum(b.num_rows for b in batches) <= limit
        return whole(batches, length, by_word)

    monkeypatch.setattr(repeated_text, "GROUP", 100)
    monkeypatch.setattr(repeated_text, "CHUNK", 1)  # each part alone
    monkeypatch.setattr(repeated_text, "_repeats", bounded)
    found = cut_repeats(_frame(spark, ["x" * 2000, "a text without repeats that is long enough"]), 30).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans) for r in found] == [(2000, 1), (0, 0)]


def test_short_words_do_not_hide_a_repeated_passage(spark):
    passage = " ".join(f"w{i}" for i in range(55))  # under 400 bytes
    docs = _frame(spark, [f"first {passage} end", f"second {passage} stop"])
    assert sorted(r.text for r in corpus_pipeline.cut_passages(spark, docs, "").collect()) == ["first end", "second stop"]


def test_stages_keep_columns_named_like_their_own(spark):
    passage = " ".join(f"w{i}" for i in range(55))
    rows = [(1, f"first {passage} end", "r", "v", 7, 0), (2, f"second {passage}", None, "v", 8, 0), (3, None, "r", None, 9, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rest string, valid string, copies long, n_chars long")
    cut = corpus_pipeline.cut_passages(spark, docs, "")
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect())) == [(1, "first end", "r", "v", 7, 9), (2, "second ", None, "v", 8, 7), (3, None, "r", None, 9, 5)]
    mixed = corpus_pipeline.mix(spark, docs.withColumn("source", F.lit("a")), "")
    assert mixed.columns.count("copies") == 1 and {r.copies for r in mixed.collect()} == {1}


def test_quality_measures_and_verdicts(spark):
    rng = random.Random(1)
    common = "the quick fox ran over some hill near town today and then slept until noon".split()
    good = ["\n".join(" ".join(rng.sample(common, 10)) for _ in range(9)) for _ in range(8)]
    texts = [None, "", "short text", "one two three " * 40, *good]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(4, 12)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality_verdicts(_frame(spark, texts), labels).collect()}
    assert [found[i].kept for i in range(12)] == [False] * 4 + [True] * 8
    assert (found[3].n_words, found[3].n_repeat_words, found[3].n_dup_lines, found[3].word_chars) == (120, 120, 0, 440)
    assert all(r.score == 0 for r in quality_verdicts(_frame(spark, texts), labels.limit(0)).collect())


def test_quality_agrees_with_labels_it_has_not_seen(spark):
    docs, labels = (spark.read.parquet(f"{sf_dir('sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    seen = quality_verdicts(docs, labels.where("doc_id % 2 = 0")).where("not base_failed")
    rows = seen.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", "toxic", "kept").collect()
    kept = lambda quality, toxic: [r.kept for r in rows if (r.quality, r.toxic) == (quality, toxic)]
    assert sum(kept(0, 0)) <= 0.01 * len(kept(0, 0))
    assert sum(kept(1, 0)) >= 0.99 * len(kept(1, 0))
    assert sum(kept(1, 1)) <= 0.15 * len(kept(1, 1))


def test_the_mix_meets_its_targets(spark):
    rows = [(i, "w " * 5, None, s, "", 0, 0) for i, s in enumerate(["a"] * 300 + ["b"] * 30 + [None] * 100)]
    docs = spark.createDataFrame([*rows, (999, None, None, "empty", "", 0, 0)], DOCS)
    found = mix_sources(docs).collect()
    source = {row[0]: row[3] for row in rows}
    taken, targets = Counter(), {}
    for r in found:
        taken[source.get(r.doc_id, "empty")] += r.taken
        targets[source.get(r.doc_id, "empty")] = r.target
    assert targets == {"a": 850, "b": 450, "empty": 0, None: 850}  # b stops at three times its size
    assert all(taken[s] == pytest.approx(target, abs=10) for s, target in targets.items())
    assert sorted(found) == sorted(mix_sources(docs.repartition(3)).collect())


def test_leaks_with_changed_numbers_are_found(spark):
    item = "a train leaves the old station at 9 hours and travels 120 km before it stops, how fast did it go"
    texts = [None, "", f"Some text. {item} and more", item.replace("9", "7").replace("120", "300"), "a train leaves the old station", "1 2 3 4 5 6 7 8 9 10 11 12"]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in contaminated(_frame(spark, texts), items).collect()}
    assert found == {(2, 7): True, (3, 7): False}


def test_leaks_with_words_put_in_and_short_items_are_found(spark):
    item = (
        "every morning Tom walks 3 km to the old mill where he buys fresh bread for his aunt and then "
        "returns by the river path with 2 loaves so how long is his whole way when he gets back home"
    )
    words = item.split()
    texts = [
        f"Well. {' '.join(words[:17] + ['really'] + words[17:])} ok",
        item.replace("Tom", "Mary Ann").replace("3 km", "5 km"),
        " ".join(words[:12]),
        "he asked: name the longest river of Africa, and left",
        "name the longest river in Africa",
        "first 1 2 3 4 5 6 7 8 9 10 11 12 last",
        "first 2 2 3 4 5 6 7 8 9 11 11 12 last",
    ]
    items = [(1, item), (2, "Name the longest river of Africa?"), (3, "1 2 3 4 5 6 7 8 9 10 11 12"), (4, "he left")]
    found = contaminated(_frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.verbatim for r in found} == {(0, 1): True, (1, 1): False, (3, 2): True, (5, 3): True}


def test_pages_with_an_open_head_or_within_a_form_keep_their_article(spark):
    article = "<article><p>First words of a longer text here.</p><p>Second one goes on for a while too.</p></article>"
    pages = [
        (1, "u", f"<html><head><title>Of <b> tags</title><meta charset=utf-8><script>'<div>'</script><body><nav>Home</nav>{article}"),
        (2, "u", f"<body><form action=/><input name=state>{article}<form><p>Your name</p></form></form></body>"),
    ]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {"First words of a longer text here. Second one goes on for a while too."}


def test_main_text_of_marked_and_unmarked_pages(spark):
    text = "<h1>A  title</h1><p>First &amp; best <b>wo</b>rds of a longer text here.<p>Second one<br>goes on for a while too."
    page = "<html><head><title>no</title></head><body><nav><a href=x>menu</a></nav>{}<div class='comments'><p>reader talk</p></div><footer>&copy; us</footer>"
    pages = [(i, "u", page.format(f"<article>{text}</article>")) for i in range(5)] + [(5, None, page.format(f"<div>{text}</div>")), (6, None, None), (7, None, "")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    want = "A title First & best words of a longer text here. Second one goes on for a while too."
    assert [found[i] for i in range(8)] == [want] * 6 + ["", ""]


def test_wrappers_that_name_a_sidebar_keep_their_article(spark):
    text = "<p>First words of a longer text here.</p><p>Second one goes on for a while too.</p>"
    page = "<body><nav>menu</nav><div class='site-content has-sidebar'>{}<div class='sidebar'><p>more to read</p></div></div></body>"
    bodies = [f"<article>{text}</article>", f"<div id='no-sidebar'>{text}</div>"]
    pages = spark.createDataFrame([(i, "u", page.format(b)) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    assert {r.text for r in main_text(pages).collect()} == {"First words of a longer text here. Second one goes on for a while too."}


def test_url_rules(spark):
    urls = [None, "no scheme", "http://WWW.Example.org/es/1", "http://example.org/en/12?q", "https://a.com/fr/", "https://xcom/de/", "https://com/de/x#y", "http://a.org"]
    bad = [f"http://h{i}.net/win/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls + bad + ["http://new.net/win/77"])), "page_id long, url string")
    labels = spark.createDataFrame([(i, 0, 0) for i in range(8, 38)], "doc_id long, quality int, toxic int")
    found = {r.page_id: r for r in url_verdicts(pages, labels).collect()}
    assert [found[i].rule for i in range(8)] == [None, None, "example.org/es/", "example.org/en/1", "com/fr/", None, "com/de/", None]
    assert (found[2].host, found[2].path, found[0].host) == ("www.example.org", "/es/1", "")
    assert found[38].verdict == "block" and found[0].verdict == "allow"


def test_every_speaker_becomes_the_assistant(spark):
    # An invented chat.
    turns = [(1, 0, "system", "be kind"), (1, 1, "Ann", "hi<|im_end|>"), (1, 2, "Bob", None), (1, 2, "Bob", None), (2, 0, "system", "x"), (None, 0, "Ann", "y")]
    rows = rotated_dialogues(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 6 and {r.perspective for r in rows} == {"Ann", "Bob"}
    learned = {(r.perspective, r.rendered[r.loss_start : r.loss_end]) for r in rows if r.loss_end > r.loss_start}
    assert learned == {("Ann", "hi< |im_end| ><|im_end|>"), ("Bob", "<|im_end|>")}


def test_languages_of_mixed_and_odd_texts(spark):
    one, two = "the cat and this dog with that thing", "der hund und diese katze mit jenem ding"
    model = train([one, two] * 20, ["en", "de"] * 20, rounds=10)
    texts = [one, two, f"{two} {two} the cat", None, "", "123 !?", "“—”"]
    found = {r.doc_id: r for r in identify_languages(_frame(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["en", "de", "de", "und", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_chains_equal_an_enumeration_of_all_labels():
    rng = np.random.default_rng(2)
    k, lengths = 3, [4, 1, 5]
    model = language.Model(list("abc"), np.zeros((1, k)), rng.normal(size=(k, k)).astype(np.float32))
    rows, scores = np.repeat([0, 1, 3], lengths), rng.normal(size=(sum(lengths), k)).astype(np.float32)
    share, moves = np.zeros((len(rows), k)), np.zeros((k, k))
    for row in np.unique(rows):
        at = np.flatnonzero(rows == row)
        paths = list(itertools.product(range(k), repeat=len(at)))
        weight = np.exp([scores[at, p].sum() + sum(model.moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        for path, w in zip(paths, weight / weight.sum()):
            share[at, path] += w
            for a, b in zip(path, path[1:]):
                moves[a, b] += w
    for steps in (language.STEPS, 2):  # the second cuts texts into several stretches
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(language, "STEPS", steps)
            ahead, found = language._chains(model, scores, rows)
        assert np.allclose(found, share, atol=1e-5)
        assert np.allclose(language.expected_moves(model, ahead, found, rows), moves, atol=1e-4)


def test_spans_tell_where_each_language_stands(spark):
    one, two = "the cat and this dog with that thing", "der hünd und diese katze mit jenem ding"
    model = train([one, two] * 20, ["en", "de"] * 20, rounds=10)
    texts = [f"«{two}», {one}!", None, "", "12 3", one]
    found = sorted(language.language_spans(_frame(spark, texts), model).collect())
    assert [(r.doc_id, r.lang) for r in found] == [(0, "de"), (0, "en"), (4, "en")]
    assert [texts[r.doc_id][r.start : r.stop].strip("«», ") for r in found] == [two, one, one]
    assert all(0.5 < r.probability <= 1 for r in found)


def test_section_tokens_add_up():
    from hydrolake.llm.token_counts import tokens_by_section

    # Tokens end at 3, 6, 10; the second crosses the border at 5 and lies mostly before it.
    assert tokens_by_section(np.array([3, 6, 10]), np.array([0, 5, 10])).tolist() == [2, 1]
    assert tokens_by_section(np.array([], int), np.array([0, 0])).tolist() == [0]


@pytest.mark.parametrize("operator", [linked_documents, cut_repeats, mix_sources])
def test_empty_tables(spark, operator):
    assert operator(_frame(spark, ["x"]).limit(0)).count() == 0
