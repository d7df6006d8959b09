"""Near-duplicate documents from bottom-k sketches of their word shingles.

A document is the set of its distinct shingles (runs of ``width`` words, A-Z lower-cased; the whole
text where it has fewer words).  Two documents are linked when the exact Jaccard similarity of their
sets is at least ``percent``; a component is everything that links reach, named by its smallest id.

One hash function orders all shingles, and a document's sketch is its ``k`` smallest hashes.

* Documents with equal sets form a class, found by a group-by; only classes are compared.
* Similar documents share most of their sketches, so they share a value among the rarest few of each.
  Those values make inverted lists.  Values that very many documents hold, such as boilerplate, are
  rare in no sketch and make no list.
* A list pairs its members with one pivot, never with each other.  The sketch of a pair's union
  estimates its similarity and drops clear misses; the full sets of both texts decide.
* Lists whose members are then still in different components are merged where they overlap much.  Their
  members meet in blocks, where a matrix product counts what their full sets share.  Of the links found a
  spanning forest leaves the block.

A null or blank text has an empty set, forms its own component and is kept.  Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.bytesops import LOWER, mix, shingles, slices
from hydrolake.operators.components import components
from hydrolake.session import stored

SKETCH = 64
BLOCK = 512
COLUMNS = 2048  # of the matrix that counts shared shingles, at a time
DEVIATIONS = 5  # below the expected overlap of two sketches; a true pair falls outside about once in a million


def linked_documents(docs: DataFrame, width: int = 5, percent: int = 80, k: int = SKETCH) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id, kept`` (kept: it names its component)."""
    texts = docs.select("doc_id", "text")
    sketched = stored(_sketches(texts, width, k), "sketches")
    classes = stored(
        sketched.where("n_shingles > 0")
        .groupBy("first", "second", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")),
        "classes",
    )
    lists = stored(_inverted_lists(classes, percent, k), "lists")
    links = _links(texts, classes, lists, width, percent, k)
    reached = classes.join(components(links), "id", "left").select(
        "first", "second", "n_shingles", F.coalesce("component", "id").alias("component_id"), "id", "copies"
    )
    moved = reached.where("copies > 1 or component_id <> id").drop("id", "copies")
    return (
        sketched.drop("sketch")
        .join(moved, ["first", "second", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _overlap(percent: int, k: int) -> int:
    """Values that the sketches of a pair at the threshold share at least."""
    t = percent / 100
    return max(1, math.floor(k * t - DEVIATIONS * math.sqrt(k * t * (1 - t))))


def _sketches(texts: DataFrame, width: int, k: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for s in slices(batch.column("text")):
                hashes, borders = shingles(LOWER[s.data], s.borders, width)
                sets = [np.unique(hashes[a:b]) for a, b in zip(borders, borders[1:])]
                sizes = np.array([len(x) for x in sets])
                sums = [(x.sum(), mix(x).sum()) if len(x) else (0, 0) for x in sets]
                kept = np.minimum(sizes, k)
                values = np.concatenate([x[:k] for x in sets]).astype(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept)), pa.int32()), pa.array(values))
                first, second = np.array(sums, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids[s.first : s.last], pa.array(sizes, pa.int64()), pa.array(first), pa.array(second), lists],
                    ["doc_id", "n_shingles", "first", "second", "sketch"],
                )

    schema = "doc_id long, n_shingles long, first long, second long, sketch array<long>"
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def _inverted_lists(classes: DataFrame, percent: int, k: int) -> DataFrame:
    """``(value, id)``: each class under the rarest values of its sketch that other classes hold too."""
    values = classes.select("id", F.least("n_shingles", F.lit(k)).alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    # A set of up to this size meets only partners whose sketches are whole too.
    whole = k * percent // 100
    least = F.when(F.col("size") <= whole, F.ceil(F.col("size") * percent / 100)).otherwise(
        F.lit(_overlap(percent, k))
    )
    return (
        values.join(shared, "value")
        .groupBy("id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("held"))
        # Values held by no other class are the rarest, and take the first places.
        .withColumn("places", (F.col("size") - least + 1 - (F.col("size") - F.size("held"))).cast("int"))
        .where("places > 0")
        .select("id", F.explode(F.slice("held", F.lit(1), F.col("places"))).alias("entry"))
        .select("entry.value", "id")
    )


def _links(texts: DataFrame, classes: DataFrame, lists: DataFrame, width: int, percent: int, k: int) -> DataFrame:
    ranked = lists.join(classes.select("id", "copies"), "id")
    pivots = ranked.groupBy("value").agg(
        F.max(F.struct("copies", (-F.col("id")).alias("minus"))).alias("top"), F.count("*").alias("members")
    )
    pairs = (
        lists.join(pivots.where("members > 1"), "value")
        .select(F.least("id", -F.col("top.minus")).alias("a"), F.greatest("id", -F.col("top.minus")).alias("b"))
        .where("a <> b")
        .distinct()
    )
    links = stored(_verified(_likely(pairs, classes, percent, k), texts, width, percent), "links")
    placed = lists.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = (
        placed.groupBy("value")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("hub"), F.count("*").alias("members"))
        .where("low < high and members > 2")  # a list of two has been decided
        .select("value", "members", "hub")
    )
    merged = stored(_merged(stored(placed.join(split, "value"), "open-lists")), "merged-lists")
    return links.union(stored(_links_in_blocks(merged, texts, width, percent), "links"))


def _likely(pairs: DataFrame, classes: DataFrame, percent: int, k: int) -> DataFrame:
    """Pairs whose sizes allow the threshold and whose union sketch does not speak against it."""
    t = percent / 100
    side = lambda name: classes.select(
        F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}")
    )
    union = F.slice(F.sort_array(F.array_union("s_a", "s_b")), 1, k)
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .withColumn("union", union)
        .withColumn("shared", F.size(F.array_intersect(F.array_intersect("union", "s_a"), "s_b")))
        .where(F.col("shared") >= F.size("union") * t - DEVIATIONS * F.sqrt(F.size("union") * t * (1 - t)))
        .select("a", "b")
    )


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: list[list[np.ndarray]] = []
            for name in ("text_a", "text_b"):
                sets.append([])
                for s in slices(batch.column(name)):
                    hashes, borders = shingles(LOWER[s.data], s.borders, width)
                    sets[-1] += [np.unique(hashes[a:b]) for a, b in zip(borders, borders[1:])]
            hit = []
            for x, y in zip(*sets):
                both = len(np.intersect1d(x, y, assume_unique=True))
                hit.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(hit, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = texts.join(needed, "doc_id")
    return (
        pairs.join(found.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(found.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(check, "a long, b long")
    )


def _merged(lists: DataFrame) -> DataFrame:
    """Lists that overlap, as one list where that has fewer pairs than they have together.

    Near copies of one text share many values, so nearly the same members stand in many lists.
    """
    grouped = lists.join(components(lists.select(F.col("id").alias("a"), F.col("hub").alias("b"))).toDF("id", "cluster"), "id")
    apart = grouped.groupBy("cluster").agg(F.sum(F.col("members").cast("double")).alias("pairs"))
    together = grouped.select("cluster", "id").distinct().groupBy("cluster").agg(F.count("*").alias("size"))
    smaller = together.join(apart, "cluster").where(F.col("size").cast("double") * F.col("size") <= F.col("pairs")).select("cluster", "size")
    dealt = grouped.join(smaller, "cluster", "left")
    return dealt.select(
        F.when(F.col("size").isNotNull(), F.col("cluster")).otherwise(F.col("value")).alias("value"),
        F.col("size").isNotNull().alias("together"),
        "id",
        "component",
        F.coalesce("size", "members").alias("members"),
    ).distinct()


def _links_in_blocks(lists: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between different components within a list, as few as keep the same documents connected.

    A list's members are dealt into blocks of about ``BLOCK``; every two blocks meet in one group, which
    holds the members' full sets.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in slices(batch.column("text")):
                hashes, borders = shingles(LOWER[s.data], s.borders, width)
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(borders, borders[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[s.first : s.last], pa.array(sets, pa.binary())], ["id", "hashes"]
                )

    def meet(rows: pa.Table) -> pa.Table:
        ids, parts, own = (rows.column(c).to_numpy() for c in ("id", "component", "own"))
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("hashes").to_pylist()]
        near = _similar(sets, own, percent) & (parts[:, None] != parts[None, :])
        a, b = _forest(near)
        return pa.table({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])})

    needed = lists.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(
        texts.join(needed, "doc_id").select(F.col("doc_id").alias("id"), "text").mapInArrow(collect, "id long, hashes binary"),
        "sets",
    )
    blocks = F.ceil(F.col("members") / BLOCK)
    return (
        lists.withColumn("own", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
        .join(sets, "id")
        .select("value", "together", "x", "y", "own", "id", "component", "hashes")
        .groupBy("value", "together", "x", "y")
        .applyInArrow(meet, "a long, b long")
        .distinct()
    )


def _similar(sets: list[np.ndarray], own: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of the two blocks reach the threshold; within a block only where there is just one."""
    sizes = np.array([len(x) for x in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    columns, held = np.cumsum(counts > 1) - 1, counts[codes] > 1
    owners, codes = np.repeat(np.arange(len(sets)), sizes)[held], columns[codes[held]]
    order = np.argsort(codes, kind="stable")
    owners, codes = owners[order], codes[order]
    left = own == own.min()
    right = left if left.all() else ~left
    both = np.zeros((int(left.sum()), int(right.sum())), np.float32)
    for start in range(0, int((counts > 1).sum()), COLUMNS):
        part = slice(*np.searchsorted(codes, [start, start + COLUMNS]))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owners[part], codes[part] - start] = 1
        both += has[left] @ has[right].T
    near = np.zeros((len(sets), len(sets)), bool)
    union = sizes[left][:, None] + sizes[right][None, :] - both
    near[np.ix_(left, right)] = 100 * both.astype(np.int64) >= percent * union.astype(np.int64)
    return near | near.T


def _forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a spanning forest of the graph that ``near`` describes."""
    left, ends = near.any(axis=1), ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
    while left.any():
        front = np.flatnonzero(left)[:1]
        left[front] = False
        while len(front):
            reach = near[front] & left
            new = np.flatnonzero(reach.any(axis=0))
            ends[0].append(front[reach[:, new].argmax(axis=0)])
            ends[1].append(new)
            left[new] = False
            front = new
    return np.concatenate(ends[0]), np.concatenate(ends[1])
