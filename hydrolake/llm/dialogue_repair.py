"""Repair of damaged dialogues by the cheapest edits that give user and assistant proper turns.

A sound dialogue is an optional system turn and then user and assistant turns in alternation, ending with the
assistant; an empty one is sound too.  Turns may be kept, given another role, deleted, or inserted, each at a price.

All ways to edit a dialogue form a lattice: how many turns are dealt with, and which role came last.  Dijkstra's
search runs from both ends of it at once and stops when no cheaper way and no further way of equal cost can
cross between the two searches.  Of all cheapest ways the one whose edits read first in the alphabet is taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.llm.wordlists import SPACES

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_PRICE = 1  # for a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}
# What may follow each last role (of a turn written so far, or none), and where a dialogue may end.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_GONE = "x"  # code of a turn that has to go; others are the role's initial, in upper case if truncated

Node = tuple[int, str]
Edge = tuple[Node, int, str]


def _onward(codes: str, node: Node) -> Iterator[Edge]:
    """Edits possible at a node: where they lead, their price and name."""
    at, last = node
    for role in _NEXT[last]:
        if role != "s":
            yield (at, role), PRICE[INSERT], INSERT
    if at == len(codes):
        return
    code = codes[at]
    yield (at + 1, last), PRICE[DELETE], DELETE
    if code != _GONE:
        cut = TRUNCATED_PRICE * code.isupper()
        for role in _NEXT[last]:
            if role == code.lower():
                yield (at + 1, role), PRICE[KEEP] + cut, KEEP
            if role != "s":
                yield (at + 1, role), PRICE[REROLE] + cut, REROLE


def _backward(codes: str, node: Node) -> Iterator[Edge]:
    """The same edges from their far end."""
    at, role = node
    for place in {at, max(at - 1, 0)}:
        for last in _NEXT:
            for to, price, name in _onward(codes, (place, last)):
                if to == node:
                    yield (place, last), price, name


@lru_cache(maxsize=100_000)  # most dialogues of a corpus look like many others
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Price and names of the edits that repair a dialogue, given one code per turn."""
    ends = [(len(codes), last) for last in _ENDS]
    reached: tuple[dict[Node, int], dict[Node, int]] = ({(0, ""): 0}, dict.fromkeys(ends, 0))
    heaps = [[(0, (0, ""))], [(0, end) for end in ends]]
    settled: tuple[dict[Node, int], dict[Node, int]] = ({}, {})
    steps, best = (_onward, _backward), float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        price, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = price
        if node in reached[1 - side]:
            best = min(best, price + reached[1 - side][node])
        for to, more, _ in steps[side](codes, node):
            if price + more < reached[side].get(to, float("inf")):
                reached[side][to] = price + more
                heapq.heappush(heaps[side], (price + more, to))
    return int(best), _first_audit(codes, int(best), *settled)


def _first_audit(codes: str, best: int, ahead: dict[Node, int], behind: dict[Node, int]) -> str:
    """The alphabetically first names among the ways of price ``best``.

    Every node of such a way is settled from one side at least.  Those settled from the start only lead on if a
    cheapest edge takes them to one settled from the end.
    """
    behind = dict.fromkeys(((len(codes), last) for last in _ENDS), 0) | behind
    leads = {node for node in ahead if node in behind and ahead[node] + behind[node] == best}

    def on_the_way(price: int, to: Node) -> bool:
        return to in leads and ahead[to] == price or to in behind and price + behind[to] == best

    for node in sorted(ahead, key=lambda n: (-ahead[n], -n[0])):
        if any(on_the_way(ahead[node] + more, to) for to, more, _ in _onward(codes, node)):
            leads.add(node)
    audit, front = [], {((0, ""), 0)}
    while not any(node[0] == len(codes) and node[1] in _ENDS and price == best for node, price in front):
        edges = [(name, to, price + more) for node, price in front for to, more, name in _onward(codes, node) if on_the_way(price + more, to)]
        first = min(name for name, _, _ in edges)
        audit.append(first)
        front = {(to, price) for name, to, price in edges if name == first}
    return "".join(audit)


def turns_left(codes: str, audit: str) -> list[tuple[int | None, str | None]]:
    """Of each turn that the edits leave: its old place, from 1 (none if inserted), and its new role (none if kept)."""
    left, at, last = [], 0, ""
    for name in audit:
        at += name != INSERT
        if name != DELETE:
            last = codes[at - 1].lower() if name == KEEP else _NEXT[last][-1]
            left.append((None if name == INSERT else at, None if name == KEEP else ROLES[last]))
    return left


def diagnosed(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each turn's ``place`` in its conversation, from 1, and its ``fault``.

    The first that applies: ``blank`` without a character other than white space, ``duplicate`` of an earlier role and
    text, ``truncated`` if the last such character is none of ``. ! ?``.  Turns go by number, those without one first, and
    then by role and text.  Nulls in role and text count as one space.  Extra columns are dropped.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(by_turn))
    said = F.btrim("text", F.lit(SPACES))
    earlier = F.col("place") > F.min("place").over(Window.partitionBy("conv_id", "role", "text"))
    fault = F.when(said == "", "blank").when(earlier, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    return placed.withColumn("fault", fault)


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation of ``diagnosed`` turns: ``gaps, blank, duplicate, truncated, illegal, cost, audit, edits``.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours whose roles may not follow each
    other.  ``edits`` lists the turns that stay or are new, as ``turns_left`` does.  A conversation is reduced to one
    letter per turn before it is repaired; the time grows with its length.
    """
    code = (F.when(F.col("fault").isin("blank", "duplicate"), _GONE)
            .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))
    role = F.left("role", F.lit(1))
    pair = F.concat(F.lag(role).over(Window.partitionBy("conv_id").orderBy("place")), role)
    # Roles other than the known ones share a letter that nothing keeps.
    rows = turns.withColumns({"initial": F.when(role.isin("s", "u", "a"), role).otherwise("o"), "pair": pair})
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    span = F.max("turn").cast("long") - F.min("turn") + 1 - F.count_distinct("turn")
    codes = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", code.alias("code")))), lambda x: x.code), "")
    plans = rows.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *map(count, ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"), codes.alias("codes"))

    @F.pandas_udf("cost long, audit string, edits array<struct<place: int, role: string>>")
    def repair(codes: pd.Series) -> pd.DataFrame:
        found = [(*cheapest_edits(c), c) for c in codes]
        return pd.DataFrame({
            "cost": [cost for cost, _, _ in found],
            "audit": [audit for _, audit, _ in found],
            "edits": [[{"place": p, "role": r} for p, r in turns_left(c, audit)] for _, audit, c in found],
        })

    return plans.withColumn("repair", repair("codes")).select("*", "repair.*").drop("codes", "repair")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the conversations after their edits; an inserted turn has an empty text."""
    left = plans.select("conv_id", F.posexplode("edits").alias("position", "edit")).select(
        "conv_id", "position", "edit.place", F.col("edit.role").alias("new_role"))
    return left.join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
