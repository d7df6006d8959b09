"""Repairs against all edit sequences up to a length; the dialogues are made up for the test."""

import itertools
import random
import re

from hydrolake.llm.dialogue_repair import cheapest_edits, diagnosed, repair_plans, repaired_turns, turns_left

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(codes: str) -> tuple[int, str]:
    """Cheapest edits by trying all sound dialogues up to a length and every way to line the turns up with them."""
    best = (10**9, "")
    for size in range(0, 2 * len(codes) + 3):
        for target in {"ua" * (size // 2) if size % 2 == 0 else "s" + "ua" * (size // 2)}:
            if not SOUND.fullmatch(target):
                continue
            ways = {(0, 0): (0, "")}  # turns read and written: least price and names
            for i, j in itertools.product(range(len(codes) + 1), range(len(target) + 1)):
                found = []
                if j and target[j - 1] != "s" and (i, j - 1) in ways:
                    found.append((ways[i, j - 1][0] + 2, ways[i, j - 1][1], "I"))
                if i and (i - 1, j) in ways:
                    found.append((ways[i - 1, j][0] + 3, ways[i - 1, j][1], "D"))
                if i and j and (i - 1, j - 1) in ways and codes[i - 1] != "x":
                    price, names = ways[i - 1, j - 1]
                    price += codes[i - 1].isupper()
                    if codes[i - 1].lower() == target[j - 1]:
                        found.append((price, names, "K"))
                    if target[j - 1] != "s":
                        found.append((price + 2, names, "R"))
                if found:
                    cheapest = min(p for p, _, _ in found)
                    ways[i, j] = (cheapest, sorted({n + x for p, names, x in found if p == cheapest for n in ([names] if isinstance(names, str) else names)}))
            if (len(codes), len(target)) in ways:
                price, names = ways[len(codes), len(target)]
                best = min(best, (price, min([names] if isinstance(names, str) else names)))
    return best


def test_repairs_are_the_cheapest_and_read_first():
    short = [codes for size in range(4) for codes in itertools.product("suaAxo", repeat=size)]
    dice = random.Random(1)
    for codes in [*short, *[dice.choices("suaAUxo", k=dice.randint(4, 8)) for _ in range(300)]]:
        codes = "".join(codes)
        price, audit = cheapest_edits(codes)
        assert (price, audit) == plain_repair(codes), codes
        roles = "".join((role or codes[place - 1].lower())[0] for place, role in turns_left(codes, audit))
        assert SOUND.fullmatch(roles)


def test_a_long_dialogue_is_repaired_in_one_go():
    assert cheapest_edits("ua" * 20_000 + "u") == (2, "K" * 40_001 + "I")


def test_faults_plans_and_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Well"), (1, 3, "user", " \n"), (1, 3, "user", "Hi."),
        (2, None, None, "x."), (2, 5, "user", None), (3, 1, "system", "Be kind."), (3, 2, "user", "Why?"), (3, 2, "user", "Why?"), (3, 3, "assistant", "So!"),
    ]
    turns = diagnosed(spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, place string")).cache()
    faults = {(r.conv_id, r.place): r.fault for r in turns.collect()}
    assert faults == {(1, 1): None, (1, 2): "truncated", (1, 3): "blank", (1, 4): "duplicate", (2, 1): None, (2, 2): "blank",
                      (3, 1): None, (3, 2): None, (3, 3): "duplicate", (3, 4): None}
    plans = repair_plans(turns).cache()
    assert [tuple(r)[:8] for r in plans.orderBy("conv_id").collect()] == [
        (1, 1, 1, 1, 1, 1, 7, "KKDD"), (2, 0, 1, 0, 0, 1, 6, "DD"), (3, 0, 0, 1, 0, 1, 3, "KKDK")]
    left = repaired_turns(turns, plans).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.role, r.text) for r in left] == [
        (1, "user", "Hi."), (1, "assistant", "Well"), (3, "system", "Be kind."), (3, "user", "Why?"), (3, "assistant", "So!")]
    assert repair_plans(turns.limit(0)).isEmpty()
