"""Rule interval operators against brute-force pairwise checks on hand-built rules (made up for the test)."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from hydrolake import schemas as S
from hydrolake.operators import diagnostics
from tests.fixtures import dataset, level_row, station_row

BASE = dt.datetime(2025, 1, 1)


def random_rules(seed: int):
    rng = random.Random(seed)
    rows = []
    for sid in (1, 2, 3):
        starts = rng.sample(range(0, 40), 12)
        for s in starts:
            end = rng.choice([None, s + rng.randint(-3, 15), s + 1, s])
            rows.append((sid, BASE + dt.timedelta(hours=s), None if end is None else BASE + dt.timedelta(hours=end),
                         Decimal("1.000"), Decimal("2.000"), f"v{s}"))
    rows += rows[:5]  # exact repeats count once
    return rows


def brute_overlaps(rows):
    rules = [r for r in set(rows) if r[2] is None or r[2] > r[1]]
    out = set()
    for a, b in itertools.permutations(rules, 2):
        if a[0] == b[0] and a[1] < b[1] and (a[2] is None or b[1] < a[2]):
            out.add((a[0], a[1], a[2], b[1], b[2]))
    return out


def test_overlaps_match_brute_force(spark):
    for seed in range(3):
        rows = random_rules(seed)
        df = spark.createDataFrame(rows, S.STATION_RULE.schema)
        got = {tuple(r) for r in diagnostics.rule_overlaps(df).collect()}
        assert got == brute_overlaps(rows)
        assert len(got) > 0


def test_fanout_counts_started_rules(spark):
    rows = random_rules(7)
    levels = [level_row(i, sid, BASE + dt.timedelta(hours=h), "1.500")
              for i, (sid, h) in enumerate(itertools.product((1, 2, 3, 4), range(0, 45, 4)))]
    ds = dataset(spark, [station_row(s) for s in (1, 2, 3, 4)], rows, [], levels)
    got = {r.water_level_id: r.matching_rules for r in diagnostics.rule_fanout_levels(ds).collect()}
    expected = {}
    for lid, sid, t, *_ in levels:
        n = sum(1 for r in rows if r[0] == sid and r[1] <= t)
        if n > 1:
            expected[lid] = n
    assert got == expected
