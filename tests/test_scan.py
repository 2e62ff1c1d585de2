"""The scan statistic against trying every cylinder on a small cube."""

import math
import random
from itertools import product

import pytest

from hotcube.operators.scan import best_cylinders, without_overlaps


def covered(x, y, r):
    return {(x + dx, y + dy) for dx, dy in product(range(-r, r + 1), repeat=2) if dx * dx + dy * dy <= r * r}


def plain_scan(cube, slices):
    cube = {k: n for k, n in cube.items() if 0 <= k[2] < slices}
    total, places = sum(cube.values()), {k[:2] for k in cube}
    always = {p: sum(n for k, n in cube.items() if k[:2] == p) for p in places}
    days = [sum(n for k, n in cube.items() if k[2] == t) for t in range(slices)]
    spans = [(a, b) for a in range(slices) for b in range(a, min(a + 7, slices))]
    least = math.log(20 * len(places) * 6 * len(spans))
    events = []
    for x, y in places:
        best = None
        for r in range(6):
            disc = covered(x, y, r) & places
            usual = sum(always[p] for p in disc)
            inside = [sum(cube.get((*p, t), 0) for p in disc) for t in range(slices)]
            for a, b in spans:
                seen, expected = sum(inside[a : b + 1]), usual * sum(days[a : b + 1]) / total
                if seen > expected:
                    rest = (total - seen) * math.log((total - seen) / (total - expected)) if seen < total else 0
                    found = (-(seen * math.log(seen / expected) + rest), r, b - a, a, b, seen, expected)
                    best = min(best or found, found)
        if best and -best[0] >= least:
            events.append((best[0], y, x, *best[1:]))
    reported, taken = [], set()
    for llr, y, x, r, _, a, b, seen, expected in sorted(events):
        cells = {(*p, t) for p in covered(x, y, r) for t in range(a, b + 1)}
        if not cells & taken:
            taken |= cells
            reported.append((x, y, r, a, b, seen, expected, -llr))
    return len(events), reported


@pytest.mark.parametrize("seed", [1, 2])
def test_scan_equals_trying_all_cylinders(spark, seed):
    draw = random.Random(seed)
    slices = 15
    cube = {(draw.randrange(14), draw.randrange(10), draw.randrange(-1, slices + 1)): draw.randrange(1, 5) for _ in range(700)}
    for x, y, t, size in ((3, 3, 2, 40), (4, 4, 3, 30), (10, 7, 9, 25), (11, 7, 10, 33), (13, 0, 14, 60)):
        cube[(x, y, t)] = size + draw.randrange(9)
    frame = spark.createDataFrame([(*k, n) for k, n in cube.items()], "x bigint, y bigint, t bigint, n bigint")
    events = best_cylinders(frame, slices)
    n_events, want = plain_scan(cube, slices)
    assert events.count() == n_events > len(want) > 1
    got = [tuple(r) for r in without_overlaps(events).collect()]
    assert [r[:6] for r in got] == [r[:6] for r in want]
    assert [r[6:] for r in got] == [pytest.approx(r[6:]) for r in want]


def test_no_events(spark):
    frame = spark.createDataFrame([(1, 1, t, 2) for t in range(5)], "x bigint, y bigint, t bigint, n bigint")
    assert without_overlaps(best_cylinders(frame, 5)).count() == 0
    assert without_overlaps(best_cylinders(frame.limit(0), 5)).count() == 0
