"""Gi* variants against the published golden values and a brute-force band join."""

import random

import pytest
from pyspark.sql import functions as F

from hotcube.operators.cube import population_moments, sample_moments
from hotcube.operators.gistar import POPULATION, gi_star, gi_star_dense, gi_star_sites
from hotcube.operators.neighbours import clipped_bounds, neighbour_pairs, neighbourhood_sums

# The 16 x 16 raster of the Gi* worked example (Chainey): row y, column x.
RASTER = """
1 1 1 5 0 0 0 1 0 0 0 0 0 0 3 2
0 3 0 0 6 1 0 1 1 0 0 0 0 0 1 3
5 0 0 0 0 1 9 5 0 0 3 0 0 1 0 1
1 4 0 2 0 5 0 0 0 1 1 0 0 0 0 2
1 0 2 3 0 3 6 0 1 2 0 0 0 1 5 0
3 5 0 4 0 0 0 2 1 2 1 1 0 0 1 0
0 0 1 1 8 1 6 6 2 2 0 1 0 1 2 0
0 2 2 2 4 6 12 9 2 2 3 6 2 0 0 2
0 0 3 8 5 1 2 1 1 1 5 0 0 0 2 2
1 2 4 2 1 0 1 0 1 3 0 0 2 3 0 2
4 4 1 0 0 1 1 1 0 2 1 4 2 1 6 4
1 1 0 0 0 0 0 0 1 4 5 2 2 6 1 0
0 0 0 2 0 0 1 0 2 6 1 3 0 4 0 0
1 1 0 0 0 0 0 0 0 2 0 0 13 0 0 0
0 0 0 1 1 0 0 0 1 4 6 0 2 0 0 0
0 8 2 6 0 0 0 4 3 1 4 7 0 0 0 0
"""


def raster_cube(spark):
    rows = []
    for y, line in enumerate(RASTER.strip().splitlines()):
        for x, v in enumerate(int(v) for v in line.split()):
            if v:
                rows.append((x, y, 0, v))
    return spark.createDataFrame(rows, "x bigint, y bigint, t bigint, n bigint")


def test_raster_checksums(spark):
    cube = raster_cube(spark)
    m = population_moments(cube).first()
    assert (m.n_cells, m.total, m.sum_sq) == (139, 394, 1846)


def test_dense_raster_golden_scores(spark):
    scored = {(r.x, r.y): r for r in gi_star_dense(spark, raster_cube(spark), 15, 15, 0).collect()}
    assert len(scored) == 256
    for (x, y), w_len, w_sum, z in (((7, 7), 9, 41, 4.178523), ((7, 15), 6, 8, -0.23129), ((0, 0), 4, 5, -0.26428)):
        r = scored[(x, y)]
        assert (r.w_len, r.w_sum) == (w_len, w_sum)
        assert r.z == pytest.approx(z, abs=1e-5)


def test_occupied_cells_only_scores(spark):
    scored = {(r.x, r.y): r.z for r in gi_star(raster_cube(spark)).collect()}
    assert scored[(7, 7)] == pytest.approx(2.314162, abs=1e-5)
    assert scored[(7, 15)] == pytest.approx(-0.127412, abs=1e-5)
    assert scored[(0, 0)] == pytest.approx(-0.886424, abs=1e-5)


SITE_VALUES = (-0.35, -1.62, -0.05, 1.86, 2.17, 1.67, 0.21, -1.03)


def test_sites_golden_scores(spark):
    sites = spark.createDataFrame(list(enumerate(SITE_VALUES)), "id bigint, value double")
    lists = {10: (4, 5), 20: (3, 4, 5), 30: (0, 3, 4, 5, 6)}
    edges = spark.createDataFrame(
        [(band, 4, nb) for band, nbs in lists.items() for nb in nbs] + [(10, 4, 5)],  # one repeated link
        "band int, id bigint, neighbour_id bigint",
    )
    got = {r.band: r.z for r in gi_star_sites(sites, edges, by=("band",)).collect()}
    assert got[10] == pytest.approx(1.8179, abs=1e-4)
    assert got[20] == pytest.approx(2.4078, abs=1e-4)
    assert got[30] == pytest.approx(1.9629, abs=1e-4)


def test_moment_golden_values(spark):
    ones = spark.createDataFrame([(v,) for v in range(1, 8)], "n bigint")
    m = population_moments(ones).first()
    assert (m.mean, m.sum_sq, m.variance) == (4.0, 140, 4.0)
    assert population_moments(spark.createDataFrame([(4,), (5,), (6,)], "n bigint")).first().sum_sq == 77
    reals = spark.createDataFrame([(v,) for v in SITE_VALUES], "value double")
    r = population_moments(reals, value="value", integral=False).first()
    assert (r.n_cells, r.mean, r.sum_sq, r.variance) == (
        8, pytest.approx(0.3575), pytest.approx(14.8118), pytest.approx(1.72366875)
    )


def test_empty_and_single_cubes(spark):
    empty = spark.createDataFrame([], "x bigint, y bigint, t bigint, n bigint")
    m = sample_moments(empty).first()
    assert (m.n_cells, m.mean, m.variance) == (0, None, None)
    p = population_moments(empty).first()
    assert (p.n_cells, p.total, p.sum_sq, p.mean, p.variance) == (0, 0, 0, None, None)
    assert gi_star(empty).count() == 0
    one = spark.createDataFrame([(1, 1, 1, 5)], "x bigint, y bigint, t bigint, n bigint")
    assert [r.z for r in gi_star(one).collect()] == [None]
    equal = spark.createDataFrame([(i * 5, 0, 0, 3) for i in range(4)], "x bigint, y bigint, t bigint, n bigint")
    assert {r.z for r in gi_star(equal).collect()} == {None}


def random_cube(spark, seed, cells=300, span=8):
    rng = random.Random(seed)
    keys = {(rng.randrange(span), rng.randrange(span), rng.randrange(-2, span)) for _ in range(cells)}
    rows = [(x, y, t, rng.randrange(1, 50)) for x, y, t in sorted(keys)]
    return rows, spark.createDataFrame(rows, "x bigint, y bigint, t bigint, n bigint")


@pytest.mark.parametrize("seed", [1, 2])
def test_neighbourhood_sums_equal_brute_force(spark, seed):
    rows, cube = random_cube(spark, seed)
    expected = {}
    for x, y, t, n in rows:
        nbs = [m for a, b, c, m in rows if abs(a - x) <= 1 and abs(b - y) <= 1 and abs(c - t) <= 1]
        expected[(x, y, t)] = (len(nbs), sum(nbs), sum(m * m for m in nbs))
    got = {(r.x, r.y, r.t): (r.w_len, r.w_sum, r.w_sum_sq) for r in neighbourhood_sums(cube).collect()}
    assert got == expected
    dense_like = {(r.x, r.y, r.t): (r.w_len, r.w_sum)
                  for r in neighbourhood_sums(cube, keep_empty=True).filter(F.col("n").isNotNull()).collect()}
    assert dense_like == {k: v[:2] for k, v in expected.items()}


def test_neighbour_pairs_are_symmetric_and_match_sums(spark):
    rows, cube = random_cube(spark, 3)
    pairs = [tuple(r) for r in neighbour_pairs(cube).collect()]
    ends = {(p[0], p[1], p[2], p[4], p[5], p[6]) for p in pairs}
    assert all((b0, b1, b2, a0, a1, a2) in ends for a0, a1, a2, b0, b1, b2 in ends)
    per_cell = {}
    for p in pairs:
        c = per_cell.setdefault(p[:3], [0, 0])
        c[0] += 1
        c[1] += p[7]
    sums = {(r.x, r.y, r.t): [r.w_len, r.w_sum] for r in neighbourhood_sums(cube).collect()}
    assert per_cell == sums
    assert all(1 <= v[0] <= 27 for v in sums.values())


def test_neighbours_across_the_borders_of_blocks(spark):
    # Blocks end at multiples of 16 places and 64 slices, below 0 too.
    rows = [(x, y, t, 1 + i) for i, (x, y, t) in enumerate(
        (x, y, t) for x in (-17, -16, -1, 0, 15, 16, 17) for y in (-1, 0, 15, 16) for t in (-65, -64, -1, 0, 62, 63, 64, 65))]
    cube = spark.createDataFrame(rows, "x bigint, y bigint, t bigint, n bigint")
    want = {(a, b) for a in rows for b in rows if all(abs(i - j) <= 1 for i, j in zip(a[:3], b[:3]))}
    pairs = [tuple(r) for r in neighbour_pairs(cube).collect()]
    assert len(pairs) == len(want) and {(p[:4], p[4:]) for p in pairs} == want
    sums = {(r.x, r.y, r.t): (r.w_len, r.w_sum) for r in neighbourhood_sums(cube).collect()}
    assert sums == {a[:3]: (len(near := [b[3] for c, b in want if c == a]), sum(near)) for a in rows}


def test_null_keys_count_in_moments_but_are_never_scored(spark):
    # A cell with unknown y counts in N and the mean but is nobody's neighbour.
    cube = spark.createDataFrame(
        [(1, 1, 1, 4), (1, 2, 1, 2), (1, None, 1, 9), (5, 5, 5, 1)], "x bigint, y bigint, t bigint, n bigint"
    )
    scored = {(r.x, r.y, r.t): r for r in gi_star(cube).collect()}
    assert set(scored) == {(1, 1, 1), (1, 2, 1), (5, 5, 5)}
    assert scored[(1, 1, 1)].w_len == 2 and scored[(1, 1, 1)].w_sum == 6


def test_clipped_bounds_of_a_full_cube(spark):
    cells = spark.range(1000).select(
        (F.col("id") % 10).alias("x"), ((F.col("id") / 10).cast("bigint") % 10).alias("y"),
        (F.col("id") / 100).cast("bigint").alias("t"),
    )
    counts = {r.w_len: r["count"] for r in clipped_bounds(cells, 9, 9, 9).groupBy("w_len").count().collect()}
    assert counts == {8: 8, 12: 96, 18: 384, 27: 512}
