"""Corrected p-values, unusual counts, trends, nearest stands, origins and resemblance, against plain loops."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hotcube.functions.hypergeometric import hypergeometric_upper_tail
from hotcube.operators.autocorrelation import morans_i
from hotcube.operators.nearest import nearest_sites
from hotcube.plans.cluster_jobs import origins_of_clusters
from hotcube.plans.report_jobs import with_nearest_stand

CUBE = "x bigint, y bigint, t bigint, n bigint"


def plain_adjustment(ps):
    ranks = {q: sum(p <= q for p in ps) for q in ps}
    return {p: min(q * len(ps) / ranks[q] for q in ps if q >= p) for p in ps}


@pytest.mark.parametrize("marked, drawn, want", [(1, 1, 0.0821918), (2, 2, 0.00673826), (2, 5, 0.0570220), (0, 5, 1.0)])
def test_tail_golden_values(spark, marked, drawn, want):
    row = spark.createDataFrame([(marked, drawn)], "m bigint, d bigint")
    assert row.select(hypergeometric_upper_tail(F.col("m"), F.col("d"), 360, 4380)).first()[0] == pytest.approx(want, rel=1e-5)


def test_tail_against_exact_counts(spark):
    cases = [(m, d) for d in range(0, 31) for m in range(0, min(d, 12) + 2)]
    got = spark.createDataFrame(cases, "m bigint, d bigint").select(
        "m", "d", hypergeometric_upper_tail(F.col("m"), F.col("d"), 12, 30).alias("p")).collect()
    for r in got:
        ways = sum(math.comb(12, k) * math.comb(18, r.d - k) for k in range(r.m, min(r.d, 12) + 1))
        assert r.p == pytest.approx(ways / math.comb(30, r.d), rel=1e-9, abs=1e-15)


def made_up_cube(seed, span=6, slices=10, n=200):
    draw = random.Random(seed)
    return {(draw.randrange(span), draw.randrange(span), draw.randrange(-1, slices)): draw.randrange(1, 30) for _ in range(n)}


def neighbours(cube, cell):
    return [c for c in cube if all(abs(a - b) <= 1 for a, b in zip(c, cell))]


def metres(lat, lon, site):
    return math.hypot(111300 * (site[1] - lat), 111300 * math.cos(math.radians(lat)) * (site[2] - lon))


@pytest.mark.parametrize("far", [False, True])
def test_nearest_site_equals_a_full_comparison(spark, far):
    draw = random.Random(3)
    sites = [(i, 40.7 + draw.gauss(0, 0.01), -74 + draw.gauss(0, 0.02)) for i in range(120)]
    sites += [(200 + i, 40.7001 + i * 1e-7, -74.0) for i in range(150)]  # a crowd within metres
    if far:
        sites = [(i, lat - 60, lon + 150) for i, lat, lon in sites]
    sites += [(5000, sites[3][1], sites[3][2]), (-7, sites[3][1], sites[3][2]), (9, None, 1.0), (10, 1.0, float("nan"))]
    points = [(k, 40.5 + draw.random() * 0.4, -74.2 + draw.random() * 0.5) for k in range(150)] + [(999, sites[3][1], sites[3][2])]
    if far:
        points.append((1000, -89.0, 179.0))
    found = nearest_sites(spark.createDataFrame(points, "point_id bigint, lat double, lon double"),
                          spark.createDataFrame(sites, "site_id bigint, lat double, lon double"))
    got = {r.point_id: (r.site_id, r.distance_m) for r in found.collect()}
    placed = [s for s in sites if s[1] is not None and not math.isnan(s[2])]
    assert len(got) == len(points)
    for point, lat, lon in points:
        least = min(metres(lat, lon, s) for s in placed)
        site, distance = got[point]
        assert distance == pytest.approx(least, rel=1e-12, abs=1e-9)
        assert site == min(s[0] for s in placed if metres(lat, lon, s) <= least * (1 + 1e-12) + 1e-9)


def test_rows_stay_without_any_stand(spark):
    result = spark.createDataFrame([(1, 2, 3, 4.0, 0.01)], "cell_x bigint, cell_y bigint, time_step bigint, zscore double, pvalue double")
    stands = spark.createDataFrame([], "stand_id bigint, stand_name string, lat double, lon double")
    row = with_nearest_stand(result, stands).first()
    assert (row.cell_x, row.stand_id, row.stand_name, row.distance_m) == (1, None, None, None)


def test_morans_i(spark):
    cubes = {1: {(0, 0, 0): 1, (1, 0, 0): 1, (2, 0, 0): 4}, 2: {(0, 0, 0): 5}, 3: {(0, 0, 0): 2, (1, 1, 1): 2}, 4: {(0, 0, 0): 2, (5, 1, 1): 3}}
    cubes[5] = {(x, y, t): n for (x, y, t), n in made_up_cube(4).items()}
    rows = [(run, *k, n) for run, cube in cubes.items() for k, n in cube.items()]
    got = {r.run_id: r for r in morans_i(spark.createDataFrame(rows, "run_id bigint, " + CUBE), by=("run_id",)).collect()}
    assert (got[1].links, got[1].moran_i, got[1].expected) == (4, -0.25, -0.5)
    assert got[1].z == pytest.approx(0.70711, abs=1e-5)
    assert (got[2].occupied_cells, got[2].links, got[2].moran_i, got[2].expected, got[2].z) == (1, 0, None, None, None)
    assert (got[3].links, got[3].moran_i, got[3].expected, got[3].z) == (2, None, -1.0, None)
    assert (got[4].links, got[4].moran_i, got[4].z) == (0, None, None)
    cube = cubes[5]
    mean = sum(cube.values()) / len(cube)
    pairs = [(a, b) for a in cube for b in neighbours(cube, a) if a != b]
    moran = len(cube) / len(pairs) * sum((cube[a] - mean) * (cube[b] - mean) for a, b in pairs) / sum((n - mean) ** 2 for n in cube.values())
    assert got[5].links == len(pairs) and got[5].moran_i == pytest.approx(moran, rel=1e-9)


@pytest.mark.parametrize("broadcast_cells", [1000, 0])
def test_origins_add_up_to_their_cluster(spark, broadcast_cells):
    # Made-up lines: two hot cells of one cluster, one cell outside it, and broken pick-up places.
    def line(end, start):
        return ("2015-01-01 01:00:00", str(40.477399 + 0.001 * end + 0.0005), "-74.2585", *start)

    known, other = ("40.4779", "-74.2580"), ("40.4880", "-74.2480")
    lines = [line(0, known)] * 3 + [line(1, other)] + [line(1, (None, "-74.2"))] + [line(0, ("10.0", "n/a"))] + [line(7, known)] * 5
    frame = spark.createDataFrame(lines, "tpep_dropoff_datetime string, dropoff_latitude string, dropoff_longitude string, "
                                         "pickup_latitude string, pickup_longitude string")
    members = spark.createDataFrame([(0, 0, 0, 0, 0, 0), (0, 1, 0, 0, 0, 0), (0, 9, 0, 0, 9, 0)],
                                    "cell_x bigint, cell_y bigint, time_step bigint, cluster_x bigint, cluster_y bigint, cluster_t bigint")
    got = {(r.origin_x, r.origin_y): (r.trips, r.share) for r in origins_of_clusters(frame, members, broadcast_cells=broadcast_cells).collect()}
    assert got == {(0, 0): (3, 0.5), (2, 2): (1, pytest.approx(1 / 6)), (None, None): (2, pytest.approx(1 / 3))}
