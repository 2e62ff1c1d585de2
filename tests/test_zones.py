"""Zones of points, and reports by zone and convention, against plain loops."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hotcube.operators.zones import ZoneIndex
from hotcube.plans import core
from hotcube.plans.run_jobs import dense_cold_spots, dense_hotspots_per_run
from hotcube.plans.stand_jobs import found_by_convention
from hotcube.plans.zone_jobs import hotspots_of_zones, trip_zones
from test_jobs import make_lines

ZONES = "zone_id bigint, zone_name string, borough string, ring array<struct<lat: double, lon: double>>"


def star(draw, lat, lon, size, corners):
    """A crooked ring around a point, in either direction, closed or not."""
    ring = []
    for k in range(corners):
        angle, reach = 2 * math.pi * k / corners, size * draw.uniform(0.4, 1)
        ring.append((round(lat + reach * math.sin(angle), 4), round(lon + reach * math.cos(angle), 4)))
    ring = ring[:: draw.choice((1, -1))]
    return ring + ring[:1] * draw.randrange(2)


def made_up_zones(draw, n=25):
    zones = [(k, f"Zone {k % 20}", draw.choice(("A", "B", None)),
              star(draw, draw.uniform(40.5, 40.9), draw.uniform(-74.2, -73.8), draw.choice((0.01, 0.05, 0.1)), draw.randrange(3, 30)))
             for k in range(n)]
    corner = (40.0, -75.0)
    return zones + [(90, "two corners", "A", [corner, (41.0, -73.0)]), (91, "none", "A", None), (92, "empty", "A", []),
                    (93, "a gap", "A", [corner, (41.0, None), (41.0, -73.0)]), (94, "endless", "A", [corner, (math.inf, -73.0), (41.0, -73.0)]),
                    (95, "no corner", "A", [corner, None, (41.0, -73.0), (40.0, -73.0)])]


def plain_zone(zones, lat, lon):
    for zone_id, _, _, ring in sorted(zones, key=lambda z: z[0]):
        if lat is None or lon is None or not ring or len(ring) < 3 or any(c is None or None in c or math.inf in c for c in ring):
            continue
        sides = zip(ring, ring[1:] + ring[:1])
        if sum((a[0] > lat) != (b[0] > lat) and lon < a[1] + (lat - a[0]) * (b[1] - a[1]) / (b[0] - a[0]) for a, b in sides) % 2:
            return zone_id


@pytest.mark.parametrize("far", [False, True])
def test_zone_of_points(spark, far):
    draw = random.Random(3)
    zones = made_up_zones(draw) + [(96, "far", "A", [(-4000.0, -9000.0), (40.7, 9000.0), (40.6, 0.0)])] * far
    points = [(draw.uniform(40.4, 41), draw.uniform(-74.3, -73.7)) for _ in range(3000)]
    points += [c for z in zones[:25] for c in z[3]]  # corners themselves
    points += [(None, -74.0), (40.7, None), (1e300, -1e300), (40.7, 1e9), (0.0, 0.0)]
    table = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "id bigint, lat double, lon double")
    got = {r.id: r.zone_id for r in ZoneIndex(spark.createDataFrame(zones, ZONES)).zone_of(table).collect()}
    assert got == {k: plain_zone(zones, *p) for k, p in enumerate(points)}
    assert len(set(got.values())) > 15
    nowhere = ZoneIndex(spark.createDataFrame([], ZONES)).zone_of(table)
    assert nowhere.filter("zone_id IS NULL").count() == len(points)


def test_hotspots_by_zone(spark):
    zones = made_up_zones(random.Random(5))
    lines = make_lines(spark)
    got = {r.zone_id: r for r in hotspots_of_zones(lines, spark.createDataFrame(zones, ZONES)).collect()}
    assert len(got) == len(zones)
    binned = core.binned_lines(lines, keep=("dropoff_latitude", "dropoff_longitude")).collect()
    places = [plain_zone(zones, float(r.dropoff_latitude), float(r.dropoff_longitude)) for r in binned]
    grid = core.DEFAULT_GRID
    hot = {}
    for r in core.hotspots(lines, drop_zero_p=False).filter("zscore > 0").collect():
        centre = (grid.lat_min + (r.cell_y + 0.5) * grid.cell_size, grid.lon_min + (r.cell_x + 0.5) * grid.cell_size)
        hot.setdefault(plain_zone(zones, *centre), []).append((r.zscore, -r.time_step))
    assert any(places) and set(hot) - {None}
    for zone_id, row in got.items():
        cells = hot.get(zone_id, [])
        assert (row.dropoffs, row.hot_cells, row.hot_slices) == (places.count(zone_id), len(cells), len({t for _, t in cells}))
        assert row.peak_zscore == (max(cells)[0] if cells else None) and (row.peak_start is None) == (not cells)


def test_zones_of_trips(spark, data_root):
    folder = f"{data_root}/sf0.001"
    zones = [(z.zone_id, z.zone_name, z.borough, z.ring and [c and tuple(c) for c in z.ring]) for z in
             spark.read.parquet(f"{folder}/zones.parquet").collect()]
    boroughs = {z[0]: z[2] for z in zones}
    number = lambda c: F.expr(f"try_cast(trim({c}) AS double)")
    lines = spark.read.parquet(f"{folder}/trip_records.parquet").dropDuplicates(["trip_id"])
    trips = {r[0]: r[1:] for r in lines.select("trip_id", *map(number, (
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"))).collect()}
    got = trip_zones(spark, folder).collect()
    assert len(got) == len(trips)
    for r in got:
        start, end = plain_zone(zones, *trips[r.trip_id][:2]), plain_zone(zones, *trips[r.trip_id][2:])
        assert tuple(r)[1:] == (start, boroughs.get(start), end, boroughs.get(end))


def test_cold_spots_are_the_cold_rows_in_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    cold = [tuple(r) for r in dense_cold_spots(spark, folder).collect()]
    rows = [tuple(r) for r in dense_hotspots_per_run(spark, folder).filter("zscore < 0").collect()]
    assert cold == sorted(rows, key=lambda r: (r[0], r[4], *r[1:4]))


def test_sites_with_missing_values_as_zero(spark):
    """Invented values of 40 sites, a quarter of them missing, each linked to the next five."""
    draw = random.Random(9)
    values = [None if k % 4 == 0 else draw.gauss(3 if k < 20 else 0, 1) for k in range(40)]
    links = [(1, k, (k + step) % 42) for k in range(40) for step in range(6)] * 2
    sites = spark.createDataFrame(list(enumerate(values)), "id bigint, value double")
    got = {r.id: r for r in found_by_convention(sites, spark.createDataFrame(links, "band int, id bigint, neighbour_id bigint"), ("band",)).collect()}

    def plain(known):
        n, mean = len(known), sum(known.values()) / len(known)
        variance = sum((v - mean) ** 2 for v in known.values()) / n
        for k in known:
            near = {nb for _, i, nb in links if i == k and nb in known}
            w = len(near)
            z = (sum(known[i] for i in near) - mean * w) / math.sqrt(w * (n - w) * variance / (n - 1))
            yield k, (z, math.erfc(abs(z) / math.sqrt(2)))

    zero = dict(plain({k: v or 0.0 for k, v in enumerate(values)}))
    dropped = dict(plain({k: v for k, v in enumerate(values) if v is not None}))
    found = lambda scores, k: k in scores and 0 < round(scores[k][1], 4) <= 0.05
    names = {(True, True): "both", (True, False): "zero", (False, True): "dropped"}
    want = {k: names[found(zero, k), found(dropped, k)] for k in zero if found(zero, k) or found(dropped, k)}
    assert {k: r.found_by for k, r in got.items()} == want and len(set(want.values())) > 1
    for k, r in got.items():
        assert (r.zero_z, r.zero_p) == pytest.approx(zero[k], abs=6e-5)
        assert (r.dropped_z, r.dropped_p) == (pytest.approx(dropped[k], abs=6e-5) if k in dropped else (None, None))
