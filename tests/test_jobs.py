"""Edge cases of the hot-spot job, clusters, sinks and restartable loads, on small built inputs."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotcube.operators import points
from hotcube.operators.components import component_labels, packed_id, touching_edges
from hotcube.operators.results import significance_filter
from hotcube.plans import core
from hotcube.plans.cluster_jobs import cluster_hot_cells
from hotcube.plans.csv_job import run_hotspot_csv_job
from hotcube.plans.incremental_jobs import upsert_cube
from hotcube.sources.csv import csv_directory_scan, read_result_csv, write_csv
from hotcube.specs import DEFAULT_GRID, DEFAULT_TIME
from hotcube.streaming.stream_jobs import read_late_cutoff, start_late_cutoff, start_running_hotspots, trip_line_stream
from hotcube.streaming.published import read_latest

LINE_SCHEMA = (
    "trip_id bigint, file_id bigint, ingested_at timestamp, tpep_dropoff_datetime string, "
    "dropoff_latitude string, dropoff_longitude string"
)
ORIGIN = datetime(2015, 1, 1, tzinfo=timezone.utc)


def make_lines(spark, count=4000, seed=5, files=4):
    """Made-up trip lines: a dense cluster, a background, repeats and broken fields."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        if i % 3 == 0:
            lat, lon = 40.75 + rng.random() * 0.003, -73.98 + rng.random() * 0.003
            when = ORIGIN + timedelta(hours=10 + rng.random() * 6)
        else:
            lat, lon = 40.6 + rng.random() * 0.2, -74.1 + rng.random() * 0.3
            when = ORIGIN + timedelta(hours=rng.random() * 48)
        lat_text, lon_text, time_text = f"{lat:.6f}", f"{lon:.6f}", when.strftime("%Y-%m-%d %H:%M:%S")
        if i % 97 == 0:
            lat_text = "n/a"
        if i % 89 == 0:
            time_text = "2015-02-30 00:00:00"
        if i % 83 == 0:
            lat_text = " 40.3 "
        ingested = when + timedelta(minutes=5 + (i % 7))
        rows.append((i, 1 + i % files, ingested, time_text, lat_text, lon_text))
        if i % 50 == 0:
            rows.append(rows[-1])
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_repeats_count_each_time_and_filters_apply(spark):
    lines = make_lines(spark)
    cube = core.cube_of_lines(lines)
    usable = core.binned_lines(lines).count()
    assert cube.agg(F.sum("n")).first()[0] == usable
    assert usable < lines.count()
    assert cube.filter(F.col("x").isNull() | F.col("y").isNull()).count() == 0


def test_legacy_box_counts_south_band_in_moments_only(spark):
    lines = make_lines(spark)
    legacy = core.cube_of_lines(lines, filter_lat_min=40.0)
    assert legacy.filter(F.col("y").isNull()).count() > 0
    result = core.hotspots(lines, filter_lat_min=40.0)
    assert result.filter(F.col("cell_y").isNull()).count() == 0


def test_significance_filter_rules(spark):
    rows = [(1, 1, 1, 4.05, 0.0001), (1, 1, 2, 4.06, 0.0), (1, 1, 3, -2.5, 0.0124), (1, 1, 4, 1.9, 0.0574),
            (1, 1, 5, None, None)]
    df = spark.createDataFrame(rows, "cell_x bigint, cell_y bigint, time_step bigint, zscore double, pvalue double")
    assert sorted(r.time_step for r in significance_filter(df).collect()) == [1, 3]
    assert sorted(r.time_step for r in significance_filter(df, drop_zero_p=False).collect()) == [1, 2, 3]


def test_slices_before_the_origin(spark):
    texts = [("2014-12-31 23:59:59",), ("2014-12-31 22:00:01",), ("2014-12-31 22:00:00",)]
    df = spark.createDataFrame([(i, 1, None, t, "40.7", "-73.9") for i, (t,) in enumerate(texts)], LINE_SCHEMA)
    got = [r.t for r in core.binned_lines(df).orderBy("trip_id").collect()]
    assert got == [0, 0, -1]


def test_result_is_independent_of_partitioning(spark):
    lines = make_lines(spark)
    a = [tuple(r) for r in core.hotspots(lines.repartition(1), drop_zero_p=False).collect()]
    b = [tuple(r) for r in core.hotspots(lines.repartition(7, "trip_id"), drop_zero_p=False).collect()]
    assert a == b and len(a) > 0


def test_result_csv_round_trip_and_overwrite(spark, scratch):
    result = core.hotspots(make_lines(spark), drop_zero_p=False)
    assert result.count() > 3
    path = os.path.join(scratch, "out")
    write_csv(result, path)
    back = [tuple(r) for r in read_result_csv(spark, path).collect()]
    parts = sorted(p for p in os.listdir(path) if p.endswith(".csv"))
    ordered = []
    for p in parts:
        ordered += [tuple(r) for r in read_result_csv(spark, os.path.join(path, p)).collect()]
    assert ordered == [tuple(r) for r in result.collect()]
    assert sorted(back) == sorted(ordered)
    with pytest.raises(Exception):
        write_csv(result, path)
    write_csv(result.limit(3), path, mode="overwrite")
    assert read_result_csv(spark, path).count() == 3


def _write_csv_file(path, header, rows):
    with open(path, "w") as handle:
        handle.write(",".join(header) + "\n")
        for row in rows:
            handle.write(",".join("" if v is None else v for v in row) + "\n")


def test_directory_scan_reads_each_file_by_its_header(spark, scratch):
    from hotcube.sources.csv import TRIP_CSV_COLUMNS

    header = list(TRIP_CSV_COLUMNS)
    swapped = list(header)
    i, j = swapped.index("dropoff_longitude"), swapped.index("dropoff_latitude")
    swapped[i], swapped[j] = swapped[j], swapped[i]

    def row(lat, lon, cols):
        values = {c: "" for c in TRIP_CSV_COLUMNS}
        values.update(tpep_dropoff_datetime="2015-01-01 10:00:00", dropoff_latitude=lat, dropoff_longitude=lon)
        return [values[c] or None for c in cols]

    _write_csv_file(os.path.join(scratch, "a.csv"), header, [row("40.75", "-73.98", header)] * 2)
    _write_csv_file(os.path.join(scratch, "b.csv"), swapped, [row("40.76", "-73.97", swapped)])
    _write_csv_file(os.path.join(scratch, "c.txt"), header, [row("40.77", "-73.96", header)])
    got = csv_directory_scan(spark, scratch).collect()
    assert sorted((r.dropoff_latitude, r.dropoff_longitude, r.file_name) for r in got) == [
        ("40.75", "-73.98", "a.csv"), ("40.75", "-73.98", "a.csv"), ("40.76", "-73.97", "b.csv"),
    ]
    assert all(r.VendorID is None for r in got)


def test_csv_job_checks_sizes_before_reading(spark, scratch):
    with pytest.raises(ValueError):
        run_hotspot_csv_job(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "out"), 0.0, 7_200_000)
    with pytest.raises(ValueError):
        run_hotspot_csv_job(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "out"), 0.001, -1)


def _components_brute_force(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for a in cells:
        for b in cells:
            if all(abs(p - q) <= 1 for p, q in zip(a, b)):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb, key=lambda c: (c[2], c[1], c[0]))] = min(ra, rb, key=lambda c: (c[2], c[1], c[0]))
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g, key=lambda m: (m[2], m[1], m[0])), len(g)) for g in groups.values() for c in g}


def test_clusters_equal_union_find(spark):
    rng = random.Random(11)
    cells = sorted({(rng.randrange(12), rng.randrange(12), rng.randrange(12)) for _ in range(260)})
    # A long chain of touching cells, to exercise many merges.
    # It begins before the origin, where slices are negative.
    cells = sorted(set(cells) | {(20, 20, t) for t in range(-5, 40)})
    df = spark.createDataFrame([(x, y, t, 3.0) for x, y, t in cells],
                               "cell_x bigint, cell_y bigint, time_step bigint, zscore double")
    got = {(r.cell_x, r.cell_y, r.time_step): ((r.cluster_x, r.cluster_y, r.cluster_t), r.cluster_size)
           for r in cluster_hot_cells(df, 64, 64).collect()}
    assert got == _components_brute_force(cells)


def test_component_labels_of_isolated_nodes(spark):
    nodes = spark.createDataFrame([(5,), (9,)], "id bigint")
    edges = spark.createDataFrame([], "u bigint, v bigint")
    assert sorted(tuple(r) for r in component_labels(nodes, edges).collect()) == [(5, 5), (9, 9)]


def feed_in_steps(lines, scratch):
    """Delivers the lines as three files, in the order of their arrival; yields after each."""
    feed = os.path.join(scratch, "feed")
    ordered = lines.withColumn("part", F.ntile(3).over(Window.orderBy("ingested_at")))
    for k in (1, 2, 3):
        ordered.filter(F.col("part") == k).drop("part").coalesce(1).write.parquet(os.path.join(scratch, f"stage{k}"))
    os.makedirs(feed)
    for k in (1, 2, 3):
        stage = os.path.join(scratch, f"stage{k}")
        for name in os.listdir(stage):
            if name.endswith(".parquet"):
                os.link(os.path.join(stage, name), os.path.join(feed, f"lines-{k}.parquet"))
        yield feed


def test_stream_restarts_without_double_counting(spark, scratch):
    lines = make_lines(spark, count=3000)
    checkpoint, output = os.path.join(scratch, "ckpt"), os.path.join(scratch, "result")
    schema = "cell_x bigint, cell_y bigint, time_step bigint, zscore double, pvalue double"
    for feed in feed_in_steps(lines, scratch):
        # Each call is a fresh start from the saved progress (a stop and restart).
        start_running_hotspots(trip_line_stream(spark, feed), checkpoint, output)
    got = sorted(tuple(r) for r in read_latest(spark, output, schema).collect())
    assert got == sorted(tuple(r) for r in core.hotspots(lines).collect())


def test_late_cutoff_publishes_changed_cells_and_restarts(spark, scratch):
    lines = make_lines(spark, count=3000)
    checkpoint, output = os.path.join(scratch, "ckpt"), os.path.join(scratch, "result")
    for feed in feed_in_steps(lines, scratch):
        start_late_cutoff(trip_line_stream(spark, feed), checkpoint, output)
    got = {(r.x, r.y, r.t): r.n_on_time + r.n_late for r in read_late_cutoff(spark, output).collect()}
    assert got == {(r.x, r.y, r.t): r.n for r in core.cube_of_lines(lines).collect()}
    first = spark.read.parquet(f"{output}/versions").filter("batch_id = 0").count()
    assert 0 < first < len(got)


def test_a_step_of_the_upsert_is_recorded_in_one_file(spark, scratch):
    lines = make_lines(spark, files=5)
    files = spark.createDataFrame([(f, ORIGIN) for f in range(1, 6)], "file_id bigint, delivered_at timestamp")
    store = os.path.join(scratch, "store")
    upsert_cube(spark, lines, files, store, files_per_step=5)
    ledger = spark.read.parquet(f"{store}/ledger")
    assert ledger.count() == 5
    assert ledger.select(F.input_file_name()).distinct().count() == 1


def test_cube_upsert_resumes_after_a_stop(spark, scratch):
    lines = make_lines(spark, files=5)
    files = spark.createDataFrame(
        [(f, ORIGIN + timedelta(days=f % 3)) for f in range(1, 6)], "file_id bigint, delivered_at timestamp"
    )
    store = os.path.join(scratch, "store")
    upsert_cube(spark, lines, files, store, files_per_step=2, max_steps=1)
    final = upsert_cube(spark, lines, files, store, files_per_step=2)
    got = {(r.x, r.y, r.t): (r.n, r.last_file_id) for r in final.collect()}
    order = [r.file_id for r in files.orderBy("delivered_at", "file_id").collect()]
    binned = core.binned_lines(lines, keep=("file_id",)).collect()
    expected = {}
    for r in binned:
        n, last = expected.get((r.x, r.y, r.t), (0, None))
        if last is None or order.index(r.file_id) > order.index(last):
            last = r.file_id
        expected[(r.x, r.y, r.t)] = (n + 1, last)
    assert got == expected


def test_cube_upsert_repeats_a_step_that_was_not_recorded(spark, scratch):
    lines = make_lines(spark, files=5)
    files = spark.createDataFrame([(f, ORIGIN) for f in range(1, 6)], "file_id bigint, delivered_at timestamp")
    store = os.path.join(scratch, "store")
    upsert_cube(spark, lines, files, store, files_per_step=2, max_steps=2)
    # A stop during the commit of the newest record leaves it among temporary files.
    ledger = os.path.join(store, "ledger")
    newest = os.path.join(ledger, max(name for name in os.listdir(ledger) if name.startswith("version=")))
    unfinished = os.path.join(newest, "_temporary", "0", "task_0")
    os.makedirs(unfinished)
    for name in os.listdir(newest):
        if name.endswith((".parquet", ".crc")):
            os.rename(os.path.join(newest, name), os.path.join(unfinished, name))
    # Files that came in meanwhile are next in the order, so the step is not the same again.
    files = files.withColumn("delivered_at", F.expr("delivered_at - make_interval(0, 0, 0, file_id)"))
    resumed = upsert_cube(spark, lines, files, store, files_per_step=2)
    at_once = upsert_cube(spark, lines, files, os.path.join(scratch, "other"))
    counts = [sorted(map(tuple, cube.select("x", "y", "t", "n").collect())) for cube in (resumed, at_once)]
    assert counts[0] == counts[1]


def test_default_specs_are_the_documented_run():
    assert DEFAULT_GRID.cell_size == 0.001 and DEFAULT_TIME.step_ms == 7_200_000


def test_touching_edges_of_a_pair(spark):
    cells = spark.createDataFrame([(0, 0, 0), (1, 1, 1), (3, 3, 3)], "x bigint, y bigint, t bigint")
    nodes = cells.withColumn("id", packed_id("x", "y", "t", 10, 10))
    assert sorted(tuple(r) for r in touching_edges(nodes).collect()) == [(0, 111), (111, 0)]


def test_cluster_tracks_follow_a_moving_cluster(spark):
    from hotcube.plans.cluster_jobs import cluster_tracks

    # A made-up cluster moving one cell east per slice, peaking in slice 2, and a lone cell.
    hot = [(x, 5, x, 3.0 + (1.0 if x == 2 else 0.0)) for x in range(5)] + [(20, 20, 0, 2.5)]
    scores = spark.createDataFrame(hot, "cell_x bigint, cell_y bigint, time_step bigint, zscore double")
    members = cluster_hot_cells(scores, 64, 64, keep=("zscore",))
    tracks = {r.cluster_x: r for r in cluster_tracks(members).collect()}
    moving = tracks[0]
    assert (moving.first_step, moving.peak_step, moving.last_step, moving.active_steps) == (0, 2, 4, 5)
    assert moving.drift_cells == pytest.approx(4.0)
    assert tracks[20].drift_cells == 0.0


def test_streaming_points_load_stores_each_trip_once_across_restarts(spark, scratch):
    from hotcube.sources.points_store import POINT_COLUMNS
    from hotcube.streaming.stream_jobs import start_points_load

    lines = make_lines(spark, count=1500, files=3)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    ckpt, points, quarantine = (os.path.join(scratch, n) for n in ("ckpt", "points", "quarantine"))
    for k in (1, 2, 3):
        stage = os.path.join(scratch, f"stage{k}")
        lines.filter(F.col("file_id") == k).coalesce(1).write.parquet(stage)
        for name in os.listdir(stage):
            if name.endswith(".parquet"):
                os.link(os.path.join(stage, name), os.path.join(feed, f"lines-{k}.parquet"))
        start_points_load(trip_line_stream(spark, feed), ckpt, points, quarantine)
    stored = spark.read.parquet(points).select(*POINT_COLUMNS)
    rejected = spark.read.parquet(quarantine)
    assert stored.count() == stored.select("trip_id").distinct().count()
    assert stored.count() + rejected.count() == lines.select("trip_id").distinct().count()
    assert stored.join(rejected, "trip_id").count() == 0


def test_csv_ingest_reads_each_new_file_once(spark, scratch):
    from hotcube.sources.csv import TRIP_CSV_COLUMNS
    from hotcube.streaming.csv_ingest import read_ingested, run_csv_ingest

    header = list(TRIP_CSV_COLUMNS)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    ckpt, table = os.path.join(scratch, "ckpt"), os.path.join(scratch, "table")

    def land(name, count, cols=header):
        rows = [[f"{i}" if c == "passenger_count" else None for c in cols] for i in range(count)]
        _write_csv_file(os.path.join(landing, name), cols, rows)

    land("a.csv", 3)
    land("skip.txt", 5)
    run_csv_ingest(spark, landing, ckpt, table)
    run_csv_ingest(spark, landing, ckpt, table)
    land("b.csv", 2, list(reversed(header)))
    run_csv_ingest(spark, landing, ckpt, table)
    got = sorted((r.file_name, r.passenger_count) for r in read_ingested(spark, table).collect())
    assert got == [("a.csv", "0"), ("a.csv", "1"), ("a.csv", "2"), ("b.csv", "0"), ("b.csv", "1")]


def test_points_merge_resumes_after_a_stop(spark, scratch):
    from hotcube.plans.incremental_jobs import merge_points, read_merged_points, read_merged_quarantine
    from hotcube.operators.points import validated_trips

    lines = make_lines(spark, files=4)
    files = spark.createDataFrame([(f, ORIGIN + timedelta(days=f)) for f in range(1, 5)],
                                  "file_id bigint, delivered_at timestamp")
    store = os.path.join(scratch, "store")
    merge_points(spark, lines, files, store, files_per_step=1, max_steps=2)
    version = merge_points(spark, lines, files, store, files_per_step=1)
    assert spark.read.parquet(f"{store}/ledger").select("version").distinct().count() == 4
    expected = validated_trips(lines, DEFAULT_GRID)
    assert read_merged_points(spark, store, version).count() == expected.filter("reason IS NULL").count()
    assert read_merged_quarantine(spark, store, version).count() == expected.filter("reason IS NOT NULL").count()


def test_lines_are_searched_for_repeats_in_more_tasks_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(points, "LINES_PER_TASK", 100)
    lines = spark.range(4000).select((F.col("id") % 2000).alias("trip_id"), F.concat(F.lit("text "), F.col("id") % 2000).alias("raw"))
    found = points.distinct_lines(lines)
    assert found.rdd.getNumPartitions() == 40
    assert sorted(map(tuple, found.collect())) == [(k, f"text {k}") for k in range(2000)]
