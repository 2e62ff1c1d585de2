"""Files with differing headers, many run settings, and values without spread."""

import os

import pytest
from pyspark.sql import functions as F

from hotcube.operators.gistar import gi_star_dense, gi_star_sites
from hotcube.operators.points import parse_points
from hotcube.operators.results import significance_filter
from hotcube.operators.runs import RunSpec, alpha_of_runs, bin_points_per_run, valid_runs, with_run_extent
from hotcube.plans import run_jobs
from hotcube.plans.run_jobs import dense_scores_per_run
from hotcube.sources.csv import csv_directory_scan
from hotcube.specs import GridSpec, TimeSpec

DROPOFF = "tpep_dropoff_datetime,dropoff_latitude,dropoff_longitude"


def write(folder, **files):
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as out:
            out.write(text)


def test_every_file_is_read_by_its_own_header(spark, scratch):
    write(
        scratch,
        extra=f'note,{DROPOFF}\n"a,b",t1,1,2\n',
        other_order="dropoff_longitude,dropoff_latitude,tpep_dropoff_datetime\n2,1,t2\n",
        upper=f"{DROPOFF.upper()} ,TIP_AMOUNT\nt3,1,2, 5\n",
        twice=f"{DROPOFF}\n{DROPOFF}\nt4,1,2\nt4,1,2\n",
    )
    read = csv_directory_scan(spark, scratch)
    got = sorted((r.tpep_dropoff_datetime, r.dropoff_latitude, r.dropoff_longitude, r.tip_amount, r.file_name) for r in read.collect())
    assert got == [
        ("t1", "1", "2", None, "extra.csv"), ("t2", "1", "2", None, "other_order.csv"), ("t3", "1", "2", " 5", "upper.csv"),
        ("t4", "1", "2", None, "twice.csv"), ("t4", "1", "2", None, "twice.csv"),
    ]


def test_a_file_without_a_dropoff_column_is_named(spark, scratch):
    write(scratch, good=f"{DROPOFF}\nt,1,2\n", bad="tpep_dropoff_datetime,dropoff_latitude\nt,1\n")
    with pytest.raises(ValueError, match="bad.csv has no column dropoff_longitude"):
        csv_directory_scan(spark, scratch)


def test_more_than_a_thousand_run_settings(spark, scratch):
    run = ("r", 40.0, 41.0, -75.0, -73.0, 0.5, 3_600_000, "2015-01-01 00:00:00", "2015-12-31 00:00:00", 0.05)
    columns = ("run_id bigint, label string, lat_min double, lat_max double, lon_min double, lon_max double, cell_size_deg double, "
               "step_ms bigint, time_origin string, time_end string, alpha double")
    settings = spark.createDataFrame([(k, *run) for k in range(1200)] + [(1200, *run[:5], float("nan"), *run[6:])], columns)
    assert with_run_extent(settings).filter("NOT valid").select("run_id", "reason").collect() == [(1200, "cell_size")]
    runs = valid_runs(settings)
    lines = spark.createDataFrame([("2015-01-01 02:00:00", "40.6", "-74.1")], "t string, a string, o string")
    binned = bin_points_per_run(parse_points(lines, ("t", "a", "o")), runs).withColumn("alpha", alpha_of_runs(runs))
    assert binned.count() == 1200
    assert binned.select("x", "y", "t", "alpha").distinct().collect() == [(1, 1, 2, 0.05)]
    settings.write.parquet(os.path.join(scratch, "grid_runs.parquet"))
    axis = run_jobs.time_axis(spark, scratch)
    assert axis.groupBy("run_id").agg(F.count("t").alias("n"), F.max("t").alias("last")).distinct().groupBy("n", "last").count().collect() == [
        (8737, 8736, 1200)]
    assert run_jobs.grid_cells(spark, scratch).count() == 1200 * 3 * 5
    assert run_jobs.cell_ground_size(spark, scratch).count() == 1200 * 3


def test_dense_scores_of_many_runs_equal_those_of_one(spark):
    # Rasters whose first slices are empty, so that cells far from any occupied one are significant.
    runs, rows = [], []
    for k, (nx, ny, nt) in enumerate([(9, 9, 9), (8, 10, 7)]):
        grid = GridSpec(0.0, ny - 0.5, 0.0, nx - 0.5, 1.0)
        runs.append(RunSpec(k, f"r{k}", grid, TimeSpec(0, 1000, 1000 * nt - 500), 0.2))
        rows += [(k, x, y, t, 5) for x in range(nx) for y in range(ny) for t in range(nt) if t >= 5]
        rows.append((k, 1, 1, nt + 3, 50))  # after the end: ignored
    cube = spark.createDataFrame(rows, "run_id bigint, x bigint, y bigint, t bigint, n bigint")
    got = {tuple(r) for r in dense_scores_per_run(spark, cube, runs).collect()}
    want = set()
    for run in runs:
        alone = gi_star_dense(spark, cube.filter(F.col("run_id") == run.run_id).drop("run_id"), *run.extent)
        kept = significance_filter(alone.withColumns({"zscore": F.round("z", 4), "pvalue": F.round("p", 4)}), run.alpha)
        want |= {(run.run_id, *r) for r in kept.select("x", "y", "t", "zscore", "pvalue", "n").collect()}
    assert got == want
    assert {(run, 0, 0, 0) for run in (0, 1)} <= {r[:4] for r in got}

    # Cells without a full key or of an unknown run change nothing; without runs there are no rows.
    odd = spark.createDataFrame([(None, 1, 1, 1, 9), (0, None, 1, 1, 9), (0, 1, None, 1, 9), (1, 1, 1, None, 9), (7, 1, 1, 1, 9)], cube.schema)
    assert {tuple(r) for r in dense_scores_per_run(spark, cube.union(odd), runs).collect()} == want
    assert dense_scores_per_run(spark, cube, []).collect() == []


def test_equal_sites_have_no_score(spark):
    sites = spark.createDataFrame([(k, 0.1) for k in range(7)], "id bigint, value double")
    links = sites.select("id", F.explode(F.expr("sequence(0L, 3L)")).alias("neighbour_id"))
    assert [r.z for r in gi_star_sites(sites, links).collect()] == [None] * 7
