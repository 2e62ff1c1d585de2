"""Physical plans: native expressions only, pruned scans, no quadratic joins, shared cube."""

import os
import re

import pytest
from pyspark.sql import functions as F

from hotcube.operators.components import _with_least
from hotcube.operators.cube import space_time_cube
from hotcube.operators.neighbours import neighbour_pairs, neighbourhood_sums
from hotcube.operators.runs import RunSpec
from hotcube.plans import hotspot_jobs, point_jobs, report_jobs, run_jobs
from hotcube.specs import GridSpec, TimeSpec


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    hotspot_jobs.hotspots, hotspot_jobs.gi_star, hotspot_jobs.neighbour_join, hotspot_jobs.hotspots_legacy_box,
    point_jobs.trip_points, run_jobs.hotspots_per_run,
])
def test_no_python_and_no_pairwise_join(spark, folder, job):
    plan = executed_plan(job(spark, folder))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert forbidden not in plan
    # The only keyless join attaches a broadcast one-row aggregate (the global moments).
    for line in plan.splitlines():
        if "NestedLoopJoin" in line:
            assert "BroadcastNestedLoopJoin" in line and "BuildRight" in line


def test_scan_reads_only_the_drop_off_columns(spark, folder):
    plan = executed_plan(hotspot_jobs.hotspots(spark, folder))
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", plan))
    assert schemas
    for schema in schemas:
        names = {field.split(":")[0] for field in schema.split(",")}
        assert names == {"tpep_dropoff_datetime", "dropoff_latitude", "dropoff_longitude"}


def test_cube_shuffle_is_shared_by_moments_and_neighbourhoods(spark, folder):
    plan = executed_plan(hotspot_jobs.gi_star(spark, folder))
    assert "ReusedExchange" in plan


def final_plan(df) -> str:
    return executed_plan(df).partition("== Initial Plan ==")[0]


def test_dense_scores_count_lines_once(spark):
    # Only the last slices are occupied, so that cells far from any occupied one are significant too.
    cell = F.col("id") % 324
    binned = spark.range(1620).select(
        F.lit(1).cast("bigint").alias("run_id"), (cell % 9).alias("x"), F.floor(cell / 9 % 9).alias("y"), F.floor(5 + cell / 81).alias("t"))
    run = RunSpec(1, "r", GridSpec(0.0, 8.5, 0.0, 8.5, 1.0), TimeSpec(0, 1000, 8500), 0.2)
    found = run_jobs.dense_scores_per_run(spark, space_time_cube(binned, keys=("run_id", "x", "y", "t")), [run])
    assert found.filter("time_step < 4").count() > 0
    assert len(re.findall(r"\bRange \(", final_plan(found))) == 1


@pytest.mark.parametrize("job", [run_jobs.hotspots_per_run, run_jobs.dense_cold_spots])
def test_cells_are_scored_once_for_an_order(spark, folder, job):
    # The input of a range exchange runs twice: it must be the shuffled result, not the scores.
    nodes = [line for line in final_plan(job(spark, folder)).splitlines() if re.search(r"Exchange|Window|Aggregate|Join", line)]
    order = next(k for k, line in enumerate(nodes) if "Exchange rangepartitioning(run_id" in line)
    assert "Exchange hashpartitioning(run_id" in nodes[order + 1] and "cell_x" in nodes[order + 1]


@pytest.mark.parametrize("keep_empty", [False, True])
def test_cells_are_shuffled_before_they_are_repeated(spark, keep_empty):
    cube = spark.range(500).select(F.col("id").alias("x"), (F.col("id") % 40).alias("y"), (F.col("id") % 90).alias("t"), F.lit(1).alias("n"))
    plan = executed_plan(neighbourhood_sums(cube, keep_empty=keep_empty))
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not [line for line in keys if "tx#" in line]


def test_pairs_of_neighbours_are_made_after_the_shuffle(spark):
    cube = spark.range(500).select(F.col("id").alias("x"), (F.col("id") % 40).alias("y"), (F.col("id") % 90).alias("t"), F.lit(1).alias("n"))
    plan = executed_plan(neighbour_pairs(cube))
    assert "Join" not in plan
    assert all("block_x#" in line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_edges_of_a_large_centre_are_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    star = spark.range(1, 40_001, numPartitions=8).select(F.lit(0).cast("bigint").alias("u"), F.col("id").alias("v"))
    edges = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = _with_least(edges, edges.groupBy("u").agg(F.min("v").alias("m")))
        assert "skew=true" in executed_plan(joined)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("job", [
    point_jobs.trip_points, point_jobs.bbox_filter, point_jobs.point_to_cell, point_jobs.axis_cells,
    point_jobs.trip_time_slices, point_jobs.late_arrival_profile, hotspot_jobs.hotspots_dedup,
    point_jobs.trip_quality_by_file, report_jobs.trip_hotspot_tags,
])
def test_repeats_are_removed_without_sorting_lines(spark, folder, job):
    assert "SortAggregate" not in executed_plan(job(spark, folder))
