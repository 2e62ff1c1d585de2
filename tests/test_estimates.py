"""Queries without an exact statement: approximation bounds, held-out accuracy, round trips."""

import os

import pytest
from pyspark.sql import functions as F

from hotcube.plans import core, forecast_jobs, hotspot_jobs, report_jobs, run_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_estimates_within_five_percent(spark, folder):
    binned = core.binned_lines(spark.read.parquet(f"{folder}/trip_records.parquet"))
    cells = binned.select("x", "y", "t").distinct().count()
    places = binned.select("x", "y").distinct().count()
    est = report_jobs.approx_distinct_cells(spark, folder).first()
    assert abs(est.est_cells - cells) <= 0.05 * cells
    assert abs(est.est_places - places) <= 0.05 * places


def _rank_ok(values, q, v, slack=0.001):
    k = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return below >= (q - slack) * k and above >= (1 - q - slack) * k and v in values


def test_count_quantiles_meet_the_rank_bound(spark, folder):
    ns = [r.n for r in hotspot_jobs.space_time_cube_job(spark, folder).collect()]
    rows = report_jobs.approx_cell_count_quantiles(spark, folder).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    assert all(_rank_ok(ns, r.q, r.value) for r in rows)


def test_zscore_quantiles_meet_the_rank_bound(spark, folder):
    zs = [r.z for r in hotspot_jobs.gi_star(spark, folder).filter(F.col("z").isNotNull()).collect()]
    rows = report_jobs.approx_zscore_quantiles(spark, folder).collect()
    assert sorted(r.q for r in rows) == [0.01, 0.05, 0.5, 0.95, 0.99]
    assert all(_rank_ok(zs, r.q, r.value) for r in rows)


def test_sampling_everything_gives_the_full_result(spark, folder):
    full = [tuple(r) for r in hotspot_jobs.hotspots(spark, folder).collect()]
    assert [tuple(r) for r in report_jobs.sampled_hotspots(spark, folder, fraction=1.0).collect()] == full


def test_forecast_beats_repeating_the_last_count_on_held_out_slices(spark, folder):
    rows = forecast_jobs.cell_count_forecast(spark, folder).collect()
    test = [r for r in rows if r.split == "test"]
    future = [r for r in rows if r.split == "future"]
    assert test and future
    model = sum((r.predicted_next - r.next_n) ** 2 for r in test) / len(test)
    same_again = sum((r.n - r.next_n) ** 2 for r in test) / len(test)
    assert model < same_again
    assert {r.t for r in future} == {max(r.t for r in rows)}
    assert all(r.next_n is None and r.predicted_next >= 0 for r in future)


def test_forecast_examples_cover_empty_cells_and_learn_from_earlier_slices_only(spark):
    # Made-up counts: one place that doubles in each slice.
    cube = spark.createDataFrame([(1, 1, t, 2**t) for t in range(5)], "x bigint, y bigint, t bigint, n bigint")
    rows = {(r.x, r.y, r.t): r for r in forecast_jobs.forecast_cells(cube, 2, 2, 9).collect()}
    assert len(rows) == 9 * 5
    assert (rows[0, 0, 3].n, rows[0, 0, 3].neighbours, rows[0, 0, 3].next_n) == (0, 8, 0)
    assert [rows[1, 1, t].split for t in range(5)] == ["train", "train", "test", "test", "future"]
    assert rows[1, 1, 3].next_n == 16 and rows[1, 1, 4].next_n is None


def test_dense_per_run_agrees_with_the_full_raster(spark, folder):
    per_run = {
        (r.cell_x, r.cell_y, r.time_step): (r.zscore, r.pvalue, r.n)
        for r in run_jobs.dense_hotspots_per_run(spark, folder).filter(F.col("run_id") == 106).collect()
    }
    full = run_jobs.gi_star_dense(spark, folder).select(
        "x", "y", "t", "n", F.round("z", 4).alias("zs"), F.round("p", 4).alias("ps")
    ).filter(F.col("zs").isNotNull() & (F.col("ps") > 0) & (F.col("ps") <= 0.05))
    expected = {(r.x, r.y, r.t): (r.zs, r.ps, r.n) for r in full.collect()}
    assert per_run == expected
