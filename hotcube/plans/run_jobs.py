"""Jobs that compare or apply the run settings of a ``grid_runs`` table.

Invalid settings are reported with a reason and give no rows elsewhere; the job
never fails because of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.binning import cell_center
from hotcube.functions.geo import cell_width_m, square_height_deg
from hotcube.operators.autocorrelation import morans_i
from hotcube.operators.cube import population_moments, sample_moments, space_time_cube
from hotcube.operators.gistar import (
    far_volume_classes, gi_star, gi_star_dense as dense_scores, with_p, z_score,
)
from hotcube.operators.neighbours import clipped_bounds, neighbourhood_sums
from hotcube.operators.points import parse_points
from hotcube.operators.results import format_result, gathered, significance_filter, sort_by_zscore
from hotcube.operators.runs import (
    RunSpec, alpha_of_runs, bin_points_per_run, counted_out, valid_runs, valid_settings, with_run_extent,
)
from hotcube.operators.scan import best_cylinders, without_overlaps
from hotcube.sources.tables import grid_runs, trip_records
from hotcube.sources.workspace import fresh_path

# What names a row of the results of all runs.
_CELL = ("run_id", "cell_x", "cell_y", "time_step")


def run_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every settings row with its first failing check and, when valid, its grid and axis sizes."""
    checked = with_run_extent(grid_runs(spark, folder))
    return checked.select(
        "run_id", "label", "valid", "reason", "n_y", "n_x", "n_t",
        (F.col("n_y") * F.col("n_x") * F.col("n_t")).alias("domain_cells"),
    )


def _runs(spark: SparkSession, folder: str) -> list[RunSpec]:
    return valid_runs(grid_runs(spark, folder))


def time_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Every slice of each valid run: ``run_id, t, slice_start, slice_end`` (UTC)."""
    slices = counted_out(valid_settings(grid_runs(spark, folder)), "n_t", "t", keys=("run_id",))
    start = F.col("origin_ms") + F.col("t") * F.col("step_ms")
    return slices.select(
        "run_id", "t", F.timestamp_millis(start).alias("slice_start"),
        F.timestamp_millis(start + F.col("step_ms")).alias("slice_end"),
    )


def grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every spatial cell of each valid run's grid with its centre point."""
    rows = counted_out(valid_settings(grid_runs(spark, folder)), "n_y", "y", keys=("run_id",))
    cells = counted_out(rows, "n_x", "x", keys=("run_id", "y"))
    size = F.col("cell_size_deg")
    return cells.select(
        "run_id", "y", "x",
        cell_center(F.col("y"), F.col("lat_min"), size).alias("center_lat"),
        cell_center(F.col("x"), F.col("lon_min"), size).alias("center_lon"),
    )


def cell_ground_size(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid run and grid row: east-west metres of a cell, and the latitude span that makes it square."""
    size = F.col("cell_size_deg")
    rows = counted_out(valid_settings(grid_runs(spark, folder)), "n_y", "y", keys=("run_id",)).withColumn(
        "center_lat", cell_center(F.col("y"), F.col("lat_min"), size)
    )
    return rows.select(
        "run_id", "y", "center_lat", cell_width_m(F.col("center_lat"), size).alias("width_m"),
        square_height_deg(F.col("center_lat"), size).alias("square_height_deg"),
    )


def _binned_per_run(spark: SparkSession, folder: str, runs: list[RunSpec]) -> DataFrame:
    return bin_points_per_run(parse_points(trip_records(spark, folder)), runs)


def _scored_per_run(spark: SparkSession, folder: str, runs: list[RunSpec]) -> DataFrame:
    cube = space_time_cube(_binned_per_run(spark, folder, runs), keys=("run_id", "x", "y", "t"))
    return gi_star(cube, by=("run_id",))


def hotspots_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-spot job under every valid run setting at once, tagged by ``run_id``.

    All runs share one scan and one parse of the lines; each run has its own moments
    and neighbourhoods (``run_id`` is part of every grouping key).
    """
    runs = _runs(spark, folder)
    result = format_result(_scored_per_run(spark, folder, runs), keep=("run_id",))
    kept = significance_filter(result, alpha_of_runs(runs))
    return sort_by_zscore(gathered(kept, _CELL), by=("run_id",))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid run: kept lines, occupied cells, count moments, and hot and cold cell counts."""
    runs = _runs(spark, folder)
    cube = space_time_cube(_binned_per_run(spark, folder, runs), keys=("run_id", "x", "y", "t"))
    moments = sample_moments(cube, by=("run_id",)).join(
        cube.groupBy("run_id").agg(F.sum("n").alias("lines")), "run_id"
    )
    kept = significance_filter(
        format_result(gi_star(cube, by=("run_id",)), keep=("run_id",)), alpha_of_runs(runs)
    )
    signs = kept.groupBy("run_id").agg(
        F.count(F.when(F.col("zscore") > 0, 1)).alias("hot_cells"),
        F.count(F.when(F.col("zscore") < 0, 1)).alias("cold_cells"),
    )
    ids = spark.createDataFrame([(r.run_id,) for r in runs], "run_id bigint")
    return ids.join(moments, "run_id", "left").join(signs, "run_id", "left").select(
        "run_id",
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
        F.coalesce("n_cells", F.lit(0).cast("bigint")).alias("occupied_cells"),
        "mean", "variance",
        F.coalesce("hot_cells", F.lit(0).cast("bigint")).alias("hot_cells"),
        F.coalesce("cold_cells", F.lit(0).cast("bigint")).alias("cold_cells"),
    )


def _run_cube(spark: SparkSession, folder: str, run: RunSpec) -> DataFrame:
    binned = bin_points_per_run(parse_points(trip_records(spark, folder)), [run])
    return space_time_cube(binned.drop("run_id"))


def _run_by_id(spark: SparkSession, folder: str, run_id: int) -> RunSpec:
    for run in _runs(spark, folder):
        if run.run_id == run_id:
            return run
    raise ValueError(f"run {run_id} is missing or invalid")


def gi_star_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Gi* over the whole raster of the coarse weekly run (106), empty cells counted as zero."""
    run = _run_by_id(spark, folder, 106)
    return dense_scores(spark, _run_cube(spark, folder, run), *run.extent)


def dense_scores_per_run(spark: SparkSession, cube: DataFrame, runs: list[RunSpec]) -> DataFrame:
    """Dense Gi* hot and cold cells of ``cube(run_id, x, y, t, n)`` under every run, at the run's alpha.

    Cells next to an occupied cell are scored from the scattered sums.  The score of the others
    depends only on their clipped volume, so it is found per volume class from the moments of each
    run; only passing classes are generated, in parallel.  Settings are joined as a small table, so
    the plan is the same for any number of runs.

    Returns ``run_id, cell_x, cell_y, time_step, zscore, pvalue, n``.
    """
    settings = F.broadcast(spark.createDataFrame(
        [(r.run_id, *r.extent, float(r.alpha)) for r in runs],
        "run_id bigint, max_x bigint, max_y bigint, max_t bigint, alpha double",
    ))

    def inside(cells: DataFrame) -> DataFrame:
        within = F.lit(True)
        for axis in ("x", "y", "t"):
            within = within & F.col(axis).between(F.lit(0), F.col(f"max_{axis}"))
        return cells.join(settings, "run_id").filter(within)

    cube = inside(cube).select("run_id", "x", "y", "t", "n")
    size = (F.col("max_x") + 1) * (F.col("max_y") + 1) * (F.col("max_t") + 1)
    totals = population_moments(cube, by=("run_id",)).select("run_id", "total", "sum_sq").join(settings, "run_id")
    mean = F.col("total").cast("double") / F.col("n_cells").cast("double")
    moments = totals.withColumn("n_cells", size).select(
        "run_id", "alpha", "n_cells", mean.alias("mean"),
        (F.col("sum_sq").cast("double") / F.col("n_cells").cast("double") - mean * mean).alias("variance"),
    )

    def kept(cells: DataFrame) -> DataFrame:
        z = z_score(F.col("w_len"), F.col("w_sum"), F.col("n_cells"), F.col("mean"), F.col("variance"))
        scored = with_p(cells.join(F.broadcast(moments), "run_id").withColumn("z", z))
        rounded = scored.withColumns({"zscore": F.round("z", 4), "pvalue": F.round("p", 4)})
        return significance_filter(rounded, F.col("alpha")).select(
            "run_id", "x", "y", "t", "n", "w_len", "zscore", "pvalue"
        )

    none = F.lit(0).cast("bigint")

    def near(occupied: DataFrame) -> DataFrame:
        cells = inside(neighbourhood_sums(occupied, keep_empty=True, by=("run_id",)))
        return clipped_bounds(cells, F.col("max_x"), F.col("max_y"), F.col("max_t")).select(
            "run_id", "x", "y", "t", F.coalesce("n", none).alias("n"), "w_len", "w_sum"
        )

    # Far cells: n = 0 and w_sum = 0, so each (run, volume class) has one score.
    class_rows = [(r.run_id, v) for r in runs for v in far_volume_classes(*r.extent)]
    classes = spark.createDataFrame(class_rows, "run_id bigint, w_len bigint").select(
        "run_id", *(F.lit(None).cast("bigint").alias(c) for c in ("x", "y", "t")), none.alias("n"), "w_len", none.alias("w_sum")
    )
    passing = F.broadcast(kept(classes).select("run_id", "w_len"))
    passing_runs = F.broadcast(passing.select("run_id").distinct())
    cells = settings.join(passing_runs, "run_id")
    for axis, keys in (("t", ()), ("y", ("t",)), ("x", ("t", "y"))):
        cells = counted_out(cells.withColumn("size", F.col(f"max_{axis}") + 1), "size", axis, ("run_id", *keys)).drop("size")
    far = clipped_bounds(cells, F.col("max_x"), F.col("max_y"), F.col("max_t")).join(passing, ["run_id", "w_len"])
    # Only near cells of these runs and classes can be among them; the others need no shuffle.  An anti join would not read
    # their counts, and Spark would count the lines again without them instead of reusing the shuffle of the cube.
    taken = near(cube.join(passing_runs, "run_id")).join(passing, ["run_id", "w_len"]).select("run_id", "x", "y", "t", F.col("n").alias("taken"))
    far = far.join(taken, ["run_id", "x", "y", "t"], "left").filter(F.col("taken").isNull())
    far = far.select("run_id", "x", "y", "t", none.alias("n"), "w_len", none.alias("w_sum"))
    result = kept(near(cube)).unionByName(kept(far))
    return result.select(
        "run_id", F.col("x").alias("cell_x"), F.col("y").alias("cell_y"), F.col("t").alias("time_step"),
        "zscore", "pvalue", "n",
    )


def dense_hotspots_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Hot and cold cells for every valid run when empty cells count as zero; all runs share one scan."""
    runs = _runs(spark, folder)
    cube = space_time_cube(_binned_per_run(spark, folder, runs), keys=("run_id", "x", "y", "t"))
    return dense_scores_per_run(spark, cube, runs)


def dense_cold_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Places and times that trips avoid: the cold cells of :func:`dense_hotspots_per_run`, coldest first."""
    cold = dense_hotspots_per_run(spark, folder).filter(F.col("zscore") < 0)
    return sort_by_zscore(gathered(cold, _CELL), descending=False, by=("run_id",))


def run_clustering_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid run, how strongly touching cells' counts resemble each other (Moran's I).

    It helps to choose a cell size and time step: where they fit the events, neighbours are alike.
    Runs without lines have 0 cells.
    """
    runs = _runs(spark, folder)
    cube = space_time_cube(_binned_per_run(spark, folder, runs), keys=("run_id", "x", "y", "t"))
    ids = spark.createDataFrame([(r.run_id,) for r in runs], "run_id bigint")
    none = F.lit(0).cast("bigint")
    return ids.join(morans_i(cube, by=("run_id",)), "run_id", "left").select(
        "run_id", F.coalesce("occupied_cells", none).alias("occupied_cells"), F.coalesce("links", none).alias("links"),
        "moran_i", "expected", "z",
    )


def cell_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled daily counts of every occupied cell of the district run (104) over its whole axis.

    Each occupied place is expanded to every slice of the axis by a generator, then
    the counts are left-joined on ``(x, y, t)``: the output is places x slices rows.
    """
    run = _run_by_id(spark, folder, 104)
    max_t = run.time.max_t
    cube = _run_cube(spark, folder, run).filter(F.col("t").between(0, max_t))
    places = cube.select("x", "y").distinct()
    grid = places.select("x", "y", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max_t).cast("bigint"))).alias("t"))
    return grid.join(cube, ["x", "y", "t"], "left").select(
        "x", "y", "t", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")
    )


def space_time_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Events of unknown size and length: areas and days with far more drop-offs than usual, strongest first.

    District run (104): places and days are compared with what both usually have.
    """
    run = _run_by_id(spark, folder, 104)
    path = fresh_path(spark, "cube")
    # Written, as the scan reads it several times.
    _run_cube(spark, folder, run).write.parquet(path)
    return without_overlaps(best_cylinders(spark.read.parquet(path), run.time.max_t + 1))
