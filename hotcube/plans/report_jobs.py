"""Reports built on the hot-spot result: places and times, per-trip tags, persistence,
per-slice activity, monthly runs, previews and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hotcube.functions.binning import cell_center, slice_index, slice_start
from hotcube.functions.parse import strip_text
from hotcube.operators.cube import space_time_cube
from hotcube.operators.gistar import gi_star, with_row
from hotcube.operators.nearest import nearest_sites
from hotcube.operators.points import cell_of_point, distinct_trips, parse_points, reject_reason
from hotcube.operators.results import format_result, significance_filter, sort_by_zscore
from hotcube.plans import core
from hotcube.sources.tables import taxi_stands, trip_records
from hotcube.sources.workspace import fresh_path
from hotcube.specs import DEFAULT_GRID, DEFAULT_TIME, DROPOFF_COLUMNS

# Two-hour slices of the default run, in milliseconds.
STEP_MS = DEFAULT_TIME.step_ms


def _cube(spark: SparkSession, folder: str) -> DataFrame:
    return core.cube_of_lines(trip_records(spark, folder))


def _hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return core.hotspots(trip_records(spark, folder))


def hotspots_with_places(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-spot rows with the cell's centre and south-west corner and the slice's time window."""
    g = DEFAULT_GRID
    start = slice_start(F.col("time_step"), DEFAULT_TIME)
    return _hotspots(spark, folder).select(
        "cell_x", "cell_y", "time_step", "zscore", "pvalue",
        cell_center(F.col("cell_y"), g.lat_min, g.cell_size).alias("center_lat"),
        cell_center(F.col("cell_x"), g.lon_min, g.cell_size).alias("center_lon"),
        (F.lit(g.lat_min) + F.col("cell_y") * F.lit(g.cell_size)).alias("south_lat"),
        (F.lit(g.lon_min) + F.col("cell_x") * F.lit(g.cell_size)).alias("west_lon"),
        start.alias("slice_start"),
        F.timestamp_millis(F.unix_millis(start) + F.lit(STEP_MS)).alias("slice_end"),
    ).orderBy(F.col("zscore").desc(), "cell_x", "cell_y", "time_step")


def with_nearest_stand(result: DataFrame, stands: DataFrame) -> DataFrame:
    """Result rows with ``stand_id, stand_name, distance_m`` of the stand nearest to the cell's centre.

    The search runs once per place, not per row.  Without any stand the three columns are NULL.
    """
    g = DEFAULT_GRID
    place = F.col("cell_y") * (g.max_x + 1) + F.col("cell_x")
    placed = result.withColumn("point_id", place)
    centres = placed.select("point_id", "cell_x", "cell_y").distinct().select(
        "point_id", cell_center(F.col("cell_y"), g.lat_min, g.cell_size).alias("lat"),
        cell_center(F.col("cell_x"), g.lon_min, g.cell_size).alias("lon"),
    )
    sites = stands.select(F.col("stand_id").alias("site_id"), "lat", "lon", "stand_name")
    found = nearest_sites(centres, sites, carry=("stand_name",))
    return placed.join(found.withColumnRenamed("site_id", "stand_id"), "point_id", "left").select(
        *result.columns, "stand_id", "stand_name", "distance_m"
    )


def hotspots_nearest_stand(spark: SparkSession, folder: str) -> DataFrame:
    """Hot-spot rows, best first, with the name of the nearest taxi stand and its distance in metres."""
    path = fresh_path(spark, "hotspots")
    # Written once: the places to search for and the rows to report both come from it.
    core.significant_cells(_cube(spark, folder)).write.parquet(path)
    return sort_by_zscore(with_nearest_stand(spark.read.parquet(path), taxi_stands(spark, folder)))


def tag_trips(points: DataFrame, scored: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Tag usable points ``(trip_id, dropoff_time, lat, lon)`` with their cell's z, p and significance.

    The join is on the cell key; a cell holding a large share of the trips is a skewed
    key, which adaptive execution splits (``spark.sql.adaptive.skewJoin.enabled``).
    """
    cells = cell_of_point(points, DEFAULT_GRID).withColumn(
        "t", slice_index(F.col("dropoff_time"), DEFAULT_TIME)
    )
    joined = cells.select("trip_id", "x", "y", "t").join(
        scored.select("x", "y", "t", "z", "p"), ["x", "y", "t"], "left"
    )
    rounded_p = F.round("p", 4)
    significant = F.coalesce(
        F.col("z").isNotNull() & (rounded_p > 0) & (rounded_p <= F.lit(float(alpha))), F.lit(False)
    )
    return joined.select(
        "trip_id", "x", "y", "t", "z", "p",
        significant.alias("significant"),
        (significant & F.coalesce(F.col("z") > 0, F.lit(False))).alias("hot"),
    )


def trip_hotspot_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable trip with its cell and that cell's unrounded score and significance."""
    lines = trip_records(spark, folder).select("trip_id", *DROPOFF_COLUMNS)
    parsed = parse_points(lines, names=("dropoff_time", "lat", "lon")).drop(*DROPOFF_COLUMNS)
    usable = distinct_trips(parsed.filter(reject_reason(DEFAULT_GRID, ts="dropoff_time").isNull()))
    return tag_trips(usable, gi_star(_cube(spark, folder)))


def persistence(cube: DataFrame, result: DataFrame) -> DataFrame:
    """Per place ``(x, y)``: occupied slices, hot and cold slices, first and last hot slice,
    and the longest run of consecutive hot slices (gaps and islands over hot rows only)."""
    occupied = cube.groupBy("x", "y").agg(F.count(F.lit(1)).alias("occupied_steps"))
    rows = result.select(F.col("cell_x").alias("x"), F.col("cell_y").alias("y"), "time_step", "zscore")
    signs = rows.groupBy("x", "y").agg(
        F.count(F.when(F.col("zscore") > 0, 1)).alias("hot_steps"),
        F.count(F.when(F.col("zscore") < 0, 1)).alias("cold_steps"),
        F.min(F.when(F.col("zscore") > 0, F.col("time_step"))).alias("first_hot_step"),
        F.max(F.when(F.col("zscore") > 0, F.col("time_step"))).alias("last_hot_step"),
    )
    hot = rows.filter(F.col("zscore") > 0)
    island = F.col("time_step") - F.row_number().over(Window.partitionBy("x", "y").orderBy("time_step"))
    runs = hot.withColumn("island", island).groupBy("x", "y", "island").agg(F.count(F.lit(1)).alias("run"))
    longest = runs.groupBy("x", "y").agg(F.max("run").alias("longest_hot_run"))
    zero = F.lit(0).cast("bigint")
    return occupied.join(signs, ["x", "y"], "left").join(longest, ["x", "y"], "left").select(
        "x", "y", "occupied_steps",
        F.coalesce("hot_steps", zero).alias("hot_steps"),
        F.coalesce("cold_steps", zero).alias("cold_steps"),
        "first_hot_step", "last_hot_step",
        F.coalesce("longest_hot_run", zero).alias("longest_hot_run"),
    )


def hotspot_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how long each place is a significant hot or cold spot across slices."""
    return persistence(_cube(spark, folder), _hotspots(spark, folder))


def slice_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per occupied slice: lines, occupied cells, busiest cell, and hot and cold cell counts."""
    per_slice = _cube(spark, folder).groupBy("t").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("cells"), F.max("n").alias("busiest_n")
    )
    signs = _hotspots(spark, folder).groupBy(F.col("time_step").alias("t")).agg(
        F.count(F.when(F.col("zscore") > 0, 1)).alias("hot_cells"),
        F.count(F.when(F.col("zscore") < 0, 1)).alias("cold_cells"),
    )
    zero = F.lit(0).cast("bigint")
    return per_slice.join(signs, "t", "left").select(
        "t", slice_start(F.col("t"), DEFAULT_TIME).alias("slice_start"),
        F.col("lines").cast("bigint").alias("lines"), "cells",
        F.coalesce("hot_cells", zero).alias("hot_cells"),
        F.coalesce("cold_cells", zero).alias("cold_cells"),
        "busiest_n",
    )


def monthly_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-spot job run separately for each calendar month of 2015 (UTC), each with its own moments.

    All months are scored in one plan: ``month`` is part of every grouping key, so
    neighbours and moments never cross months, and slices keep their global numbers.
    """
    binned = core.binned_lines(trip_records(spark, folder), keep=("tpep_dropoff_datetime",))
    month = F.substring(strip_text(F.col("tpep_dropoff_datetime")), 1, 7)
    in_2015 = binned.withColumn("month", month).filter(F.col("month").startswith("2015-"))
    cube = space_time_cube(in_2015, keys=("month", "x", "y", "t"))
    result = significance_filter(format_result(gi_star(cube, by=("month",)), keep=("month",)))
    return sort_by_zscore(result, by=("month",))


def sampled_hotspots(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A fast preview: the hot-spot job over a Bernoulli sample of the trip lines.

    Sampling is the point of this report: it reads every line but counts about
    ``fraction`` of them, so the cube, moments and shuffles shrink accordingly.
    """
    return core.hotspots(trip_records(spark, folder).sample(fraction=fraction, seed=seed))


def stand_hotspot_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """For each taxi stand, how many slices its grid cell is a significant hot or cold spot."""
    stands = cell_of_point(taxi_stands(spark, folder).select("stand_id", "lat", "lon"), DEFAULT_GRID)
    per_place = _hotspots(spark, folder).groupBy(F.col("cell_x").alias("x"), F.col("cell_y").alias("y")).agg(
        F.count(F.when(F.col("zscore") > 0, 1)).alias("hot_slices"),
        F.count(F.when(F.col("zscore") < 0, 1)).alias("cold_slices"),
    )
    zero = F.lit(0).cast("bigint")
    return stands.join(per_place, ["x", "y"], "left").select(
        "stand_id", "x", "y",
        F.coalesce("hot_slices", zero).alias("hot_slices"),
        F.coalesce("cold_slices", zero).alias("cold_slices"),
    )


def approx_distinct_cells(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimates of occupied cells and places (1% standard error) over the kept lines."""
    binned = core.binned_lines(trip_records(spark, folder))
    return binned.agg(
        F.approx_count_distinct(F.struct("x", "y", "t"), 0.01).cast("double").alias("est_cells"),
        F.approx_count_distinct(F.struct("x", "y"), 0.01).cast("double").alias("est_places"),
    )


QUANTILES_N = (0.5, 0.9, 0.99, 0.999)
QUANTILES_Z = (0.01, 0.05, 0.5, 0.95, 0.99)


def _quantile_rows(df: DataFrame, column: str, qs: tuple[float, ...], cast: str) -> DataFrame:
    # percentile_approx with accuracy 10000 keeps the rank error below 0.01% of the rows.
    est = df.agg(F.percentile_approx(column, list(qs), 10000).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast(cast).alias("value"),
    )


def approx_cell_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the per-cell counts (rank error well under 0.1%)."""
    return _quantile_rows(_cube(spark, folder), "n", QUANTILES_N, "bigint")


def approx_zscore_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the non-null Gi* z-scores (rank error well under 0.1%)."""
    z = gi_star(_cube(spark, folder)).filter(F.col("z").isNotNull())
    return _quantile_rows(z, "z", QUANTILES_Z, "double")


def approx_heavy_places(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Places receiving at least ``share`` of all kept lines, with their line counts.

    The per-place totals come from the cube (one partial row per place and partition),
    so the counts are exact: an exact answer is always within the approximation bounds.
    """
    places = _cube(spark, folder).groupBy("x", "y").agg(F.sum("n").alias("est_lines"))
    total = places.agg(F.sum("est_lines").alias("m"))
    return with_row(places, total).filter(
        F.col("est_lines") >= F.col("m") * F.lit(float(share))
    ).select("x", "y", F.col("est_lines").cast("bigint").alias("est_lines"))

