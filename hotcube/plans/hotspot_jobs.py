"""Hot-spot jobs over a folder of feed tables.

Each function takes ``(spark, folder)``, reads the tables it needs from ``folder`` and
returns a lazy DataFrame.  All of them use the default run: the New York City box,
0.001 degree cells and two-hour slices from 2015-01-01 00:00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions.normal import normal_tails as tails
from hotcube.operators.cube import population_moments, sample_moments, space_time_cube
from hotcube.operators.gistar import POPULATION, gi_star as score_cells
from hotcube.operators.neighbours import clipped_bounds, neighbour_pairs
from hotcube.operators.points import distinct_trips
from hotcube.operators.results import sort_by_zscore, top_k
from hotcube.plans import core
from hotcube.sources.csv import read_result_csv, write_csv
from hotcube.sources.tables import trip_records
from hotcube.sources.workspace import fresh_path
from hotcube.specs import DEFAULT_GRID, DEFAULT_TIME, LEGACY_FILTER_LAT_MIN, PICKUP_COLUMNS


def _cube(spark: SparkSession, folder: str) -> DataFrame:
    return core.cube_of_lines(trip_records(spark, folder))


def space_time_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop-offs per occupied cell of the default grid, repeated lines counted each time."""
    return _cube(spark, folder)


def gi_star(spark: SparkSession, folder: str) -> DataFrame:
    """Every occupied cell with its neighbourhood sums and unrounded Gi* z and p."""
    return score_cells(_cube(spark, folder))


def hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Significant hot and cold cells, best first (rounded p in (0, 0.05])."""
    return core.hotspots(trip_records(spark, folder))


def hotspots_keep_strongest(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`hotspots`, but cells whose rounded p is 0 are kept."""
    return core.hotspots(trip_records(spark, folder), drop_zero_p=False)


def hotspots_legacy_box(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`hotspots` with the old location filter starting at latitude 40.0."""
    return core.hotspots(trip_records(spark, folder), filter_lat_min=LEGACY_FILTER_LAT_MIN)


def hotspots_population_variance(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`hotspots`, scored with the population variance of the cell counts."""
    return core.hotspots(trip_records(spark, folder), variance=POPULATION)


def pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-spot job over pick-up times and places instead of drop-offs."""
    return core.hotspots(trip_records(spark, folder), columns=PICKUP_COLUMNS)


def hotspots_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-spot job counting each trip once: repeated feed lines are removed first."""
    # Binned first: Spark removes repeats of fixed-width columns by hashing, those of text by sorting.
    binned = core.binned_lines(trip_records(spark, folder), keep=("trip_id",))
    return core.hotspots_of_cube(space_time_cube(distinct_trips(binned)))


def cube_sample_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and sample variance of the cell counts."""
    return sample_moments(_cube(spark, folder))


def cube_population_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, exact total and sum of squares, mean and population variance of the cell counts."""
    return population_moments(_cube(spark, folder))


def neighbour_join(spark: SparkSession, folder: str) -> DataFrame:
    """All ordered pairs of occupied cells within one step on every axis, self pairs included."""
    return neighbour_pairs(_cube(spark, folder))


def neighbourhood_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped neighbourhood ranges and volumes of the occupied cells inside the grid's extent."""
    max_t = DEFAULT_TIME.max_t
    cells = _cube(spark, folder).filter(F.col("t").between(0, max_t)).select("x", "y", "t")
    return clipped_bounds(cells, DEFAULT_GRID.max_x, DEFAULT_GRID.max_y, max_t)


def normal_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Lower and upper standard-normal tails of each occupied cell's z-score."""
    scored = score_cells(_cube(spark, folder))
    below, above = tails(F.col("z"))
    return scored.select("x", "y", "t", "z", below.alias("p_below"), above.alias("p_above"))


def scored_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every occupied cell in the result layout with rounded scores, significant or not."""
    return score_cells(_cube(spark, folder)).select(
        F.col("x").alias("cell_x"),
        F.col("y").alias("cell_y"),
        F.col("t").alias("time_step"),
        F.round("z", 4).alias("zscore"),
        F.round("p", 4).alias("pvalue"),
        "n",
    )


def top_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most significant hot cells with their rank."""
    return top_k(hotspots(spark, folder), 50)


def cold_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Significant cold cells, coldest first."""
    result = core.hotspots(trip_records(spark, folder))
    return sort_by_zscore(result.filter(F.col("zscore") < 0), descending=False)


def cell_export_rows(cube: DataFrame) -> DataFrame:
    """Occupied cells in the result layout with zero scores; the counts are dropped."""
    return cube.select(
        F.col("x").alias("cell_x"),
        F.col("y").alias("cell_y"),
        F.col("t").alias("time_step"),
        F.lit(0.0).alias("zscore"),
        F.lit(0.0).alias("pvalue"),
    )


def cell_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the occupied cells with zero scores as CSV to a fresh folder; return them read back."""
    path = fresh_path(spark, "cell_export")
    write_csv(cell_export_rows(_cube(spark, folder)), path)
    return read_result_csv(spark, path)


def hotspots_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ordered hot-spot result as CSV parts to a fresh folder; return it read back, in order."""
    path = fresh_path(spark, "hotspots_csv")
    write_csv(hotspots(spark, folder), path)
    return sort_by_zscore(read_result_csv(spark, path))
