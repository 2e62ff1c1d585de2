"""The hot-spot job as composable DataFrame transforms.

``lines -> usable points -> cube -> Gi* -> rounded result -> significant cells -> order``

Everything stays lazy; the caller triggers the action.  The cube is built once and
feeds both the global moments and the neighbourhood sums; Spark reuses its shuffle
for both branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hotcube.functions.parse import TIME_FORMAT
from hotcube.operators.cube import space_time_cube
from hotcube.operators.gistar import SAMPLE, gi_star
from hotcube.operators.points import bin_points, parse_points
from hotcube.operators.results import format_result, significance_filter, sort_by_zscore
from hotcube.specs import DEFAULT_GRID, DEFAULT_TIME, DROPOFF_COLUMNS, GridSpec, TimeSpec


def binned_lines(
    lines: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    time: TimeSpec = DEFAULT_TIME,
    columns: tuple[str, str, str] = DROPOFF_COLUMNS,
    filter_lat_min: float | None = None,
    keep: tuple[str, ...] = (),
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Usable lines with their cell ``(x, y, t)``; only the needed columns are read.

    ``keep`` names further line columns to carry along.
    """
    narrow = lines.select(*keep, *[c for c in columns if c not in keep])
    points = parse_points(narrow, columns, time_format=time_format)
    return bin_points(points, grid, time, filter_lat_min=filter_lat_min).select(*keep, "x", "y", "t")


def cube_of_lines(
    lines: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    time: TimeSpec = DEFAULT_TIME,
    columns: tuple[str, str, str] = DROPOFF_COLUMNS,
    filter_lat_min: float | None = None,
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """``cube(x, y, t, n)``: usable lines counted per occupied cell, repeats counted."""
    return space_time_cube(binned_lines(lines, grid, time, columns, filter_lat_min, time_format=time_format))


def significant_cells(
    cube: DataFrame,
    variance: str = SAMPLE,
    alpha: float = 0.05,
    drop_zero_p: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Significant cells of a cube in the result layout, in no order; ``keep`` carries columns of the cube."""
    return significance_filter(format_result(gi_star(cube, variance=variance), keep), alpha, drop_zero_p)


def hotspots_of_cube(
    cube: DataFrame,
    variance: str = SAMPLE,
    alpha: float = 0.05,
    drop_zero_p: bool = True,
) -> DataFrame:
    """Significant cells of a cube in the result layout, best first."""
    return sort_by_zscore(significant_cells(cube, variance, alpha, drop_zero_p))


def hotspots(
    lines: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    time: TimeSpec = DEFAULT_TIME,
    columns: tuple[str, str, str] = DROPOFF_COLUMNS,
    variance: str = SAMPLE,
    alpha: float = 0.05,
    drop_zero_p: bool = True,
    filter_lat_min: float | None = None,
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """The hot-spot job: ``cell_x, cell_y, time_step, zscore, pvalue``, ordered by z descending.

    Defaults follow the job as it has always run: sample variance, alpha 0.05, and
    cells whose rounded p is 0 are dropped (``drop_zero_p``), which loses the very
    strongest cells; pass ``drop_zero_p=False`` to keep them.  ``filter_lat_min``
    reproduces the old location filter whose southern bound was 40.0: lines between
    it and the grid count in the moments but are never scored.
    """
    cube = cube_of_lines(lines, grid, time, columns, filter_lat_min, time_format)
    return hotspots_of_cube(cube, variance, alpha, drop_zero_p)
